"""Watermark and lateness analysis of the recorded readings.

A row's watermark is the largest event time among valid rows delivered
strictly before it (0 if none) minus the delay; arrival order is
`(arrival_ms, seq)`. These queries answer how a 12 s watermark treats the
feed: which rows it would drop, how large the delay must be, which windows
an event-time job emits without their late rows, and how long emission
waits. They all derive from the two-level running maximum in
`tidemark.operators.watermark`.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecols import floor_to
from tidemark.operators import windows as W
from tidemark.operators.order_stats import kth_smallest
from tidemark.operators.watermark import (
    DEFAULT_DELAY_MS,
    Bucketing,
    final_watermark,
    plan_buckets,
    running_max_before,
    with_watermark_ms,
)
from tidemark.plans.paths import readings
from tidemark.sources.tables import read_readings, read_sensors
from tidemark.workspace import checkpointed

DELAY_LADDER_MS = (0, 2_000, 5_000, 12_000, 30_000, 60_000, 300_000)
ON_TIME_TARGETS = (0.5, 0.9, 0.99, 0.999, 1.0)


def arrival_bucketing(spark: SparkSession, base_dir: str) -> Bucketing:
    """Bucket width from the raw table's arrival span and size.

    Any bucketing gives the same watermarks; taking the statistics from the
    unfiltered column lets Parquet answer them from file footers when
    aggregate pushdown is on.
    """
    return plan_buckets(read_readings(spark, base_dir).select("arrival_ms"))


def watermarked(spark: SparkSession, base_dir: str, cols=("seq", "sensor_id", "sensor_group", "event_ms",
                                                          "reading", "arrival_ms"),
                delay_ms: int = DEFAULT_DELAY_MS, **kw) -> DataFrame:
    df = readings(spark, base_dir).select(*dict.fromkeys([*cols, "event_ms", "arrival_ms", "seq"]))
    kw.setdefault("bucketing", arrival_bucketing(spark, base_dir))
    return with_watermark_ms(df, delay_ms, **kw)


def watermark_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading with the watermark it meets on arrival."""
    df = watermarked(spark, base_dir, ("seq", "arrival_ms", "event_ms"))
    return df.select("seq", "arrival_ms", "event_ms", "watermark_ms")


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings behind the 12 s watermark, with how far behind."""
    df = watermarked(spark, base_dir, ("seq", "sensor_id", "sensor_group", "event_ms", "arrival_ms"))
    return df.filter(F.col("event_ms") < F.col("watermark_ms")).select(
        "seq", "sensor_id", "sensor_group", "event_ms", "arrival_ms", "watermark_ms",
        (F.col("watermark_ms") - F.col("event_ms")).alias("lateness_ms"),
    )


def late_readings_by_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: rows, late rows, late share and worst lateness."""
    df = watermarked(spark, base_dir, ("sensor_id", "event_ms", "arrival_ms", "seq"))
    late = F.col("event_ms") < F.col("watermark_ms")
    out = df.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.col("watermark_ms") - F.col("event_ms"))).alias("max_lateness_ms"),
    )
    return out.select(
        "sensor_id", "n_rows", "n_late",
        (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        "max_lateness_ms",
    )


def _lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid row, L = (max(0, largest earlier event time)) - event_ms; late under D iff L > D."""
    df = watermarked(spark, base_dir, ("event_ms", "arrival_ms", "seq"), delay_ms=0)
    return df.select((F.col("watermark_ms") - F.col("event_ms")).alias("lateness_ms"))


def watermark_delay_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each candidate delay, how many readings would be late."""
    lat = _lateness(spark, base_dir)
    counts = lat.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col("lateness_ms") > F.lit(d)).alias(f"late_{d}") for d in DELAY_LADDER_MS],
    )
    ladder = F.explode(F.array(*[
        F.struct(F.lit(d).cast("long").alias("delay_ms"), F.col(f"late_{d}").alias("n_late"))
        for d in DELAY_LADDER_MS
    ])).alias("x")
    out = counts.select("n_rows", ladder).select("x.delay_ms", "n_rows", "x.n_late")
    share = F.try_divide(F.col("n_late").cast("double"), F.col("n_rows").cast("double"))
    return out.withColumn("late_share", share).select("delay_ms", "n_rows", "n_late", "late_share")


def minimum_watermark_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest delay keeping each target share of readings on time.

    On time under D means lateness <= D, so the answer for share p is the
    ceil(p * n)-th smallest of max(0, lateness): an exact order statistic.
    Only the positive lateness values are materialised (in the checkpoint folder); a rank that falls among the
    zeros answers 0, and the others are found by radix select over the
    positive values with the zeros subtracted from the rank.
    """
    n = readings(spark, base_dir).select(F.count(F.lit(1)).alias("n"))
    positive = checkpointed(_lateness(spark, base_dir).filter(F.col("lateness_ms") > 0))
    n_positive = positive.select(F.count(F.lit(1)))
    target_rows = [(float(p), Decimal(str(p))) for p in ON_TIME_TARGETS]
    schema = T.StructType([
        T.StructField("target", T.DoubleType()),
        T.StructField("p", T.DecimalType(10, 6)),
    ])
    targets = spark.createDataFrame(target_rows, schema).withColumn("n", n.scalar())
    ranks = targets.select(
        "target",
        (F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("n"))).cast("long")
         - (F.col("n") - n_positive.scalar())).alias("k"),
    )
    among_zeros = ranks.filter(F.col("k") <= 0).select("target", F.lit(0).cast("long").alias("delay_ms"))
    top = positive.agg(F.max("lateness_ms")).first()[0] or 0
    above = kth_smallest(positive, "lateness_ms", ranks.filter(F.col("k") > 0), "k", "target", max_value=top)
    return among_zeros.unionByName(above.select("target", F.col("value").alias("delay_ms")))


def out_of_order_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings arriving after a same-sensor reading with a later event time."""
    df = readings(spark, base_dir).select("sensor_id", "event_ms", "arrival_ms", "seq")
    df = running_max_before(df, "event_ms", keys=("sensor_id",), out="earlier_max",
                            bucketing=arrival_bucketing(spark, base_dir))
    back = F.col("earlier_max") > F.col("event_ms")
    return df.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(back).alias("n_out_of_order"),
        F.max(F.when(back, F.col("earlier_max") - F.col("event_ms"))).alias("max_backstep_ms"),
    )


def shard_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source shard, its own final watermark, flagging the shard that holds windows back.

    Readings are reduced to one row per sensor before the registry join, so
    the join sees the number of sensors, not the number of readings.
    """
    per_sensor = readings(spark, base_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("event_ms").alias("max_event_ms"))
    sensors = read_sensors(spark, base_dir).select("sensor_id", "shard")
    per_shard = per_sensor.join(sensors, "sensor_id").groupBy("shard").agg(
        F.sum("n_rows").alias("n_rows"), F.max("max_event_ms").alias("max_event_ms"))
    per_shard = per_shard.withColumn("watermark_ms", F.col("max_event_ms") - F.lit(DEFAULT_DELAY_MS))
    lowest = F.min("watermark_ms").over(Window.partitionBy())
    return per_shard.withColumn("is_slowest", F.col("watermark_ms") == lowest) \
        .select("shard", "n_rows", "max_event_ms", "watermark_ms", "is_slowest")


def stream_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings that count in none of their six sliding windows (the job's quarantine)."""
    df = watermarked(spark, base_dir, ("seq", "sensor_id", "event_ms", "arrival_ms"))
    # The latest window holding the row starts at floor(event, slide) and
    # ends one window length later; if even that one was closed on arrival,
    # the row counts nowhere.
    last_end = floor_to("event_ms", W.SLIDING_SLIDE_MS) + F.lit(W.SLIDING_SIZE_MS)
    return df.filter(last_end <= F.col("watermark_ms")).select(
        "seq", "sensor_id", "event_ms", "arrival_ms", "watermark_ms")


def counted_window_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows per sliding window, flagged `counted` when the window was still open on arrival."""
    df = watermarked(spark, base_dir, ("sensor_id", "event_ms", "reading", "arrival_ms", "seq"))
    df = W.sliding_window(df)
    return df.withColumn("counted", F.col("window_end_ms") > F.col("watermark_ms"))


def emitted_sensor_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a 12 s-watermark sensor-average job emits: closed windows over their counted rows."""
    valid = readings(spark, base_dir)
    rows = counted_window_rows(spark, base_dir).filter("counted")
    closed = rows.filter(F.col("window_end_ms") <= final_watermark(valid))
    out = W.window_mean(closed, "sensor_id")
    return out.select("sensor_id", F.col("window_start_ms").alias("ts_ms"), "value")


def late_window_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed windows whose emitted mean missed late rows: emitted and corrected side by side."""
    valid = readings(spark, base_dir)
    rows = counted_window_rows(spark, base_dir)
    rows = rows.filter(F.col("window_end_ms") <= final_watermark(valid))
    out = rows.groupBy("sensor_id", "window_start_ms").agg(
        F.count_if("counted").alias("n_counted"),
        F.count(F.lit(1)).alias("n_all"),
        F.avg(F.when(F.col("counted"), F.col("reading"))).alias("emitted_value"),
        F.avg("reading").alias("corrected_value"),
    )
    return out.filter(F.col("n_counted") < F.col("n_all")).select(
        "sensor_id", F.col("window_start_ms").alias("ts_ms"), "n_counted", "n_all",
        "emitted_value", "corrected_value")


def window_emit_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each closed sliding-window end, when (in arrival time) the watermark passed it.

    The watermark after a row covers every window end up to
    floor(watermark / slide) * slide. The earliest arrival covering each
    such end is a suffix minimum over a table with one row per 10 s of
    event time, so no step holds more than the span of the recording.
    """
    slide = W.SLIDING_SLIDE_MS
    n_windows = W.SLIDING_SIZE_MS // slide
    valid = readings(spark, base_dir).select("event_ms", "arrival_ms", "seq")
    wm = with_watermark_ms(valid, DEFAULT_DELAY_MS, inclusive=True, floor_ms=None,
                           bucketing=arrival_bucketing(spark, base_dir))
    covered = wm.groupBy(floor_to("watermark_ms", slide).alias("end")).agg(
        F.min("arrival_ms").alias("first_arrival"))
    ends = valid.groupBy(floor_to("event_ms", slide).alias("base")).agg(F.count(F.lit(1)).alias("_n")) \
        .select(F.explode(F.array(*[F.col("base") + F.lit(j * slide) for j in range(1, n_windows + 1)]))
                .alias("end")).distinct()
    ends = ends.filter(F.col("end") <= final_watermark(valid))
    marks = covered.select("end", "first_arrival", F.lit(False).alias("is_end")) \
        .unionByName(ends.select("end", F.lit(None).cast("long").alias("first_arrival"),
                                 F.lit(True).alias("is_end")))
    later = Window.orderBy(F.col("end").desc(), F.col("is_end")).rowsBetween(Window.unboundedPreceding, 0)
    marks = marks.withColumn("emit_arrival_ms", F.min("first_arrival").over(later))
    return marks.filter("is_end").select(
        F.col("end").alias("window_end_ms"), "emit_arrival_ms",
        (F.col("emit_arrival_ms") - F.col("end")).alias("latency_ms"))


def event_time_lag_by_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of arrival: rows, event-time high mark so far, watermark and lag."""
    valid = readings(spark, base_dir)
    per_minute = valid.groupBy(floor_to("arrival_ms", 60_000).alias("minute_start_ms")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("event_ms").alias("_max"))
    so_far = Window.orderBy("minute_start_ms").rowsBetween(Window.unboundedPreceding, 0)
    out = per_minute.withColumn("max_event_ms", F.max("_max").over(so_far))
    return out.select(
        "minute_start_ms", "n_rows", "max_event_ms",
        (F.col("max_event_ms") - F.lit(DEFAULT_DELAY_MS)).alias("watermark_ms"),
        (F.col("minute_start_ms") + F.lit(60_000) - F.col("max_event_ms")).alias("lag_ms"),
    )


# Reference SQL (DuckDB dialect). `WATERMARKED` defines view `w`: valid rows
# with `watermark_ms`, from a global window over distinct deliveries.
VALID = ("sensor_group IS NOT NULL AND sensor_id IS NOT NULL "
         "AND event_ms IS NOT NULL AND reading IS NOT NULL")

WATERMARKED = f"""
WITH v AS (SELECT * FROM readings WHERE {VALID}),
d AS (SELECT arrival_ms, seq, max(event_ms) AS e FROM v GROUP BY arrival_ms, seq),
p AS (SELECT arrival_ms, seq,
             max(e) OVER (ORDER BY arrival_ms, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM d),
w AS (SELECT v.*, greatest(0, coalesce(p.m, 0)) - 12000 AS watermark_ms
      FROM v JOIN p USING (arrival_ms, seq))
"""

WATERMARK_PROGRESS_SQL = WATERMARKED + "SELECT seq, arrival_ms, event_ms, watermark_ms FROM w"

LATE_READINGS_SQL = WATERMARKED + """
SELECT seq, sensor_id, sensor_group, event_ms, arrival_ms, watermark_ms,
       watermark_ms - event_ms AS lateness_ms
FROM w WHERE event_ms < watermark_ms
"""

LATE_READINGS_BY_SENSOR_SQL = WATERMARKED + """
SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (event_ms < watermark_ms) AS n_late,
       (count(*) FILTER (event_ms < watermark_ms)) / count(*) AS late_share,
       max(watermark_ms - event_ms) FILTER (event_ms < watermark_ms) AS max_lateness_ms
FROM w GROUP BY sensor_id
"""

WATERMARK_DELAY_COVERAGE_SQL = WATERMARKED + """
SELECT d AS delay_ms, count(*) AS n_rows,
       count(*) FILTER (event_ms < watermark_ms + 12000 - d) AS n_late,
       (count(*) FILTER (event_ms < watermark_ms + 12000 - d)) / count(*) AS late_share
FROM w, (VALUES (0), (2000), (5000), (12000), (30000), (60000), (300000)) t(d)
GROUP BY d
"""

MINIMUM_WATERMARK_DELAY_SQL = WATERMARKED + """,
l AS (SELECT greatest(0, watermark_ms + 12000 - event_ms) AS lat,
             row_number() OVER (ORDER BY greatest(0, watermark_ms + 12000 - event_ms)) AS r,
             count(*) OVER () AS n FROM w)
SELECT t.p::DOUBLE AS target, min(l.lat) AS delay_ms
FROM l, (VALUES (0.5), (0.9), (0.99), (0.999), (1.0)) t(p)
WHERE l.r = ceil(t.p::DECIMAL(10, 6) * l.n)
GROUP BY t.p
"""

OUT_OF_ORDER_READINGS_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {VALID}),
d AS (SELECT sensor_id, arrival_ms, seq, max(event_ms) AS e FROM v GROUP BY ALL),
p AS (SELECT sensor_id, arrival_ms, seq,
             max(e) OVER (PARTITION BY sensor_id ORDER BY arrival_ms, seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM d),
x AS (SELECT v.*, p.m FROM v JOIN p USING (sensor_id, arrival_ms, seq))
SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (m > event_ms) AS n_out_of_order,
       max(m - event_ms) FILTER (m > event_ms) AS max_backstep_ms
FROM x GROUP BY sensor_id
"""

SHARD_WATERMARKS_SQL = f"""
WITH s AS (SELECT shard, count(*) AS n_rows, max(event_ms) AS max_event_ms
           FROM readings r JOIN sensors USING (sensor_id) WHERE {VALID.replace('sensor_id', 'r.sensor_id').replace('sensor_group', 'r.sensor_group')}
           GROUP BY shard)
SELECT shard, n_rows, max_event_ms, max_event_ms - 12000 AS watermark_ms,
       max_event_ms - 12000 = min(max_event_ms - 12000) OVER () AS is_slowest
FROM s
"""

STREAM_LATE_ROWS_SQL = WATERMARKED + """
SELECT seq, sensor_id, event_ms, arrival_ms, watermark_ms FROM w
WHERE event_ms - ((event_ms % 10000) + 10000) % 10000 + 60000 <= watermark_ms
"""

COUNTED = WATERMARKED + """,
cw AS (SELECT w.*, event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS s
       FROM w, range(6) t(i)),
c AS (SELECT *, s + 60000 > watermark_ms AS counted FROM cw
      WHERE s + 60000 <= (SELECT max(event_ms) - 12000 FROM w))
"""

EMITTED_SENSOR_AVG_SQL = COUNTED + """
SELECT sensor_id, s AS ts_ms, avg(reading) AS value FROM c WHERE counted GROUP BY ALL
"""

LATE_WINDOW_CORRECTIONS_SQL = COUNTED + """
SELECT sensor_id, s AS ts_ms, count(*) FILTER (counted) AS n_counted, count(*) AS n_all,
       avg(reading) FILTER (counted) AS emitted_value, avg(reading) AS corrected_value
FROM c GROUP BY ALL HAVING count(*) FILTER (counted) < count(*)
"""

WINDOW_EMIT_LATENCY_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {VALID}),
d AS (SELECT arrival_ms, seq, max(event_ms) AS e FROM v GROUP BY arrival_ms, seq),
p AS (SELECT arrival_ms, max(e) OVER (ORDER BY arrival_ms, seq) - 12000 AS wm FROM d),
e AS (SELECT DISTINCT event_ms - ((event_ms % 10000) + 10000) % 10000 + j * 10000 AS window_end_ms
      FROM v, range(1, 7) t(j))
SELECT window_end_ms, emit_arrival_ms, emit_arrival_ms - window_end_ms AS latency_ms
FROM (SELECT window_end_ms, (SELECT min(arrival_ms) FROM p WHERE wm >= window_end_ms) AS emit_arrival_ms
      FROM e WHERE window_end_ms <= (SELECT max(event_ms) - 12000 FROM v))
"""

EVENT_TIME_LAG_BY_MINUTE_SQL = f"""
WITH v AS (SELECT * FROM readings WHERE {VALID}),
m AS (SELECT DISTINCT arrival_ms - ((arrival_ms % 60000) + 60000) % 60000 AS minute_start_ms FROM v),
x AS (SELECT minute_start_ms,
             (SELECT count(*) FROM v WHERE arrival_ms >= minute_start_ms
                AND arrival_ms < minute_start_ms + 60000) AS n_rows,
             (SELECT max(event_ms) FROM v WHERE arrival_ms < minute_start_ms + 60000) AS max_event_ms
      FROM m)
SELECT minute_start_ms, n_rows, max_event_ms, max_event_ms - 12000 AS watermark_ms,
       minute_start_ms + 60000 - max_event_ms AS lag_ms FROM x
"""
