"""Feed health and per-window statistics of the recorded readings.

Counts, spreads, quantiles and distinct counts per group, sensor and
window. Everything is a `groupBy` with map-side partial aggregation
(including `percentile_approx` and `approx_count_distinct`, whose sketches
merge), so the shuffle carries one partial row per key and task and a hot
sensor or group costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.operators import sequences
from tidemark.operators import windows as W
from tidemark.plans.paths import readings
from tidemark.sources.tables import read_readings
from tidemark.workspace import run_folder

THRESHOLD = 100.0
UNSET_CLOCK_BEFORE_MS = 946_684_800_000  # 2000-01-01 00:00:00 UTC
LAG_LIMIT_MS = 12_000
QUANTILE_ACCURACY = 10_000


def is_alert(reading="reading", threshold: float = THRESHOLD):
    """Strictly above the threshold; NaN is never an alert (Spark orders NaN above all numbers)."""
    r = F.col(reading) if isinstance(reading, str) else reading
    return (r > F.lit(threshold)) & ~F.isnan(r)


def reading_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per received group (null is its own group): counts of each kind of bad or suspect row."""
    df = read_readings(spark, base_dir)
    r, e = F.col("reading"), F.col("event_ms")
    out = df.groupBy("sensor_group").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("_n_seq"),
        F.count_if(F.col("sensor_id").isNull()).alias("n_null_id"),
        F.count_if(e.isNull()).alias("n_null_event"),
        F.count_if(r.isNull()).alias("n_null_reading"),
        F.count_if(F.isnan(r)).alias("n_nan"),
        F.count_if(r < 0).alias("n_negative"),
        F.count_if(is_alert(r)).alias("n_alerts"),
        F.count_if(e.isNotNull() & (F.col("arrival_ms") - e > LAG_LIMIT_MS)).alias("n_late"),
        F.count_if(e < UNSET_CLOCK_BEFORE_MS).alias("n_unset_clock"),
    )
    return out.select(
        "sensor_group", "n_rows", (F.col("n_rows") - F.col("_n_seq")).alias("n_replays"),
        "n_null_id", "n_null_event", "n_null_reading", "n_nan", "n_negative", "n_alerts",
        "n_late", "n_unset_clock",
    )


def _lag():
    return F.col("arrival_ms") - F.col("event_ms")


def arrival_lag_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: minimum, mean and maximum arrival lag, and rows beyond 12 s."""
    return readings(spark, base_dir).groupBy("sensor_group").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(_lag()).alias("min_lag_ms"),
        F.avg(_lag()).alias("avg_lag_ms"),
        F.max(_lag()).alias("max_lag_ms"),
        F.count_if(_lag() > LAG_LIMIT_MS).alias("n_over_12s"),
    )


def arrival_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group: approximate median, 95th and 99th percentile of arrival lag."""
    q = F.percentile_approx(_lag(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    out = readings(spark, base_dir).groupBy("sensor_group").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("sensor_group", "n", *[F.col("q")[i].alias(c) for i, c in
                                             enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def group_reading_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and 10 minutes of event time: approximate median and 99th percentile (NaN left out)."""
    df = readings(spark, base_dir).filter(~F.isnan("reading"))
    df = W.tumbling_window(df, 600_000)
    q = F.percentile_approx("reading", [0.5, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("sensor_group", "window_start_ms").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("sensor_group", "window_start_ms", "n",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def approx_distinct_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and minute: rows, and an estimate of distinct reporting sensors."""
    df = W.tumbling_window(readings(spark, base_dir), 60_000)
    return df.groupBy("sensor_group", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("sensor_id", 0.01).alias("approx_sensors"),
    )


def heavy_sensors_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Sensors holding at least `share` of all valid rows (skewed keys).

    Per-sensor counts are partial aggregates, so the count itself is exact
    and cheap; the threshold is a scalar subquery over the same table.
    """
    valid = readings(spark, base_dir)
    total = valid.select(F.count(F.lit(1))).scalar()
    counts = valid.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.filter(F.col("est_rows") >= total * F.lit(share))


def sensor_gaps(spark: SparkSession, base_dir: str, gap_ms: int = 30_000) -> DataFrame:
    """Stretches of more than 30 s of event time in which a sensor sent nothing."""
    df = readings(spark, base_dir).select("sensor_id", "event_ms")
    return sequences.gaps(df, "sensor_id", "event_ms", gap_ms)


def alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir).filter(is_alert())


def alert_sessions(spark: SparkSession, base_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Each sensor's alerts grouped into episodes split by more than a minute without one."""
    df = alerts(spark, base_dir).select("sensor_id", "event_ms", "reading")
    df = sequences.session_starts(df, "sensor_id", "event_ms", gap_ms, out="start_ms")
    return df.groupBy("sensor_id", "start_ms").agg(
        F.max("event_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("n_alerts"),
        F.max("reading").alias("max_reading"),
    )


def alert_counts_per_group_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and minute with an alert: rows, alerts, alerting sensors, top alert reading."""
    df = W.tumbling_window(readings(spark, base_dir), 60_000)
    a = is_alert()
    out = df.groupBy("sensor_group", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(a).alias("n_alerts"),
        F.count_distinct(F.when(a, F.col("sensor_id"))).alias("n_sensors"),
        F.max(F.when(a, F.col("reading"))).alias("max_reading"),
    )
    return out.filter(F.col("n_alerts") > 0)


def top_alerting_sensors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k sensors with the most alerts (ties broken by id in byte order)."""
    per_sensor = alerts(spark, base_dir).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_alerts"),
        F.max("reading").alias("max_reading"),
        F.max("event_ms").alias("last_event_ms"),
    )
    top = per_sensor.orderBy(F.col("n_alerts").desc(), F.col("sensor_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_alerts").desc(), F.col("sensor_id")))
    return top.select(rank.alias("rank"), "sensor_id", "n_alerts", "max_reading", "last_event_ms")


def sliding_sensor_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and sliding minute: count, NaN count, and min/max/mean of non-NaN readings."""
    df = W.sliding_window(readings(spark, base_dir).select("sensor_id", "event_ms", "reading"))
    out = df.groupBy("sensor_id", "window_start_ms").agg(F.count(F.lit(1)).alias("n"), *W.reading_spread())
    return out.withColumnRenamed("window_start_ms", "ts_ms")


def group_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and 5 s window: rows, distinct sensors, NaN count and reading spread."""
    df = W.tumbling_window(readings(spark, base_dir), W.TUMBLING_MS)
    return df.groupBy("sensor_group", "window_start_ms").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        *W.reading_spread(),
    )


def group_window_argmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and 5 s window: the row with the highest reading (first to arrive on ties)."""
    df = W.tumbling_window(readings(spark, base_dir).filter(~F.isnan("reading")), W.TUMBLING_MS)
    best = F.max_by(
        F.struct("reading", "sensor_id", "event_ms", "seq"),
        F.struct(F.col("reading"), -F.col("arrival_ms"), -F.col("seq")),
    )
    out = df.groupBy("sensor_group", "window_start_ms").agg(best.alias("b"))
    return out.select("sensor_group", "window_start_ms", F.col("b.reading").alias("max_reading"),
                      "b.sensor_id", "b.event_ms", "b.seq")


def sensor_avg_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: the sliding one-minute mean and its change since the window 10 s earlier.

    The previous window is found among the sensor's window results (one
    row per 10 s of its activity), not among its readings.
    """
    df = readings(spark, base_dir).select("sensor_id", "event_ms", "reading")
    avg = W.window_mean(W.sliding_window(df), "sensor_id").withColumnRenamed("window_start_ms", "ts_ms")
    order = Window.partitionBy("sensor_id").orderBy("ts_ms")
    prev_ts, prev_val = F.lag("ts_ms").over(order), F.lag("value").over(order)
    out = avg.withColumn("prev_value", F.when(prev_ts == F.col("ts_ms") - F.lit(W.SLIDING_SLIDE_MS), prev_val))
    return out.select("sensor_id", "ts_ms", "value", "prev_value",
                      (F.col("value") - F.col("prev_value")).alias("delta"))


def hourly_summary(df: DataFrame) -> DataFrame:
    """One row per sensor and event hour from valid readings (replays removed first)."""
    df = df.dropDuplicates(["seq"])
    df = W.tumbling_window(df, 3_600_000, prefix="hour")
    return df.groupBy("sensor_id", "hour_start_ms").agg(
        W.first_by_arrival("sensor_group").alias("sensor_group"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.isnan("reading")).alias("n_nan"),
        F.count_if(is_alert()).alias("n_alerts"),
        F.min(W.nan_free()).alias("min_reading"),
        F.max(W.nan_free()).alias("max_reading"),
        F.avg(W.nan_free()).alias("avg_reading"),
    )


def write_hourly_summary(summary: DataFrame, path: str) -> None:
    """Write the summary partitioned by hour; a rerun replaces exactly the hours it covers."""
    (summary.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("hour_start_ms")
     .parquet(path))


def hourly_sensor_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roll readings up per sensor and event hour, store them by hour and read the table back."""
    path = f"{run_folder(spark, 'hourly_sensor_summary')}/table"
    summary = hourly_summary(readings(spark, base_dir))
    write_hourly_summary(summary, path)
    out = spark.read.schema(summary.schema).parquet(path)
    return out.select("sensor_id", F.col("hour_start_ms").cast("long").alias("hour_start_ms"), "sensor_group",
                      "n", "n_nan", "n_alerts", "min_reading", "max_reading", "avg_reading")


# Reference SQL (DuckDB dialect) over views named after the tables.
VALID = ("sensor_group IS NOT NULL AND sensor_id IS NOT NULL "
         "AND event_ms IS NOT NULL AND reading IS NOT NULL")
ALERT = "(reading > 100.0 AND (reading::VARCHAR <> 'nan'))"
CLEAN = "CASE WHEN (reading::VARCHAR <> 'nan') THEN reading END"


def _floor(col: str, size: int) -> str:
    return f"({col} - (({col} % {size}) + {size}) % {size})"


READING_QUALITY_REPORT_SQL = f"""
SELECT sensor_group, count(*) AS n_rows, count(*) - count(DISTINCT seq) AS n_replays,
       count(*) FILTER (sensor_id IS NULL) AS n_null_id,
       count(*) FILTER (event_ms IS NULL) AS n_null_event,
       count(*) FILTER (reading IS NULL) AS n_null_reading,
       count(*) FILTER ((reading::VARCHAR = 'nan')) AS n_nan,
       count(*) FILTER (reading < 0) AS n_negative,
       count(*) FILTER {ALERT} AS n_alerts,
       count(*) FILTER (event_ms IS NOT NULL AND arrival_ms - event_ms > 12000) AS n_late,
       count(*) FILTER (event_ms < 946684800000) AS n_unset_clock
FROM readings GROUP BY sensor_group
"""

ARRIVAL_LAG_BY_GROUP_SQL = f"""
SELECT sensor_group, count(*) AS n, min(arrival_ms - event_ms) AS min_lag_ms,
       avg(arrival_ms - event_ms) AS avg_lag_ms, max(arrival_ms - event_ms) AS max_lag_ms,
       count(*) FILTER (arrival_ms - event_ms > 12000) AS n_over_12s
FROM readings WHERE {VALID} GROUP BY sensor_group
"""

SENSOR_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT sensor_id, event_ms FROM readings WHERE {VALID}),
p AS (SELECT sensor_id, lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) AS a,
             event_ms AS b FROM t)
SELECT sensor_id, a AS gap_start_ms, b AS gap_end_ms, b - a AS gap_ms FROM p WHERE b - a > 30000
"""

ALERT_SESSIONS_SQL = f"""
WITH a AS (SELECT sensor_id, event_ms, reading,
                  CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms) <= 60000
                       THEN 0 ELSE 1 END AS new_session
           FROM readings WHERE {VALID} AND {ALERT}),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY event_ms, new_session DESC
                                       ROWS UNBOUNDED PRECEDING) AS sid FROM a)
SELECT sensor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS n_alerts,
       max(reading) AS max_reading
FROM s GROUP BY sensor_id, sid
"""

ALERT_COUNTS_PER_GROUP_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT sensor_group, {_floor('event_ms', 60000)} AS window_start_ms, count(*) AS n_rows,
         sum(CASE WHEN {ALERT} THEN 1 ELSE 0 END) AS n_alerts,
         count(DISTINCT CASE WHEN {ALERT} THEN sensor_id END) AS n_sensors,
         max(CASE WHEN {ALERT} THEN reading END) AS max_reading
  FROM readings WHERE {VALID} GROUP BY 1, 2)
WHERE n_alerts > 0
"""

TOP_ALERTING_SENSORS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, sensor_id))::INT AS rank, sensor_id,
       count(*) AS n_alerts, max(reading) AS max_reading, max(event_ms) AS last_event_ms
FROM readings WHERE {VALID} AND {ALERT} GROUP BY sensor_id
ORDER BY rank LIMIT 10
"""

SLIDING_SENSOR_STATS_SQL = f"""
SELECT sensor_id, {_floor('event_ms', 10000)} - i * 10000 AS ts_ms, count(*) AS n,
       count(*) FILTER ((reading::VARCHAR = 'nan')) AS n_nan,
       min({CLEAN}) AS min_reading, max({CLEAN}) AS max_reading, avg({CLEAN}) AS avg_reading
FROM readings, range(6) t(i) WHERE {VALID} GROUP BY ALL
"""

GROUP_WINDOW_STATS_SQL = f"""
SELECT sensor_group, {_floor('event_ms', 5000)} AS window_start_ms, count(*) AS n,
       count(DISTINCT sensor_id) AS n_sensors, count(*) FILTER ((reading::VARCHAR = 'nan')) AS n_nan,
       min({CLEAN}) AS min_reading, max({CLEAN}) AS max_reading, avg({CLEAN}) AS avg_reading
FROM readings WHERE {VALID} GROUP BY ALL
"""

GROUP_WINDOW_ARGMAX_SQL = f"""
SELECT sensor_group, window_start_ms, reading AS max_reading, sensor_id, event_ms, seq FROM (
  SELECT *, {_floor('event_ms', 5000)} AS window_start_ms,
         row_number() OVER (PARTITION BY sensor_group, {_floor('event_ms', 5000)}
                            ORDER BY reading DESC, arrival_ms, seq) AS rn
  FROM readings WHERE {VALID} AND (reading::VARCHAR <> 'nan')) WHERE rn = 1
"""

SENSOR_AVG_DELTAS_SQL = f"""
WITH a AS (SELECT sensor_id, {_floor('event_ms', 10000)} - i * 10000 AS ts_ms, avg(reading) AS value
           FROM readings, range(6) t(i) WHERE {VALID} GROUP BY ALL)
SELECT a.sensor_id, a.ts_ms, a.value, p.value AS prev_value, a.value - p.value AS delta
FROM a LEFT JOIN a p ON p.sensor_id = a.sensor_id AND p.ts_ms = a.ts_ms - 10000
"""

HOURLY_SENSOR_SUMMARY_SQL = f"""
WITH v AS (SELECT DISTINCT ON (seq) * FROM readings WHERE {VALID})
SELECT sensor_id, {_floor('event_ms', 3600000)} AS hour_start_ms,
       first(sensor_group ORDER BY arrival_ms, seq) AS sensor_group, count(*) AS n,
       count(*) FILTER ((reading::VARCHAR = 'nan')) AS n_nan, count(*) FILTER {ALERT} AS n_alerts,
       min({CLEAN}) AS min_reading, max({CLEAN}) AS max_reading, avg({CLEAN}) AS avg_reading
FROM v GROUP BY ALL
"""
