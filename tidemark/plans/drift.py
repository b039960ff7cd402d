"""Sensors that drift or were recalibrated: level shifts in time, and constant offsets from their peers.

Both look for changes that stay below the alert threshold. They rest on ranks and
medians, so single faulty spikes hardly move them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.operators.running import running_sums
from tidemark.plans.paths import readings
from tidemark.plans.trends import RESAMPLE_READINGS_SQL, resample_readings
from tidemark.sources.tables import read_sensors
from tidemark.workspace import checkpointed

PART_MS = 600_000  # of a sensor's readings that one task sorts by time


def level_shifts(rows: DataFrame) -> DataFrame:
    """Where each sensor's level most clearly shifted, by Pettitt's rank test.

    `rows` holds sensor_id, event_ms, arrival_ms, seq and reading (not NaN). The
    statistic compares the ranks of the first `n_before` readings with those
    expected without a shift; it is negative if later readings are higher.
    """
    # Equal readings share one rank, so ranks come from the distinct readings of a sensor.
    values = rows.groupBy("sensor_id", "reading").agg(F.count("*").alias("same"))
    ranked = running_sums(values, "sensor_id", ["reading"], {"not_above": "same"})
    sizes = rows.groupBy("sensor_id").agg(F.count("*").alias("n"))
    # Twice the rank, less its mean: a sum of these over the first k readings is the statistic at k.
    excess = (2 * F.col("not_above") - F.col("same") - F.col("n")).alias("excess")
    scores = ranked.join(sizes, "sensor_id").select("sensor_id", "reading", excess)
    scored = rows.join(scores, ["sensor_id", "reading"]).drop("reading").withColumn("one", F.lit(1))
    running = running_sums(scored, "sensor_id", ["event_ms", "arrival_ms", "seq"], {"u": "excess", "k": "one"},
                           part=floor_to("event_ms", PART_MS))
    before = (F.col("u") - F.col("excess")).alias("statistic")
    best = F.max(F.struct(F.abs(before), (1 - F.col("k")).alias("minus_k"), "event_ms", before)).alias("best")
    n, u = F.col("n").cast("double"), F.col("best.statistic").cast("double")
    return running.where("k > 1").groupBy("sensor_id").agg(best).join(sizes, "sensor_id").select(
        "sensor_id", "n", (-F.col("best.minus_k")).alias("n_before"), F.col("best.event_ms").alias("shift_ms"),
        "best.statistic", F.least(F.lit(1.0), 2 * F.exp(-6 * u * u / (n * n * n + n * n))).alias("p_value"))


def sensor_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the reading at which its level most clearly shifted, and how sure that is."""
    rows = readings(spark, base_dir).where(~F.isnan("reading")).dropDuplicates(["seq"])
    # Ranks and times both go through all readings; copies are removed once.
    return level_shifts(checkpointed(rows.select("sensor_id", "event_ms", "arrival_ms", "seq", "reading")))


def peer_differences(grid: DataFrame) -> DataFrame:
    """Each reading of `grid` (sensor_group, t_ms, sensor_id, reading) less the median of its peers' at that time.

    Leaving one reading out moves the median by at most one place, so the three
    readings in the middle of a group give the peers' median for all its sensors.
    """
    group = Window.partitionBy("sensor_group", "t_ms")
    placed = grid.select("*", F.row_number().over(group.orderBy("reading", "sensor_id")).alias("place"),
                         F.count("*").over(group).alias("size")).where("size > 1")
    middle = F.floor(F.col("size") / 2)
    placed = placed.select("*", *[F.max(F.when(F.col("place") == middle + i, F.col("reading"))).over(group)
                                  .alias(f"middle_{i}") for i in range(3)])
    lower = F.when(F.col("place") > middle, F.col("middle_0")).otherwise(F.col("middle_1"))
    upper = F.when(F.col("place") > middle + 1, F.col("middle_1")).otherwise(F.col("middle_2"))
    peers = F.when(F.col("size") % 2 == 0, lower).otherwise((lower + upper) / 2)
    return placed.select("sensor_id", "sensor_group", (F.col("reading") - peers).alias("difference"))


def sensor_peer_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered sensor, by how much it reads above or below the other sensors of its group."""
    sensors = read_sensors(spark, base_dir).select("sensor_id", "sensor_group")
    grid = resample_readings(spark, base_dir).select("sensor_id", "t_ms", "reading").join(sensors, "sensor_id")
    found = checkpointed(peer_differences(grid))
    keys = ["sensor_id", "sensor_group"]
    medians = found.groupBy(*keys).agg(F.median("difference").alias("median_offset"))
    return found.join(medians, keys).groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("median_offset").alias("median_offset"),
        F.median(F.abs(F.col("difference") - F.col("median_offset"))).alias("spread"))


# Reference SQL (DuckDB dialect).
SENSOR_LEVEL_SHIFTS_SQL = """
WITH v AS (SELECT DISTINCT ON (seq) sensor_id, event_ms, arrival_ms, seq, reading + 0.0 AS reading FROM readings
           WHERE sensor_group IS NOT NULL AND sensor_id IS NOT NULL AND event_ms IS NOT NULL
             AND reading IS NOT NULL AND reading::VARCHAR <> 'nan'),
     r AS (SELECT *, count(*) OVER (PARTITION BY sensor_id) AS n,
                  2 * rank() OVER (PARTITION BY sensor_id ORDER BY reading)
                  + count(*) OVER (PARTITION BY sensor_id, reading) - 1 AS twice_rank FROM v),
     u AS (SELECT *, row_number() OVER w AS k, sum(twice_rank) OVER w - row_number() OVER w * (n + 1) AS u,
                  lead(event_ms) OVER w AS next_ms
           FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, arrival_ms, seq))
SELECT DISTINCT ON (sensor_id) sensor_id, n, k AS n_before, next_ms AS shift_ms, u::BIGINT AS statistic,
       least(1, 2 * exp(-6 * u::DOUBLE ^ 2 / (n::DOUBLE ^ 3 + n::DOUBLE ^ 2))) AS p_value
FROM u WHERE k < n ORDER BY sensor_id, abs(u) DESC, k
"""

SENSOR_PEER_OFFSETS_SQL = f"""
WITH g AS MATERIALIZED (SELECT r.sensor_id, s.sensor_group, r.t_ms, r.reading
                        FROM ({RESAMPLE_READINGS_SQL}) r JOIN sensors s USING (sensor_id)),
     d AS (SELECT a.sensor_id, a.sensor_group, a.t_ms, any_value(a.reading) - median(b.reading) AS difference
           FROM g a JOIN g b ON a.sensor_group = b.sensor_group AND a.t_ms = b.t_ms AND a.sensor_id <> b.sensor_id
           GROUP BY ALL),
     m AS (SELECT *, median(difference) OVER (PARTITION BY sensor_id) AS median_offset FROM d)
SELECT sensor_id, sensor_group, count(*) AS n, any_value(median_offset) AS median_offset,
       median(abs(difference - median_offset)) AS spread
FROM m GROUP BY ALL
"""
