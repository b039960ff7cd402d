"""Whole-table runs of the application's window paths.

Each function takes a SparkSession and a folder of `<table>.parquet`
tables and returns a lazy DataFrame. All of them start from the valid
readings; a late row still counts in every window here (no lateness cut),
which is what a replay of the full recording computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import custom
from tidemark.operators import windows as W
from tidemark.sources.tables import read_readings, valid_readings


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_readings(read_readings(spark, base_dir))


def tumbling_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading with its 5 s event-time window, keyed by group."""
    df = W.tumbling_window(readings(spark, base_dir), W.TUMBLING_MS)
    return df.select("seq", "sensor_group", "window_start_ms", "window_end_ms")


def sliding_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid reading once per 60 s window sliding by 10 s that holds it."""
    df = W.sliding_window(readings(spark, base_dir).select("seq", "sensor_id", "event_ms"))
    return df.select("seq", "sensor_id", "window_start_ms", "window_end_ms")


def tumbling_group_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per group and 5 s window: maximum floored at 0.0, and event time of the last arrival."""
    df = W.tumbling_window(readings(spark, base_dir), W.TUMBLING_MS)
    out = W.group_max(df, "sensor_group")
    return out.select("sensor_group", "window_start_ms", "ts_ms", "value")


def sliding_sensor_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor, the mean reading of every 60 s window sliding by 10 s."""
    df = readings(spark, base_dir).select("sensor_id", "event_ms", "reading")
    out = W.window_mean(W.sliding_window(df), "sensor_id")
    return out.select("sensor_id", F.col("window_start_ms").alias("ts_ms"), "value")



def arrival_group_max(df: DataFrame, size_ms: int = W.TUMBLING_MS) -> DataFrame:
    """Per group, the maximum over the rows that arrived in each 5 s of arrival time."""
    df = W.tumbling_window(df, size_ms, time_col="arrival_ms")
    return W.group_max(df, "sensor_group").select("sensor_group", "window_start_ms", "ts_ms", "value")


def clock_panes(df: DataFrame, size_ms: int = W.TUMBLING_MS) -> DataFrame:
    """Per group, event-time windows fired by the arrival clock.

    Rows that arrive before the window's end form the on-time pane -1; each
    later row fires the window again on its own, as pane `seq` (copies of a
    delivery share it), starting from a fresh seed.
    """
    df = W.tumbling_window(df, size_ms)
    df = df.withColumn("pane", F.when(F.col("arrival_ms") < F.col("window_end_ms"), F.lit(-1).cast("long"))
                       .otherwise(F.col("seq")))
    return W.group_max(df, "sensor_group", extra_keys=("pane",)) \
        .select("sensor_group", "window_start_ms", "pane", "ts_ms", "value")


def max_fold_seed():
    """The seed of the maximum fold: timestamp 0 and value 0.0."""
    return F.struct(F.lit(0).cast("long").alias("ts"), F.lit(0.0).alias("value"))


def max_fold_step(acc, row):
    """Take the row's event time; keep the larger value (NaN once any reading is NaN)."""
    return F.struct(row["event_ms"].alias("ts"), F.greatest(acc["value"], row["reading"]).alias("value"))


def max_fold_merge(earlier, later):
    """Combine the folds of two consecutive arrival slices."""
    return F.struct(later["ts"].alias("ts"), F.greatest(earlier["value"], later["value"]).alias("value"))


def window_fold(spark: SparkSession, base_dir: str) -> DataFrame:
    """The maximum fold run over each sensor's sliding windows, in arrival order."""
    out = custom.fold_sliding_windows(readings(spark, base_dir), "sensor_id", max_fold_seed(), max_fold_step,
                                      fields=["reading"], merge=max_fold_merge)
    return out.select("sensor_id", F.col("window_start_ms").alias("ts_ms"),
                      F.col("acc.ts").alias("last_event_ms"), F.col("acc.value").alias("value"))


def readings_count_mean(rows):
    """Whole-window function: the readings in arrival order, their count and mean."""
    values = F.transform(rows, lambda r: r["reading"])
    n = F.size(values).cast("long")
    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    return F.struct(n.alias("n"), (total / n).alias("value"), values.alias("readings"))


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """A whole-window function over each sensor's sliding windows."""
    out = custom.apply_sliding_windows(readings(spark, base_dir), "sensor_id", readings_count_mean, fields=["reading"])
    return out.select("sensor_id", F.col("window_start_ms").alias("ts_ms"), "window_end_ms",
                      "result.n", "result.value", "result.readings")


# Reference SQL (DuckDB dialect) for the queries above, over views named
# after the tables. `VALID` is the filter that keeps readings.
VALID = ("sensor_group IS NOT NULL AND sensor_id IS NOT NULL "
         "AND event_ms IS NOT NULL AND reading IS NOT NULL")

TUMBLING_WINDOWS_SQL = f"""
SELECT seq, sensor_group,
       event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start_ms,
       event_ms - ((event_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms
FROM readings WHERE {VALID}
"""

SLIDING_WINDOWS_SQL = f"""
SELECT seq, sensor_id,
       event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS window_start_ms,
       event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 + 60000 AS window_end_ms
FROM readings, range(6) t(i) WHERE {VALID}
"""

TUMBLING_GROUP_MAX_SQL = f"""
SELECT sensor_group, event_ms - ((event_ms % 5000) + 5000) % 5000 AS window_start_ms,
       last(event_ms ORDER BY arrival_ms, seq) AS ts_ms,
       greatest(0.0, max(reading)) AS value
FROM readings WHERE {VALID}
GROUP BY ALL
"""

SLIDING_SENSOR_AVG_SQL = f"""
SELECT sensor_id, event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS ts_ms,
       avg(reading) AS value
FROM readings, range(6) t(i) WHERE {VALID}
GROUP BY ALL
"""

WINDOW_FOLD_SQL = f"""
SELECT sensor_id, event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS ts_ms,
       last(event_ms ORDER BY arrival_ms, seq) AS last_event_ms,
       greatest(0.0, max(reading)) AS value
FROM readings, range(6) t(i) WHERE {VALID}
GROUP BY ALL
"""

WINDOW_APPLY_SQL = f"""
SELECT sensor_id, event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 AS ts_ms,
       event_ms - ((event_ms % 10000) + 10000) % 10000 - i * 10000 + 60000 AS window_end_ms,
       count(*) AS n, avg(reading) AS value, list(reading ORDER BY arrival_ms, seq) AS readings
FROM readings, range(6) t(i) WHERE {VALID}
GROUP BY ALL
"""

ARRIVAL_GROUP_MAX_SQL = f"""
SELECT sensor_group, arrival_ms - ((arrival_ms % 5000) + 5000) % 5000 AS window_start_ms,
       last(event_ms ORDER BY arrival_ms, seq) AS ts_ms, greatest(0.0, max(reading)) AS value
FROM readings WHERE {VALID}
GROUP BY ALL
"""

CLOCK_PANES_SQL = f"""
SELECT sensor_group, w AS window_start_ms, pane,
       last(event_ms ORDER BY arrival_ms, seq) AS ts_ms, greatest(0.0, max(reading)) AS value
FROM (SELECT *, event_ms - ((event_ms % 5000) + 5000) % 5000 AS w,
             CASE WHEN arrival_ms < event_ms - ((event_ms % 5000) + 5000) % 5000 + 5000 THEN -1 ELSE seq END AS pane
      FROM readings WHERE {VALID})
GROUP BY ALL
"""
