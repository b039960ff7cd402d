"""Event-time window assignment and the per-window aggregates of the three paths.

Windows are half-open `[start, start + size)`, aligned to the epoch, and a
window with no rows produces nothing. Assignment is a projection
(tumbling) or a six-way `explode` (sliding); the aggregates that follow are
ordinary `groupBy` aggregations, so Spark combines partial results on the
map side before the shuffle and a hot key costs one partial row per task
rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of, floor_to, ms_to_timestamp, sliding_starts

TUMBLING_MS = 5_000
SLIDING_SIZE_MS = 60_000
SLIDING_SLIDE_MS = 10_000


def assign_event_time(df: DataFrame, ms_col: str = "event_ms", out: str = "event_time") -> DataFrame:
    """Make a millisecond field the stream's event time (a timestamp column)."""
    return df.withColumn(out, ms_to_timestamp(ms_col))


def tumbling_window(df: DataFrame, size_ms: int = TUMBLING_MS, time_col: str = "event_ms",
                    prefix: str = "window") -> DataFrame:
    """Add `<prefix>_start_ms` and `<prefix>_end_ms` of the one tumbling window holding each row."""
    start = floor_to(time_col, size_ms)
    return df.withColumn(f"{prefix}_start_ms", start).withColumn(
        f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(int(size_ms))
    )


def sliding_window(df: DataFrame, size_ms: int = SLIDING_SIZE_MS, slide_ms: int = SLIDING_SLIDE_MS,
                   time_col: str = "event_ms", prefix: str = "window") -> DataFrame:
    """One row per row and sliding window holding it, with `<prefix>_start_ms`/`_end_ms`."""
    return df.withColumn(f"{prefix}_start_ms", F.explode(sliding_starts(time_col, size_ms, slide_ms))) \
        .withColumn(f"{prefix}_end_ms", F.col(f"{prefix}_start_ms") + F.lit(int(size_ms)))


def last_by_arrival(value, order=("arrival_ms", "seq")) -> Column:
    """Value of the row last in arrival order.

    A shuffle loses row order, so "last" must be an explicit maximum over
    the arrival key; `max_by` keeps partial aggregation.
    """
    return F.max_by(col_of(value), F.struct(*[col_of(c) for c in order]))


def first_by_arrival(value, order=("arrival_ms", "seq")) -> Column:
    return F.min_by(col_of(value), F.struct(*[col_of(c) for c in order]))


def floored_max(reading="reading", floor: float | None = 0.0) -> Column:
    """Largest reading, floored at `floor` (the fold's seed); NaN wins, as in the fold."""
    m = F.max(col_of(reading))
    if floor is None:
        return m
    return F.greatest(F.lit(float(floor)), m)


def group_max(df: DataFrame, key: str = "sensor_group", window_col: str = "window_start_ms",
              extra_keys: tuple[str, ...] = (), floor: float | None = 0.0) -> DataFrame:
    """Per key and window: the floored maximum and the event time of the last row to arrive."""
    keys = [key, window_col, *extra_keys]
    return df.groupBy(*keys).agg(
        last_by_arrival("event_ms").alias("ts_ms"),
        floored_max("reading", floor).alias("value"),
    )


def window_mean(df: DataFrame, key: str = "sensor_id", window_col: str = "window_start_ms") -> DataFrame:
    """Per key and window: sum of readings over their count (NaN if any is NaN)."""
    return df.groupBy(key, window_col).agg(F.avg("reading").alias("value"))


def sliding_sums(df: DataFrame, key: str = "sensor_id", size_ms: int = SLIDING_SIZE_MS,
                 slide_ms: int = SLIDING_SLIDE_MS) -> DataFrame:
    """Per key and sliding window: `total` and number `n` of the readings. `size_ms` is a multiple of `slide_ms`.

    Readings are first added up per slide, and only these sums are shuffled by
    key, once for all windows that hold them. So a hot key costs one task no more
    than a row per slide.
    """
    slides = df.groupBy(key, floor_to("event_ms", slide_ms).alias("_last")).agg(
        F.sum("reading").alias("total"), F.count(F.lit(1)).alias("n"))
    starts = F.explode(sliding_starts("_last", size_ms, slide_ms)).alias("window_start_ms")
    windows = slides.repartition(key).select(key, starts, "total", "n")
    return windows.groupBy(key, "window_start_ms").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def nan_free(reading="reading") -> Column:
    """The reading, or null where it is NaN, for statistics that leave NaN out."""
    r = col_of(reading)
    return F.when(~F.isnan(r), r)


def reading_spread(reading="reading") -> list[Column]:
    """n_nan, min, max and mean of the non-NaN readings of a group."""
    clean = nan_free(reading)
    return [
        F.count_if(F.isnan(col_of(reading))).alias("n_nan"),
        F.min(clean).alias("min_reading"),
        F.max(clean).alias("max_reading"),
        F.avg(clean).alias("avg_reading"),
    ]
