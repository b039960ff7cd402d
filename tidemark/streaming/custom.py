"""User window folds and whole-window functions on a stream.

The stream form groups by key and Spark's own event-time window under a
watermark, collects each window's rows, and applies the same sorted-array
fold or function as the table form once Spark closes the window (append
mode). Rows behind Spark's watermark are dropped by Spark, per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import ms_to_timestamp
from tidemark.operators import windows as W
from tidemark.operators.custom import ARRIVAL_ORDER, Step, sorted_rows
from tidemark.sources.tables import valid_readings


def _windowed(stream: DataFrame, key: str, fields: Sequence[str], order: Sequence[str],
              size_ms: int, slide_ms: int, delay: str) -> DataFrame:
    rows = valid_readings(stream).withColumn("event_time", ms_to_timestamp("event_ms"))
    rows = rows.withWatermark("event_time", delay)
    win = F.window("event_time", f"{size_ms // 1000} seconds", f"{slide_ms // 1000} seconds")
    grouped = rows.groupBy(key, win.alias("w")).agg(sorted_rows(order, fields).alias("_rows"))
    return grouped.select(key, F.unix_millis("w.start").alias("window_start_ms"),
                          F.unix_millis("w.end").alias("window_end_ms"), "_rows")


def stream_fold_windows(stream: DataFrame, key: str, seed: Column, step: Step, fields: Sequence[str],
                        order: Sequence[str] = ARRIVAL_ORDER, size_ms: int = W.SLIDING_SIZE_MS,
                        slide_ms: int = W.SLIDING_SLIDE_MS, delay: str = "12 seconds") -> DataFrame:
    """Per key and closed window: the fold of its rows in arrival order, as `acc`."""
    df = _windowed(stream, key, fields, order, size_ms, slide_ms, delay)
    return df.select(key, "window_start_ms", "window_end_ms", F.aggregate("_rows", seed, step).alias("acc"))


def stream_apply_windows(stream: DataFrame, key: str, fn: Callable[[Column], Column], fields: Sequence[str],
                         order: Sequence[str] = ARRIVAL_ORDER, size_ms: int = W.SLIDING_SIZE_MS,
                         slide_ms: int = W.SLIDING_SLIDE_MS, delay: str = "12 seconds") -> DataFrame:
    """Per key and closed window: `fn(rows)` over its rows in arrival order, as `result`."""
    df = _windowed(stream, key, fields, order, size_ms, slide_ms, delay)
    return df.select(key, "window_start_ms", "window_end_ms", fn(F.col("_rows")).alias("result"))
