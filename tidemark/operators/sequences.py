"""Per-key sequence operators (gaps and sessions) that do not hold a key in one task.

A `Window.partitionBy(key).orderBy(time)` sorts all rows of a key in one
task, so one hot sensor would decide the run time of the whole job. Both
operators here cut each key's timeline into time buckets first, with a
width sized from the data so that no (key, bucket) holds more than about a
million rows: the row-level work runs per (key, bucket), and only one
summary row per (key, bucket) takes part in the cross-bucket step, so a hot
key spreads over as many tasks as it has buckets. Results do not depend on
the width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to

DEFAULT_BUCKET_MS = 600_000


def plan_bucket_ms(df: DataFrame, time_col: str, rows_per_bucket: int = 1_000_000,
                   min_ms: int = 1_000, max_ms: int = 86_400_000) -> int:
    """Bucket width such that no key holds more than about `rows_per_bucket` rows per bucket.

    With n rows spread over a span T of time, a key with a share f of the
    rows has about f * n * w / T rows in a bucket of width w; w = T *
    rows_per_bucket / n bounds that by rows_per_bucket for every key, even
    one holding most rows. T is taken between the 1st and 99th percentile,
    so a few far-off times (unset clocks) do not stretch it.
    """
    n = df.count()
    if n == 0:
        return DEFAULT_BUCKET_MS
    lo, hi = df.approxQuantile(time_col, [0.01, 0.99], 0.001)
    span = max(1.0, hi - lo)
    width = int(span * rows_per_bucket / n)
    return max(min_ms, min(max_ms, width))


def gaps(df: DataFrame, key: str, time_col: str, gap_ms: int,
         bucket_ms: int | None = None) -> DataFrame:
    """Pairs of consecutive distinct times a < b of one key with b - a > gap_ms.

    Returns (key, gap_start_ms, gap_end_ms, gap_ms). Without `bucket_ms` the
    width comes from `plan_bucket_ms`.
    """
    if bucket_ms is None:
        # Sized on the input rows: distinct times per key are never more.
        bucket_ms = plan_bucket_ms(df.select(time_col), time_col)
    times = df.select(key, time_col).distinct().withColumn("_bucket", floor_to(time_col, bucket_ms))
    inner = Window.partitionBy(key, "_bucket").orderBy(time_col)
    within = times.select(key, F.lag(time_col).over(inner).alias("a"), F.col(time_col).alias("b"))
    per_bucket = times.groupBy(key, "_bucket").agg(F.min(time_col).alias("_first"),
                                                   F.max(time_col).alias("_last"))
    across = per_bucket.select(
        key,
        F.lag("_last").over(Window.partitionBy(key).orderBy("_bucket")).alias("a"),
        F.col("_first").alias("b"),
    )
    pairs = within.unionByName(across).filter(F.col("a").isNotNull())
    pairs = pairs.filter(F.col("b") - F.col("a") > F.lit(int(gap_ms)))
    return pairs.select(
        key,
        F.col("a").alias("gap_start_ms"),
        F.col("b").alias("gap_end_ms"),
        (F.col("b") - F.col("a")).alias("gap_ms"),
    )


def session_starts(df: DataFrame, key: str, time_col: str, gap_ms: int,
                   bucket_ms: int | None = None, out: str = "session_start_ms") -> DataFrame:
    """Tag each row with the start time of its gap session.

    Rows of one key sorted by time form a session until the next row is
    more than `gap_ms` later. Sessions are found per (key, bucket); a
    bucket's first session joins the session open at the end of the
    previous non-empty bucket unless the gap between them is too large,
    which is a "last non-null" scan over the small per-bucket table.
    """
    gap = F.lit(int(gap_ms))
    if bucket_ms is None:
        bucket_ms = plan_bucket_ms(df, time_col)
    b = df.withColumn("_bucket", floor_to(time_col, bucket_ms))
    inner = Window.partitionBy(key, "_bucket").orderBy(time_col)
    prev = F.lag(time_col).over(inner)
    b = b.withColumn("_local_start", prev.isNull() | (F.col(time_col) - prev > gap))
    # Start of the local session of each row: the last local start so far.
    b = b.withColumn(
        "_local_session",
        F.max(F.when(F.col("_local_start"), F.col(time_col))).over(
            inner.rowsBetween(Window.unboundedPreceding, 0)),
    )
    per_bucket = b.groupBy(key, "_bucket").agg(
        F.min(time_col).alias("_first"),
        F.max(time_col).alias("_last"),
        F.max("_local_session").alias("_last_local"),
        F.count_if(F.col("_local_start")).alias("_n_local"),
    )
    order = Window.partitionBy(key).orderBy("_bucket")
    per_bucket = per_bucket.withColumn(
        "_opens", F.lag("_last").over(order).isNull()
        | (F.col("_first") - F.lag("_last").over(order) > gap))
    # Start of the session still open at the end of this bucket, if the
    # bucket decides it; otherwise it carries over from an earlier bucket.
    own = F.when(F.col("_opens") | (F.col("_n_local") > 1), F.col("_last_local"))
    per_bucket = per_bucket.withColumn(
        "_carried",
        F.last(own, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)),
    )
    joined = b.join(per_bucket.select(key, "_bucket", "_first", "_opens", "_carried"), [key, "_bucket"])
    first_session = F.col("_local_session") == F.col("_first")
    start = F.when(first_session & ~F.col("_opens"), F.col("_carried")).otherwise(F.col("_local_session"))
    return joined.withColumn(out, start).drop(
        "_bucket", "_local_start", "_local_session", "_first", "_opens", "_carried")
