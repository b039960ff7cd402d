"""Event-time watermarks on a recorded stream (a table in arrival order).

A row's watermark is the largest event time among the rows delivered
strictly before it, minus a fixed delay. On a stream Spark keeps this as
one number per micro-batch; on a table every row needs its own value, which
is a running maximum along arrival order.

A global `Window.orderBy` would put every row into one task. Instead the
running maximum is taken in two levels:

1. Rows are cut into buckets of consecutive arrival time, sized from the
   row count so that a bucket holds about `rows_per_bucket` rows. The
   maximum event time of every earlier bucket is a prefix maximum over the
   small table of per-bucket maxima; that table has at most `max_buckets`
   rows, so it is broadcast back with a known size bound.
2. Inside a bucket a window ordered by `(arrival_ms, seq)` gives the
   running maximum of the earlier rows of the same bucket.

Rows equal in the whole arrival key (replayed copies) are not before one
another: the running maximum taken over `ROWS ... 1 PRECEDING` is
corrected to its smallest value within each tie group, which is the value
the first copy sees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DELAY_MS = 12_000
_NONE = -(2**63)  # stands for "no earlier row" inside the running maximum
ARRIVAL_ORDER = ("arrival_ms", "seq")


@dataclass(frozen=True)
class Bucketing:
    """How arrival time is cut into buckets for the two-level running maximum."""

    origin_ms: int
    width_ms: int

    def bucket(self, arrival: str = "arrival_ms") -> Column:
        return F.floor((F.col(arrival) - F.lit(self.origin_ms)) / F.lit(self.width_ms)).cast("long")


def _parallelism(df: DataFrame) -> int:
    """Default parallelism of the session (shuffle partitions where the context is not reachable)."""
    try:
        return df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def plan_buckets(df: DataFrame, arrival: str = "arrival_ms", rows_per_bucket: int = 2_000_000,
                 max_buckets: int = 200_000, min_buckets: int | None = None) -> Bucketing:
    """Choose the bucket width from the span and the number of rows (one small aggregate)."""
    lo, hi, n = df.agg(F.min(arrival), F.max(arrival), F.count(F.lit(1))).first()
    if lo is None:
        return Bucketing(0, 1)
    if min_buckets is None:
        min_buckets = 4 * _parallelism(df)
    want = min(max_buckets, max(min_buckets, -(-n // rows_per_bucket)))
    span = hi - lo + 1
    width = max(1, -(-span // want))
    return Bucketing(int(lo), int(width))


def running_max_before(df: DataFrame, value: str = "event_ms", order=ARRIVAL_ORDER,
                       inclusive: bool = False, out: str = "running_max",
                       bucketing: Bucketing | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add `out`: the largest `value` among rows earlier in `order` (null if none).

    With `inclusive`, the row itself and its copies count too. With `keys`,
    the maximum runs separately per key (for example per sensor); the
    bucket-level prefix table then grows with the number of keys, so it is
    joined with a shuffle on (keys, bucket), the partitioning the in-bucket
    window needs anyway, rather than broadcast.
    """
    keys = tuple(keys)
    arrival = order[0]
    if bucketing is None:
        bucketing = plan_buckets(df, arrival)
    tagged = df.withColumn("_bucket", bucketing.bucket(arrival))
    per_bucket = tagged.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(*keys, "_bucket", F.max("_bucket_max").over(earlier).alias("_before"))

    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    if inclusive:
        run = F.max(value).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        fix = F.max
    else:
        # "No earlier row" must survive the tie correction: a null would be
        # skipped by min() and let a copy see its own value.
        run = F.coalesce(F.max(value).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(_NONE))
        fix = F.min
    ties = Window.partitionBy(*keys, "_bucket", *order)
    joined = tagged.join(prefix if keys else F.broadcast(prefix), [*keys, "_bucket"], "left")
    fixed = F.col("_run")
    return (
        joined
        .withColumn("_run", run)
        .withColumn("_run", fix("_run").over(ties))
        .withColumn("_run", F.when(fixed != F.lit(_NONE), fixed))
        .withColumn(out, F.greatest(F.col("_before"), F.col("_run")))
        .drop("_bucket", "_before", "_run")
    )


def with_watermark_ms(df: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, time_col: str = "event_ms",
                      order=ARRIVAL_ORDER, inclusive: bool = False, floor_ms: int | None = 0,
                      out: str = "watermark_ms", max_col: str | None = None,
                      bucketing: Bucketing | None = None) -> DataFrame:
    """Add each row's watermark: max(floor, largest earlier event time) - delay.

    `max_col`, if given, also keeps the running maximum itself (with the floor).
    """
    df = running_max_before(df, time_col, order, inclusive, "_max_before", bucketing)
    m = F.col("_max_before")
    if floor_ms is not None:
        m = F.greatest(F.lit(int(floor_ms)), m)
    df = df.withColumn(out, m - F.lit(int(delay_ms)))
    if max_col:
        df = df.withColumn(max_col, m)
    return df.drop("_max_before")


def final_watermark(df: DataFrame, delay_ms: int = DEFAULT_DELAY_MS, time_col: str = "event_ms") -> Column:
    """The watermark after the whole input, as a scalar subquery column."""
    return df.select((F.max(time_col) - F.lit(int(delay_ms))).alias("final_watermark_ms")).scalar()
