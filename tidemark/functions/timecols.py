"""Time arithmetic on epoch-millisecond columns.

Windows here are computed on `bigint` milliseconds with exact integer
arithmetic (`pmod` floors toward minus infinity), so readings taken before
1970 land in the right window and no floating-point rounding can move a
reading across a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ms, size_ms: int) -> Column:
    """Largest multiple of `size_ms` not above `ms` (epoch-aligned window start)."""
    ms = col_of(ms)
    return ms - F.pmod(ms, F.lit(int(size_ms)))


def sliding_starts(ms, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts `s` (multiples of `slide_ms`) with `s <= ms < s + size_ms`.

    Latest start first. When `size_ms` is a multiple of `slide_ms` every row
    gets exactly `size_ms / slide_ms` starts.
    """
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    ms = col_of(ms)
    base = floor_to(ms, slide_ms)
    n = -(-size_ms // slide_ms)
    starts = F.array(*[base - F.lit(i * slide_ms) for i in range(n)])
    if size_ms % slide_ms == 0:
        return starts
    return F.filter(starts, lambda s: s > ms - F.lit(size_ms))


def ms_to_timestamp(ms) -> Column:
    """Epoch milliseconds to a (time-zone aware) timestamp."""
    return F.timestamp_millis(col_of(ms))


def timestamp_to_ms(ts) -> Column:
    """Timestamp to epoch milliseconds, rounding down."""
    return F.unix_millis(col_of(ts).cast("timestamp"))
