"""Repeatable pseudo-random draws.

`rand(seed)` depends on how rows are split into partitions. A draw here is
a pure function of (seed, row number, tag) instead: the first 13 hex digits
of an MD5 digest, read as an integer and divided by 2^52. The same rows get
the same values under any partitioning, as a table or as a stream, and the
formula is easy to restate in SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of

_TWO_POW_52 = float(2**52)


def uniform(seed: int, seq, tag: str) -> Column:
    """Uniform double in [0, 1) drawn for row `seq` and field `tag`."""
    text = F.concat_ws(":", F.lit(str(seed)), col_of(seq).cast("string"), F.lit(tag))
    hex13 = F.substring(F.md5(text), 1, 13)
    return F.conv(hex13, 16, 10).cast("long").cast("double") / F.lit(_TWO_POW_52)


def uniform_int(seed: int, seq, tag: str, n: int) -> Column:
    """Uniform integer in [0, n)."""
    return F.floor(uniform(seed, seq, tag) * F.lit(n)).cast("long")
