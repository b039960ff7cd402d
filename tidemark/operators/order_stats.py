"""Exact order statistics (k-th smallest value) without sorting the whole column.

`percentile_disc` would gather every value of the column into one
aggregation buffer. This is a radix select instead: values are
non-negative 64-bit integers, looked at 16 bits at a time from the top.
Each level counts the values that share the prefix chosen so far, grouped
by their next 16 bits (a partial aggregation, so a value repeated a
billion times costs one row per task), then picks the digit where the
cumulative count reaches the wanted rank. Four levels give the exact value.

All intermediate tables are bounded: at most 65,536 digits times the
number of wanted ranks. Only the chosen prefixes travel back to the scan,
as a broadcast of one row per wanted rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import checkpointed

_DIGIT_BITS = 16
_SHIFTS = (48, 32, 16, 0)


def kth_smallest(values: DataFrame, value_col: str, targets: DataFrame,
                 rank_col: str = "k", key_col: str = "target", max_value: int | None = None) -> DataFrame:
    """For each target row (key, k), the k-th smallest (1-based) of `values[value_col]`.

    Values must be non-negative and fit in a signed 64-bit integer. Targets
    whose rank exceeds the number of values get no row. With `max_value`
    (an upper bound of the values), the levels above its highest digit are
    skipped. Returns columns (key_col, "value").
    """
    shifts = _SHIFTS
    if max_value is not None:
        shifts = tuple(sh for sh in _SHIFTS if sh == 0 or (max_value >> sh) > 0)
    v = values.select(F.col(value_col).cast("long").alias("_v"))
    state = targets.select(
        F.col(key_col).alias("_key"),
        F.col(rank_col).cast("long").alias("_need"),
        F.lit(0).cast("long").alias("_prefix"),
    )
    for shift in shifts:
        upper = shift + _DIGIT_BITS
        prefix_of_v = F.shiftrightunsigned("_v", upper) if upper < 64 else F.lit(0).cast("long")
        digit_of_v = F.shiftrightunsigned("_v", shift).bitwiseAND(F.lit((1 << _DIGIT_BITS) - 1))
        matched = v.join(
            F.broadcast(state.select("_key", "_prefix")),
            prefix_of_v == F.col("_prefix"),
        )
        counts = matched.groupBy("_key", "_prefix", digit_of_v.alias("_digit")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        w = Window.partitionBy("_key").orderBy("_digit").rowsBetween(Window.unboundedPreceding, 0)
        cum = counts.withColumn("_cum", F.sum("_n").over(w))
        picked = cum.join(state.select("_key", "_need"), "_key").filter(
            (F.col("_cum") >= F.col("_need")) & (F.col("_cum") - F.col("_n") < F.col("_need"))
        )
        # The chosen prefixes (one row per target) are used twice by the
        # next level; a reliable checkpoint keeps each level from
        # recomputing all the levels before it.
        state = checkpointed(picked.select(
            "_key",
            (F.col("_need") - (F.col("_cum") - F.col("_n"))).alias("_need"),
            (F.shiftleft("_prefix", _DIGIT_BITS) + F.col("_digit")).alias("_prefix"),
        ))
    return state.select(F.col("_key").alias(key_col), F.col("_prefix").alias("value"))
