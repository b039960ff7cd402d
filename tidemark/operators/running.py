"""Running sums within keys that one task could not hold.

A plain `sum().over(partitionBy(key).orderBy(...))` sorts all rows of a key in one
task. Here the rows are range-partitioned by key and order, so a hot key spreads
over as many partitions as its share of the rows, and only one total per key and
partition is carried from each partition to the next.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import checkpointed


def running_sums(df: DataFrame, key: str, order: Sequence[str], sums: Mapping[str, str],
                 part: Column | None = None) -> DataFrame:
    """Add, for every `sums` entry (new column: summed column), its sum up to and including each row.

    `order` must tell the rows of a key apart; rows equal in it get their sums in no fixed order.
    With `part`, rows are cut by its values, which must never fall along `order`, such as
    the hour of a time. That saves a shuffle, if no part of a key is too large for a task.
    """
    # The partitions are written once, as totals and rows must agree on their borders.
    if part is None:
        df_parts = df.repartitionByRange(key, *order).withColumn("_part", F.spark_partition_id())
    else:
        df_parts = df.withColumn("_part", part)
    rows = checkpointed(df_parts)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(key, "_part").agg(*[F.sum(c).alias(f"_{out}") for out, c in sums.items()])
    carried = totals.select(key, "_part", *[F.coalesce(F.sum(f"_{out}").over(earlier), F.lit(0)).alias(f"_{out}")
                                            for out in sums])
    upto = Window.partitionBy(key, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("*", *[F.sum(c).over(upto).alias(out) for out, c in sums.items()])
    both = within.join(carried, [key, "_part"])
    return both.select(*df.columns, *[(F.col(out) + F.col(f"_{out}")).alias(out) for out in sums])
