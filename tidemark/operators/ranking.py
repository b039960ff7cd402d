"""Row numbers in a global order without a single-task window.

`row_number() OVER (ORDER BY c)` sorts the whole table in one task. Here
the table is range-partitioned on the order column instead (Spark samples
the column to choose the bounds), each range is numbered locally, and a
prefix sum over the per-range counts (one row per range) shifts the local
numbers to global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.workspace import checkpointed


def global_row_number(df: DataFrame, order_col: str, out: str = "rank",
                      n_ranges: int | None = None) -> DataFrame:
    """Add `out` = 0-based position of each row in ascending `order_col` order.

    Ties in `order_col` are numbered in an unspecified order.
    """
    spark = df.sparkSession
    if n_ranges is None:
        n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: ranges are sampled, and sampling twice gives other bounds.
    ranged = checkpointed(df.repartitionByRange(n_ranges, order_col)
                          .withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(order_col)) - F.lit(1))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    out_df = local.join(F.broadcast(offsets), "_range")
    return out_df.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_range", "_local", "_offset")
