"""Hard negatives: rows of another label that score almost as high as a positive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.vector_tree import best_in_windows, query_blocks, trees
from tidemark.llm.vectors import whole_vectors


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 5,
                   percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score little less.

    Both tables have vec_id, label and embedding, whose components x count as
    floor(scale * x). The score of a row is its inner product with the anchor;
    equal scores are ranked by vec_id. The positives of an anchor are its first
    `positives` other rows of the same label. Its negatives for one of them are
    the first `negatives` rows of other labels with `percent` to 100 percent of
    the positive's score (none if that is below zero).

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without an id, label or vector, or with components
    that are no finite numbers, are left out. The shorter of two vectors counts
    as padded with zeros. A vec_id that repeats among the anchors is one anchor,
    by its greatest label and vector; among the rows, every occurrence counts.
    Other columns are ignored.
    """
    anchors, rows = (whole_vectors(t.where("label is not null"), scale) for t in (anchors, rows))
    anchors = anchors.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row"))
    anchors = stored(anchors.select("vec_id", "row.label", "row.vector"), "anchors")
    tree = trees(rows)

    infinite = F.lit(float("inf"))
    anywhere = anchors.withColumn("lows", F.array(-infinite)).withColumn("highs", F.array(infinite))
    found = stored(_ranked(best_in_windows(query_blocks(anywhere), tree, positives, same_label=True), positives
                           ).select("query_id", (F.col("rank") - 1).cast("bigint").alias("window"),
                                    F.col("vec_id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), "positives")

    scores = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.array(*(
        F.max(F.when(F.col("window") == i, F.col("positive_score"))) for i in range(positives))).alias("scores"))
    windows = anchors.join(scores, "vec_id").withColumn("lows", F.transform("scores", lambda s: F.coalesce(
        F.ceil(s * percent / 100).cast("double"), infinite))).withColumn("highs", F.transform(
            "scores", lambda s: F.coalesce(s.cast("double"), -infinite)))
    near = _ranked(best_in_windows(query_blocks(windows), tree, negatives, same_label=False), negatives)
    return near.join(found, ["query_id", "window"]).select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
