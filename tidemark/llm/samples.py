"""Bounded samples of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import is_held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> pd.DataFrame:
    """Up to `per_label` documents of every label, with their whole texts.

    `labels` has the columns doc_id and label. Documents are taken in the
    order of a hash of their id, so the sample is repeatable; held-out ids
    and null labels are left out. Only about twice `per_label` ids of a label
    are ranked, however many it has, and only the chosen texts are read into
    memory.
    """
    usable = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()
                          & ~is_held_out(F.col("doc_id"))).select("doc_id", "label")
    draw = F.xxhash64("doc_id")
    share = F.lit(2.0 * per_label) / F.col("rows")
    thinned = (usable.join(F.broadcast(usable.groupBy("label").agg(F.count("*").alias("rows"))),
                           "label")
               .where(F.pmod(draw, F.lit(1 << 32)) < share * (1 << 32)))
    by_draw = Window.partitionBy("label").orderBy(F.pmod(draw, F.lit(1 << 32)), "doc_id")
    chosen = (thinned.withColumn("place", F.row_number().over(by_draw))
              .where(F.col("place") <= per_label).select("doc_id", "label").distinct())
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .dropDuplicates(["doc_id", "label"])
            .select("doc_id", "label", F.coalesce("text", F.lit("")).alias("text"))
            .toPandas().sort_values(["label", "doc_id"], ignore_index=True))
