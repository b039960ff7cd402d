"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text: its SHA-256
digest and the id of the document that stands for it. It is bucketed and
sorted by digest, so checking new documents shuffles only the new digests;
the index itself is read in place and merged.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space. A null text counts as empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SPACES, clean_name, documents, stored
from tidemark.workspace import run_folder


def text_digest(text: Column) -> Column:
    """SHA-256 of the white-space-normalised text, as 32 bytes."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")
    return F.unhex(F.sha2(spaced.cast("binary"), 256))


class DigestIndex:
    """A digest index in `folder`; the folder is created on first use.

    `buckets` is fixed when the folder is first written and must be given
    again whenever it is reopened. Size it so that one bucket of the final
    index (about 50 bytes a text) fits a task.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{folder}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, firsts: DataFrame) -> None:
        """Add the rows (digest, keep_id) whose digest the index lacks."""
        fresh = firsts.select("digest", "keep_id").join(self.read(), "digest", "left_anti")
        (fresh.repartition(self.buckets, "digest")
         .write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Index the texts of `docs` (doc_id, text) and say which documents stay.

    Returns doc_id, keep_id, group_size, kept and digest for every row.
    `keep_id` is the document that stands for the text: the one already
    indexed, else the smallest doc_id of this batch. `group_size` counts the
    rows of this batch with the text. Running the same batch again changes
    neither the index nor the answer.

    Rows that repeat both doc_id and text are the same document and share its
    verdict. A null doc_id stays only if no row with an id has the text.
    """
    digests = stored(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                    text_digest(F.col("text")).alias("digest")),
        "text_digests",
    )
    # One row per text before anything is joined: copies of one text, however
    # many, are counted where they are read.
    groups = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                           F.count(F.lit(1)).alias("group_size"))
    index.append(groups)
    # Written first, so that the last join reads two shuffles, and Spark can
    # split the partition of a text with very many copies.
    verdicts = stored(groups.select("digest", "group_size").join(index.read(), "digest"),
                      "text_verdicts")
    return digests.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def drop_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """`docs` with one row for every text that `index` lacks; the texts are added to it.

    Of equal texts, the row with the smallest doc_id stays. All columns are
    kept as they are. Of rows that repeat both doc_id and text, one stays. Running
    the same batch again gives the same rows.
    """
    digest = clean_name(docs, "digest")
    tagged = docs.withColumn(digest, text_digest(F.col("text")))
    index.append(tagged.groupBy(F.col(digest).alias("digest")).agg(
        F.min(F.col("doc_id").cast("bigint")).alias("keep_id")))
    keep = index.read().toDF("indexed_digest", "indexed_id")
    # The id is part of the key, so the copies of one text spread over all
    # tasks and all but one of them fall away there.
    same = (tagged[digest] == keep["indexed_digest"]) & tagged["doc_id"].eqNullSafe(keep["indexed_id"])
    return (tagged.join(keep, same, "left_semi")
            .dropDuplicates([digest, "doc_id"]).select(*docs.columns))


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in the shared folder, with a bucket for each shuffle partition."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, run_folder(spark, "digest_index"), buckets)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat the text of another one, over the whole table.

    Columns: doc_id, keep_id, group_size, kept, text_sha256.
    """
    return find_copies(documents(spark, tables), new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


EXACT_COPIES_SQL = r"""
WITH t AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM t
WINDOW same AS (PARTITION BY text_sha256)
"""
