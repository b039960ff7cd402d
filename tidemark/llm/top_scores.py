"""Exact search of the k highest inner products, by histograms of scores.

Every query meets every row, in blocks. Nothing is sorted on the way: the first
pass counts all scores of a query in wide bins, and the sums over all tasks tell
in which bin its k-th highest score lies. The next pass splits that bin, until a
bin is a single score. Only rows that reach this score are put out then, and
ties at it go to the smallest ids. A task sends on a few counts for a query,
however many rows it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.vectors import (
    check_exact, embeddings, inner_products, matrix, numbers, packed, whole_vectors,
)

QUERIES = 512  # in a block
ROWS = 8192  # in a block; 4 million scores are held at once
BINS = 2048  # of a histogram; a power of two, as all bin widths are
HELD = 8  # query blocks whose histograms a task keeps before it sends them on

QUERY_SCHEMA = "block bigint, query_ids binary, query_vectors binary, query_width int, low binary, above binary"


def _scores(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the queries, ids of the rows, and their scores; a query's own row has none (NaN)."""
    queries, ids = numbers(row["query_ids"]), numbers(row["ids"])
    scores = inner_products(matrix(row["query_vectors"], row["query_width"], len(queries)),
                            matrix(row["vectors"], row["width"], len(ids)))
    scores[queries[:, None] == ids] = np.nan
    return queries, ids, scores


def _top_counts(block: int, counts: np.ndarray, k: int) -> pa.RecordBatch:
    """The highest bins of every query, down to the one with its k-th score in this task.

    The k-th score of all rows can't be lower than that.
    """
    higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
    query, bins = np.nonzero((counts > 0) & (higher < k))
    return pa.RecordBatch.from_pydict({"block": np.full(len(query), block), "query": query, "bin": bins,
                                       "n": counts[query, bins]})


def _count_scores(pairs: DataFrame, span: int, width: int, k: int) -> DataFrame:
    """How many scores of every query lie in each bin between its `low` and `low + span`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            queries, _, scores = _scores(row)
            bins = np.floor((scores - numbers(row["low"])[:, None]) / width)
            query, place = np.nonzero((bins >= 0) & (bins < span // width))  # False for NaN
            if row["block"] not in held and len(held) == HELD:
                yield from (_top_counts(*item, k) for item in held.items())
                held = {}
            counts = held.setdefault(row["block"], np.zeros((len(queries), BINS), np.int64))
            counts += np.bincount(query * BINS + bins[query, place].astype(np.int64),
                                  minlength=counts.size).reshape(counts.shape)
        yield from (_top_counts(*item, k) for item in held.items())

    counted = pairs.mapInArrow(count, "block bigint, query bigint, bin bigint, n bigint")
    return counted.groupBy("block", "query", "bin").agg(F.sum("n").alias("n"))


def _narrowed(queries: DataFrame, counts: DataFrame, width: int, k: int) -> DataFrame:
    """Move every query's `low` to the bin that holds its k-th highest score.

    `above` counts the scores beyond that bin. With fewer than k rows, `low`
    stays below all scores.
    """
    def narrow(block: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        low, above = (numbers(block[c][0]) for c in ("low", "above"))
        bins = np.zeros((len(low), BINS), np.int64)
        bins[found["query"], found["bin"]] = found["n"]
        reached = bins[:, ::-1].cumsum(axis=1)[:, ::-1] + above[:, None]
        kth = np.maximum((reached >= k).sum(axis=1) - 1, 0)
        each = np.arange(len(low))
        return block.assign(low=[(low + kth * width).tobytes()],
                            above=[(reached[each, kth] - bins[each, kth]).tobytes()])

    return stored(queries.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        narrow, QUERY_SCHEMA), "query_blocks")


def _reaching(pairs: DataFrame, k: int) -> DataFrame:
    """Rows whose score reaches the query's `low`: of every block the first k, ties by id."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            queries, ids, scores = _scores(row)
            query, place = np.nonzero(scores >= numbers(row["low"])[:, None])
            score = scores[query, place].astype(np.int64)
            order = np.lexsort((ids[place], -score, query))
            query, place, score = query[order], place[order], score[order]
            first = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.RecordBatch.from_pydict({"query_id": queries[query[first]], "vec_id": ids[place[first]],
                                              "score": score[first]})

    return pairs.mapInArrow(pick, "query_id bigint, vec_id bigint, score bigint")


def top_scores(queries: DataFrame, rows: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The `k` rows with the highest inner product for every query, and all if there are fewer.

    Both tables have vec_id and embedding, whose components x count as
    floor(scale * x). Returns query_id, rank (from 1), vec_id and score; equal
    scores are ranked by vec_id. A row is no match of a query with its own
    vec_id. Rows without an id, a vector or with components that are no finite
    numbers are left out on both sides. Of vectors that differ in length, the
    shorter one counts as padded with zeros. A vec_id that repeats among the
    queries is one query, by its greatest vector; among the rows, every
    occurrence is a match of its own. Other columns are ignored.
    """
    queries = whole_vectors(queries, scale).groupBy("vec_id", "label").agg(F.max("vector").alias("vector"))
    queries = stored(queries, "query_vectors")
    blocks = packed(queries.repartition(-(-queries.count() // QUERIES) or 1, "vec_id"), QUERIES)
    rows = stored(packed(whole_vectors(rows, scale), ROWS), "vector_blocks")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "query_blocks")

    longest = [t.agg(F.max("longest")).first()[0] or 0.0 for t in (blocks, rows)]
    check_exact(longest[0] * longest[1])
    reach = 1 << int(longest[0] * longest[1] + 1).bit_length()  # no score is beyond it
    span = 2 * reach
    start = F.unhex(F.repeat(F.lit((-reach).to_bytes(8, "little", signed=True).hex()),
                             (F.length("ids") / 8).cast("int")))
    blocks = blocks.select(
        "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.col("width").alias("query_width"), start.alias("low"),
        F.unhex(F.repeat(F.lit("00"), F.length("ids"))).alias("above"))
    while span > 1:
        width = max(1, span // BINS)
        counts = stored(_count_scores(blocks.crossJoin(rows), span, width, k), "score_counts")
        blocks = _narrowed(blocks, counts, width, k)
        span = width
    found = stored(_reaching(blocks.crossJoin(rows), k), "matches")
    first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one. Columns: query_id, rank, vec_id, score."""
    rows = embeddings(spark, tables)
    return top_scores(rows.where(F.col("vec_id") % 100 == 0), rows)
