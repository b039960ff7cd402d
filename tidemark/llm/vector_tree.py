"""Search by inner product in packed R-trees, for the best rows within score windows.

Rows are packed by sort-tile-recursive: sorted by one coordinate and cut into
slabs, every slab by the next coordinate, down to leaves. A box holds the least
and greatest value of every coordinate in a leaf, which bounds the inner product
of a query with all rows of the leaf.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.vectors import check_exact, inner_products, matrix, numbers, padded, tables_of

TREE_ROWS = 65_536  # sorted together
LEAF_ROWS = 128
LEAVES = 64  # of a tree that is searched as one
QUERIES = 256  # that search a tree together
HELD = 8  # query blocks whose best rows a task keeps before it sends them on
HITS = 1 << 20  # that a query block holds before all but the best are dropped

TREE_SCHEMA = pa.schema([
    ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("width", pa.int32()),
    ("low_label", pa.int64()), ("high_label", pa.int64()), ("longest", pa.float64())])
QUERY_SCHEMA = pa.schema([
    ("query_ids", pa.binary()), ("query_labels", pa.binary()), ("query_vectors", pa.binary()),
    ("query_width", pa.int32()), ("lows", pa.binary()), ("highs", pa.binary()), ("windows", pa.int32()),
    ("low_query_label", pa.int64()), ("high_query_label", pa.int64()), ("query_longest", pa.float64())])
TREE_TYPE = ("ids binary, labels binary, vectors binary, width int, low_label bigint, high_label bigint, "
             "longest double")
QUERY_TYPE = ("query_ids binary, query_labels binary, query_vectors binary, query_width int, lows binary, "
              "highs binary, windows int, low_query_label bigint, high_query_label bigint, query_longest double")


def _longest(vectors: np.ndarray) -> float:
    return float(np.sqrt((vectors ** 2).sum(axis=1).max()))


def tiles(vectors: np.ndarray, rows: np.ndarray, column: int = 0) -> Iterator[np.ndarray]:
    """`rows` in an order that fills one leaf after another, slab by slab."""
    leaves = -(-len(rows) // LEAF_ROWS)
    left = vectors.shape[1] - column
    if leaves <= 1 or not left:
        yield rows
        return
    slabs = int(np.ceil(round(leaves ** (1 / left), 9)))
    size = -(-leaves // slabs) * LEAF_ROWS
    rows = rows[np.argsort(vectors[rows, column], kind="stable")]
    for start in range(0, len(rows), size):
        yield from tiles(vectors, rows[start:start + size], column + 1)


def trees(rows: DataFrame) -> DataFrame:
    """`rows` (vec_id, label, vector), packed into trees of neighbouring leaves."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches, TREE_ROWS):
            vectors = padded(table["vector"].chunk(0))
            ids, labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
            order = np.concatenate(list(tiles(vectors, np.arange(len(ids)))))
            for start in range(0, len(order), LEAVES * LEAF_ROWS):
                part = order[start:start + LEAVES * LEAF_ROWS]
                yield pa.RecordBatch.from_pylist([{
                    "ids": ids[part].tobytes(), "labels": labels[part].tobytes(),
                    "vectors": vectors[part].tobytes(), "width": vectors.shape[1],
                    "low_label": labels[part].min(), "high_label": labels[part].max(),
                    "longest": _longest(vectors[part])}], TREE_SCHEMA)

    # Rows of one label and near values of the first coordinate come together;
    # ids cut groups of copies, however large.
    n = max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TREE_ROWS)
    keys = ["label", F.get("vector", F.lit(0)), "vec_id"]
    return stored(rows.select("vec_id", "label", "vector").repartitionByRange(n, *keys).sortWithinPartitions(
        *keys).mapInArrow(pack, TREE_TYPE), "vector_trees")


def query_blocks(queries: DataFrame) -> DataFrame:
    """`queries` (vec_id, label, vector, lows, highs) in blocks of near labels."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables_of(batches, QUERIES):
            vectors, lows, highs = (padded(table[c].chunk(0)) for c in ("vector", "lows", "highs"))
            labels = table["label"].to_numpy()
            yield pa.RecordBatch.from_pylist([{
                "query_ids": table["vec_id"].to_numpy().tobytes(), "query_labels": labels.tobytes(),
                "query_vectors": vectors.tobytes(), "query_width": vectors.shape[1], "lows": lows.tobytes(),
                "highs": highs.tobytes(), "windows": lows.shape[1], "low_query_label": labels.min(),
                "high_query_label": labels.max(), "query_longest": _longest(vectors)}], QUERY_SCHEMA)

    n = -(-queries.count() // QUERIES) or 1
    return stored(queries.select("vec_id", "label", "vector", "lows", "highs").repartitionByRange(
        n, "label", "vec_id").sortWithinPartitions("label", "vec_id").mapInArrow(pack, QUERY_TYPE), "query_blocks")


class Search:
    """The best `k` rows so far for every query and score window of a block."""

    def __init__(self, row: dict, k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.ids, self.labels = numbers(row["query_ids"]), numbers(row["query_labels"])
        self.vectors = matrix(row["query_vectors"], row["query_width"], len(self.ids))
        self.lows, self.highs = (matrix(row[c], row["windows"], len(self.ids)) for c in ("lows", "highs"))
        self.best = np.full((*self.lows.shape, k), -np.inf)  # scores in ascending order
        self.hits: list[np.ndarray] = []
        self.n_hits = 0

    def wanting(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which queries (rows) may find something in which boxes, given bounds of their scores.

        A box is left out if it lies outside all windows of a query, or strictly
        below its k-th best row in them.
        """
        least = np.maximum(self.lows, self.best[:, :, 0])
        return ((high[:, :, None] >= least[:, None]) & (low[:, :, None] <= self.highs[:, None])).any(axis=2)

    def bounds(self, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of every query with any point of every box."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return (inner_products(up, lows) + inner_products(down, highs),
                inner_products(up, highs) + inner_products(down, lows))

    def visit(self, row: dict) -> None:
        """Search one tree, the boxes with the highest bound first."""
        ids, labels = numbers(row["ids"]), numbers(row["labels"])
        vectors = matrix(row["vectors"], row["width"], len(ids))
        starts = np.arange(0, len(ids), LEAF_ROWS)
        low, high = self.bounds(np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))
        queue = [(-bound, leaf) for leaf, bound in enumerate(high.max(axis=0))]
        heapq.heapify(queue)
        while queue:
            leaf = heapq.heappop(queue)[1]
            queries = np.flatnonzero(self.wanting(low[:, leaf:leaf + 1], high[:, leaf:leaf + 1])[:, 0])
            if len(queries):
                part = slice(starts[leaf], starts[leaf] + LEAF_ROWS)
                self.add(queries, ids[part], labels[part], vectors[part])

    def add(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = inner_products(self.vectors[queries], vectors)
        fits = (self.labels[queries, None] == labels) == self.same_label
        scores[~fits | (self.ids[queries, None] == ids)] = -np.inf
        for window in range(self.lows.shape[1]):
            least = np.maximum(self.lows[queries, window], self.best[queries, window, 0])[:, None]
            found = (scores >= least) & (scores <= self.highs[queries, window, None]) & (scores > -np.inf)
            some = np.flatnonzero(found.any(axis=1))
            if not len(some):
                continue
            best = np.concatenate([self.best[queries[some], window],
                                   np.where(found[some], scores[some], -np.inf)], axis=1)
            self.best[queries[some], window] = np.sort(best, axis=1)[:, -self.k:]
            query, place = np.nonzero(found)
            self.hits.append(np.stack([queries[query], np.full(len(query), window), ids[place],
                                       scores[query, place].astype(np.int64)]))
            self.n_hits += len(query)
        if self.n_hits > HITS:
            self.hits = [self.best_hits()]
            self.n_hits = self.hits[0].shape[1]

    def best_hits(self) -> np.ndarray:
        """Query, window, id and score of the first `k` hits of each window, ties by id."""
        hits = np.concatenate([np.zeros((4, 0), np.int64), *self.hits], axis=1)
        hits = hits[:, np.lexsort((hits[2], -hits[3], hits[1], hits[0]))]
        group = hits[0] * self.lows.shape[1] + hits[1]
        return hits[:, np.arange(len(group)) - np.searchsorted(group, group) < self.k]

    def result(self) -> pa.RecordBatch:
        query, window, ids, scores = self.best_hits()
        return pa.RecordBatch.from_pydict({"query_id": self.ids[query], "window": window, "vec_id": ids,
                                           "score": scores})


def best_in_windows(queries: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """At least the best `k` rows for every query and score window, ties by vec_id.

    `queries` comes from `query_blocks`, `rows` from `trees`. Only rows of the
    query's own label are searched, or only the others. Returns query_id,
    window (from 0), vec_id and score; tasks add their own best rows.
    """
    longest = [t.agg(F.max(c)).first()[0] or 0.0 for t, c in ((queries, "query_longest"), (rows, "longest"))]
    check_exact(longest[0] * longest[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, Search] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            block = row["query_ids"]
            if block not in held and len(held) == HELD:
                yield from (s.result() for s in held.values())
                held = {}
            if block not in held:
                held[block] = Search(row, k, same_label)
            held[block].visit(row)
        yield from (s.result() for s in held.values())

    pairs = queries.crossJoin(rows)
    if same_label:
        pairs = pairs.where("low_label <= high_query_label and high_label >= low_query_label")
    return stored(pairs.mapInArrow(search, "query_id bigint, window bigint, vec_id bigint, score bigint"),
                  "rows_in_windows")
