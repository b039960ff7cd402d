"""Groups of documents with nearly the same word shingles, found exactly.

A document is the set of its distinct runs of `width` words, A-Z in lower
case. Two documents are linked when the Jaccard similarity of their sets is
at least `percent` / 100; a group is everything that links connect.

Prefix filtering: sort every set by one global order, rare shingles first.
Two similar sets must share a shingle among the first (100 - percent) % of
either, so only documents that meet there are compared. A pair is dropped
before that if the sets' sizes differ too much (length), if too few shingles
follow the shared one (position), or if too different numbers of shingles fall
into the parts of the rest (suffix).

Documents with the same set are one node, and pairs that other links connect
already aren't compared (see components.linked_groups).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.components import linked_groups
from tidemark.llm.wordbytes import (
    LOWER, hashed_words, mix, row_blocks, span_hashes, text_bytes,
)

BLOCK_BYTES = 8 << 20
# Shingles in several sets of one block count as frequent. The most frequent of
# them, up to this bound, are kept in memory everywhere.
MOST_FREQUENT = 1_000_000
PARTS = 64  # ranges of hashes whose shingles are counted for the suffix filter


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than `width` has one shingle, all its words; a
    text without words has none.
    """
    words, hashes = hashed_words(LOWER[data], offsets)
    at = np.arange(len(hashes))
    ends = np.repeat(words.rows[1:], np.diff(words.rows))
    shingles = span_hashes(hashes, at, np.minimum(at + width, ends))
    out = []
    for a, b in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        part = np.sort(shingles[a: max(b - width + 1, min(a + 1, b))])
        out.append(part[np.diff(part, prepend=~part[:1]) != 0])
    return out


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit hash of a set, as a signed integer."""
    total = mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(total.view(np.int64)[0])


def _parts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each of 64 equal ranges of hashes, as 16-bit integers."""
    edges = np.searchsorted(shingles, np.arange(PARTS, dtype=np.uint64) << np.uint64(58))
    return np.minimum(np.diff(edges, append=len(shingles)), 65535).astype("<u2").tobytes()


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            sets = []
            for c, d in row_blocks(offsets[a: b + 1], 1 << 20):  # small temporary arrays
                part = offsets[a + c: a + d + 1]
                sets += shingle_sets(data[part[0]: part[-1]], part - part[0], width)
            yield batch.slice(a, b - a), sets
        del data, offsets, batch
        pa.default_memory_pool().release_unused()


def _summaries(docs: DataFrame, width: int) -> DataFrame:
    """One pass over the texts with two kinds of rows.

    doc_id, size, set_key and parts (see _parts) of every document; and shingle
    with the number of documents that have it, for those frequent in one block
    (set_key is null).
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "size", "set_key", "parts", "shingle"]
        for batch, sets in _blocks(batches, width):
            nothing = pa.nulls(len(sets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array(map(_set_key, sets), pa.int64()),
                 pa.array(map(_parts, sets), pa.binary()), nothing], names=names)
            every = np.sort(np.concatenate([*{_set_key(x): x for x in sets}.values()]))
            heads = np.flatnonzero(np.diff(every, prepend=~every[:1]))
            counts = np.diff(np.append(heads, len(every)))
            often = counts > 1
            nothing = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [nothing, pa.array(counts[often], pa.int64()), nothing,
                 pa.nulls(len(nothing), pa.binary()), pa.array(every[heads[often]].view(np.int64))],
                names=names)

    return docs.mapInArrow(summarise, "doc_id bigint, size bigint, set_key bigint, "
                                      "parts binary, shingle bigint")


def _frequent(summaries: DataFrame) -> np.ndarray:
    """The most frequent shingles, rarest first; their number is bounded."""
    top = (summaries.where("set_key is null").groupBy("shingle").agg(F.sum("size").alias("rows"))
           .orderBy(F.desc("rows"), "shingle").limit(MOST_FREQUENT).toPandas())
    return top["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _prefixes(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """The first shingles of every set in the global order, with their place in it."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, np.argsort(frequent)))

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_rank, ranks = shared.value
        common = by_rank[ranks]
        for _, sets in _blocks(batches, width):
            distinct = {_set_key(s): s for s in sets if len(s)}
            tokens, sizes, places = [np.zeros(0, np.uint64)], [], []
            for shingles in distinct.values():
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    often = common[at] == shingles
                    late = by_rank[np.sort(ranks[at[often]])]
                    shingles = np.concatenate([shingles[~often], late])
                # Similar sets share at least percent % of either one.
                tokens.append(shingles[: len(shingles) + percent * len(shingles) // -100 + 1])
                sizes.append(len(shingles))
                places.append(np.arange(len(tokens[-1])))
            counts = [len(t) for t in tokens[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(tokens).view(np.int64)),
                 pa.array(np.repeat(np.array([*distinct], np.int64), counts)),
                 pa.array(np.repeat(np.array(sizes, np.int64), counts)),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *places]))],
                names=["token", "set_key", "size", "place"])

    return docs.select("text").mapInArrow(
        prefix, "token bigint, set_key bigint, size bigint, place bigint")


def _may_match(a: Column, b: Column, percent: int) -> Column:
    """Length and positional filter for two sets (size, place) that share a shingle."""
    ahead = F.least(a.size - a.place, b.size - b.place)
    return ((100 * F.least(a.size, b.size) >= percent * F.greatest(a.size, b.size))
            & ((100 + percent) * ahead >= percent * (a.size + b.size)))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least percent / 100."""
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _suffix_filter(nodes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Drop pairs whose sets are spread too differently over the ranges of hashes.

    In every range, two sets differ by at least the difference of their counts.
    """

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2")
                    .reshape(-1, PARTS).astype(np.int64) for c in ("parts_a", "parts_b"))
            total = (batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy())
            most_common = total - np.abs(a - b).sum(axis=1)  # twice the shared shingles
            keep = (100 + percent) * most_common >= 2 * percent * total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    parts = nodes.select("set_key", "size", "parts")
    return (pairs.join(parts.toDF("b", "size_b", "parts_b"), "b")
            .join(parts.toDF("a", "size_a", "parts_a"), "a")
            .select("a", "b", "size_a", "size_b", "parts_a", "parts_b")
            .mapInArrow(alike, "a bigint, b bigint"))


def _links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int,
           percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar, each verified once.

    `nodes` describes each set_key and gives one doc_id that has it; only
    texts of pairs that pass the suffix filter are read again.
    """
    pairs = stored(_suffix_filter(nodes, pairs, percent), "filtered_pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _blocks(batches, width):
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(_set_key, found), pa.int64()),
                 pa.array([s.tobytes() for s in found], pa.binary())], names=["key", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(a.as_buffer(), np.uint64),
                            np.frombuffer(b.as_buffer(), np.uint64), percent)
                    for a, b in zip(batch.column("set_a"), batch.column("set_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    ids = nodes.join(wanted, "set_key").select(F.col("node_id"))
    texts = docs.join(ids, docs["doc_id"].eqNullSafe(ids["node_id"]), "left_semi").select("text")
    known = stored(texts.mapInArrow(sets, "key bigint, shingles binary"), "shingle_sets")
    known = known.dropDuplicates(["key"])
    full = (pairs.join(known.toDF("b", "set_b"), "b").join(known.toDF("a", "set_a"), "a")
            .select("a", "b", "set_a", "set_b"))
    return stored(full.mapInArrow(verify, "a bigint, b bigint"), "similar_pairs")


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of `docs` (doc_id, text).

    component_id is the smallest doc_id of the document's group, itself
    included. Null and empty texts have no shingles and are linked with
    nothing. Rows without a doc_id can link others, but never name a group
    unless it has no other rows (component_id is then null).
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    summaries = stored(_summaries(docs, width), "shingle_summaries")
    sizes = summaries.where("set_key is not null")
    nodes = stored(sizes.where("size > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node_id"), F.first("size").alias("size"),
        F.first("parts").alias("parts")), "shingle_set_nodes")
    tokens = stored(_prefixes(docs, _frequent(summaries), width, percent), "prefix_shingles")

    # The set that has a shingle earliest has the fewest rarer ones: it is the
    # original of edited copies rather than one of them.
    met = tokens.select("token", F.col("set_key").alias("node"), F.col("place").alias("rank"),
                        F.struct("size", "place").alias("info"))
    groups = linked_groups(met, lambda a, b: _may_match(a, b, percent),
                           lambda pairs: _links(docs, nodes, pairs, width, percent))
    groups = groups.toDF("set_key", "component")
    named = nodes.select("set_key", "node_id").join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    smallest = named.groupBy("component").agg(F.min("node_id").alias("component_id"))
    named = stored(named.join(smallest, "component").select("set_key", "component_id"),
                   "near_duplicate_groups")
    return sizes.drop("parts").join(named, "set_key", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with only the document of smallest doc_id from every group.

    Rows that share a doc_id are kept or dropped together. Rows without one
    are kept if their group has no document with an id.
    """
    groups = near_duplicate_groups(docs, width, percent)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 % alike.

    Columns: doc_id, n_shingles, component_id.
    """
    return near_duplicate_groups(documents(spark, tables), width=4, percent=85)
