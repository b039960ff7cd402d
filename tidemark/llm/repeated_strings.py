"""Removing long byte strings that stand earlier in the corpus already.

A window is `width` bytes of one document. It is repeated if the same bytes
also start earlier: in a document with a smaller doc_id, or before it in the
same one. Every byte that a repeated window covers is removed.

Equal windows are neighbours in a suffix array. To build one in parts,
windows are dealt to buckets by their minimiser, the 16-byte seed with the
smallest hash, and neighbouring windows that share it travel as one piece of
text. Copies of a long passage are cut into the same pieces, so all but the
earliest of equal pieces are settled at once, in the block where they are read
and again in the bucket. What is left is sorted as suffixes, deep-shallow:

* shallow: a multikey quicksort, eight bytes at a time, that goes on only with
  suffixes still tied;
* deep: a blind trie for each group that is still tied after 64 bytes. It keeps
  only the places where its strings branch, so adding one takes a walk down and
  a single comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.window_runs import (
    FOUND, NO_ID, RUNS, group_runs, parcel, unpack, window_starts,
)
from tidemark.llm.wordbytes import mix, row_blocks, text_bytes

WIDTH = 100
SEED = 16
SHALLOW = 64  # bytes compared by the multikey quicksort
BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 2 << 20  # source text per bucket; about three times as much arrives


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from it as one big-endian integer (a view)."""
    padded = np.concatenate([data, np.zeros(SHALLOW + 8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded[:8].view(">u8"), (len(data) + SHALLOW,), (1,))


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every position."""
    eight = eight_bytes(data)
    halves = eight[: len(data)].astype(np.uint64), eight[8: len(data) + 8].astype(np.uint64)
    return mix(halves[0] * np.uint64(0x9E3779B97F4A7C15) + halves[1])


def minimisers(low: np.ndarray, width: int) -> np.ndarray:
    """The smallest seed hash in the `width` bytes from every position."""
    reach, wanted = 1, width - SEED + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    return low


class BlindTrie:
    """Groups equal strings of one length, added one by one.

    A node is [depth, {byte: node}], where its strings first differ; a leaf is
    a list of labels behind the string itself: (string, labels).
    """

    def __init__(self, length: int):
        self.length = length
        self.root = None
        self.groups: list[list[int]] = []

    def _leaf(self, string: bytes, label: int) -> tuple[bytes, list[int]]:
        self.groups.append([label])
        return string, self.groups[-1]

    def add(self, string: bytes, label: int) -> None:
        if self.root is None:
            self.root = self._leaf(string, label)
            return
        # Walk down by the branching bytes alone; any leaf will do if one is missing.
        node = self.root
        while type(node) is list:
            branches = node[1]
            node = branches.get(string[node[0]]) or next(iter(branches.values()))
        apart = int.from_bytes(string) ^ int.from_bytes(node[0])
        if not apart:
            node[1].append(label)
            return
        depth = self.length - (apart.bit_length() + 7) // 8
        above, at = None, self.root
        while type(at) is list and at[0] < depth:
            above, at = at, at[1][string[at[0]]]
        leaf = self._leaf(string, label)
        if type(at) is list and at[0] == depth:
            at[1][string[depth]] = leaf
            return
        branch = [depth, {node[0][depth]: at, string[depth]: leaf}]
        if above is None:
            self.root = branch
        else:
            above[1][string[above[0]]] = branch


def equal_windows(data: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Groups (indices into `starts`) of windows with the same `width` bytes, two or more each."""
    eight = eight_bytes(data)
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW, width - 7), 8):
        keys = eight[starts[order] + depth].astype(np.uint64)
        by = np.argsort(keys)
        if depth:  # before that, all are in one group
            by = by[np.argsort(group[by], kind="stable")]
        order, group, keys = order[by], group[by], keys[by]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
        number = np.cumsum(fresh) - 1
        tied = np.bincount(number, minlength=1)[number] > 1
        order, group = order[tied], number[tied]
    raw = data.tobytes()
    depth = min(SHALLOW, width - 7) // 8 * 8
    heads = np.flatnonzero(np.diff(group, prepend=-1))
    for members in np.split(order, heads[1:]) if len(order) else ():
        trie = BlindTrie(width - depth)
        for label, start in zip(members.tolist(), starts[members].tolist()):
            trie.add(raw[start + depth: start + width], label)
        yield from (np.array(g) for g in trie.groups if len(g) > 1)


def _earliest(texts: list[bytes], *order: np.ndarray) -> np.ndarray:
    """True for the first, in ascending `order`, of every group of equal texts."""
    first: dict[bytes, int] = {}
    keep = np.zeros(len(texts), bool)
    for i in np.lexsort(order[::-1]).tolist():
        if first.setdefault(texts[i], i) == i:
            keep[i] = True
    return keep


def _send(buckets: int, width: int):
    def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of windows and bucket of every piece of text."""
        starts = window_starts(offsets, width)
        least = minimisers(seed_hashes(data), width)[starts]
        heads, lengths = group_runs(starts, least)
        return starts[heads], lengths, (least[heads] % np.uint64(buckets)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                yield from block(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a],
                                 ids[a:b], keys[a:b])

    def block(data, offsets, ids, keys) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64),) * 3]
        for a, b in row_blocks(offsets, 1 << 20):
            start, windows, bucket = pieces(data[offsets[a]: offsets[b]],
                                            offsets[a: b + 1] - offsets[a])
            found.append((start + offsets[a], windows, bucket))
        start, windows, bucket = map(np.concatenate, zip(*found))
        raw = data.tobytes()
        texts = [raw[i:j] for i, j in zip(start.tolist(), (start + windows + width - 1).tolist())]
        row = np.searchsorted(offsets, start, "right") - 1
        first = start - offsets[row]
        fresh = _earliest(texts, ids[row], first)
        by = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.diff(bucket[by], prepend=-1))
        for at in np.split(by, edges[1:]) if len(by) else ():
            yield parcel(int(bucket[at[0]]), pa.Table.from_arrays(
                [pa.array(ids[row[at]]), pa.array(keys[row[at]]), pa.array(first[at]),
                 pa.array(windows[at]),
                 pa.array([texts[i] if fresh[i] else None for i in at.tolist()],
                          pa.large_binary())], schema=RUNS))

    return send


def _compare(width: int):
    def compare(parcels: pa.Table) -> pa.Table:
        runs, settled = unpack(parcels)
        if not len(runs):
            return settled
        texts = runs["text"].to_pylist()
        fresh = _earliest(texts, runs["doc_id"].to_numpy(), runs["first"].to_numpy())
        settled = pa.concat_tables([settled, runs.filter(pa.array(~fresh)).drop_columns("text")])
        runs = runs.filter(pa.array(fresh)).combine_chunks()
        data, offsets = text_bytes(runs["text"].chunk(0))
        starts = window_starts(offsets, width)
        row = np.searchsorted(offsets, starts, "right") - 1
        # A seed that stands only once, in one piece, cannot be part of a repeat.
        seeds = seed_hashes(data)
        least = minimisers(seeds, width)[offsets[:-1]]
        _, seed, pieces = np.unique(least, return_inverse=True, return_counts=True)
        own = np.add.reduceat(seeds == np.repeat(least, np.diff(offsets)), offsets[:-1], dtype=int)
        shared = ((pieces[seed] > 1) | (own > 1))[row]
        starts, row = starts[shared], row[shared]
        ids, first = runs["doc_id"].to_numpy()[row], runs["first"].to_numpy()[row]
        first = first + starts - offsets[row]
        later = np.zeros(len(starts), bool)
        for same in equal_windows(data, starts, width):
            place = list(zip(ids[same].tolist(), first[same].tolist()))
            least_place = min(place)
            later[same] = [p > least_place for p in place]
        hit = np.flatnonzero(later)
        heads, lengths = group_runs(starts[hit], row[hit])
        at = hit[heads]
        found = pa.Table.from_arrays(
            [pa.array(ids[at]), pa.array(runs["text_key"].to_numpy()[row[at]]),
             pa.array(first[at]), pa.array(lengths)], schema=settled.schema)
        return pa.concat_tables([settled, found])

    return compare


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Runs of repeated windows: doc_id, text_key, first (byte, from 0) and windows.

    `docs` has doc_id, text and text_key, which tells apart rows that share a doc_id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parcels = docs.select("doc_id", "text_key", "text").mapInArrow(
        _send(size // BUCKET_BYTES + 1, width), "bucket bigint, runs binary")
    return parcels.groupBy("bucket").applyInArrow(_compare(width), FOUND)


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                raw = (text.as_py() or "").encode()
                parts, end, count = [], 0, 0
                for start, windows in sorted((s["first"], s["windows"]) for s in found or ()):
                    if start > end or not count:
                        parts.append(raw[end:start])
                        count += 1
                    end = max(end, start + windows + width - 1)
                parts.append(raw[end:])
                kept.append(b"".join(parts))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                spans.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
                 pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def remove_repeated_strings(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the bytes of repeated windows.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed stretches)
    and kept, the bytes left. A cut can split a character, so `kept` is binary.
    Windows are judged on the input. Null texts are empty. Of rows that share
    a doc_id, the window that starts first counts as earlier, and equal starts
    don't remove each other. Rows without a doc_id come last.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"))
    found = stored(repeated_windows(docs, width), "repeated_strings")
    spans = found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("first", "windows")).alias("spans")).withColumnsRenamed(
            {"doc_id": "span_id", "text_key": "span_key"})
    same = ((F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("span_id"))
            & (F.col("text_key") == F.col("span_key")))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(width),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when 100-byte strings seen before are removed.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    return remove_repeated_strings(documents(spark, tables)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
