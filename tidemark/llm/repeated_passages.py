"""Removing passages that another document has already: repeated word windows.

A window is `width` consecutive words of one document. It is repeated if the
same words also stand, in a row, in a document with a smaller doc_id. Every
word that a repeated window covers is removed.

To compare all windows without writing each of them out, consecutive windows
travel together (super-k-mers). A window's minimiser is its three-word run
with the smallest hash. Neighbouring windows mostly share it, and equal
windows always do. So the text under a run of windows with one minimiser is
sent, as one piece, to the bucket of that minimiser; there it is cut into
windows again, and sorting brings equal ones together.

Windows that repeat within one block of input are settled where they are
read. However common a passage is, only its first copy of each block travels.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, stored
from tidemark.llm.window_runs import (
    FOUND, NO_ID, RUNS, group_runs, parcel, unpack, window_starts,
)
from tidemark.llm.wordbytes import hashed_words, mix, row_blocks, span_hashes, text_bytes

WIDTH = 13
SEED_WORDS = 3  # length of a minimiser
BLOCK_BYTES = 8 << 20  # text compared before anything travels
BUCKET_BYTES = 2 << 20  # source text per bucket; about three times as much arrives


def repeated(words: np.ndarray, starts: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """For each window, whether it also occurs under a smaller owner.

    Windows are equal if two independent 64-bit hashes of their words agree.
    """
    first = span_hashes(words, starts, starts + width)
    order = np.argsort(first)
    second = span_hashes(mix(words + np.uint64(1)), starts, starts + width)[order]
    first = first[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    heads = np.flatnonzero(fresh)
    out = np.zeros(len(order), bool)
    if len(heads):
        smallest = np.minimum.reduceat(owners[order], heads)
        out[order] = owners[order] > np.repeat(smallest, np.diff(np.append(heads, len(order))))
    return out


def _minimisers(words: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash of three words in a row within each run of `width` words."""
    at = np.arange(max(len(words) - SEED_WORDS + 1, 0))
    low, reach, wanted = span_hashes(words, at, at + SEED_WORDS), 1, width - SEED_WORDS + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
        reach += step
    return low


def _send(buckets: int, width: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            keys = batch.column("text_key").to_numpy(zero_copy_only=False)
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                yield from block(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a],
                                 ids[a:b], keys[a:b])

    def block(data, offsets, ids, keys) -> Iterator[pa.RecordBatch]:
        words, hashes = hashed_words(data, offsets)
        starts = window_starts(words.rows, width)
        rows = np.searchsorted(words.rows, starts, "right") - 1
        known = repeated(hashes, starts, ids[rows], width)

        def described(at: np.ndarray, lengths: np.ndarray, texts) -> pa.Table:
            row = rows[at]
            return pa.Table.from_arrays(
                [pa.array(ids[row]), pa.array(keys[row]),
                 pa.array(starts[at] - words.rows[row]), pa.array(lengths),
                 pa.array(texts, pa.large_binary())], schema=RUNS)

        parcels = []
        settled = np.flatnonzero(known)
        heads, lengths = group_runs(starts[settled])
        if len(heads):
            bucket = int(hashes[0] % np.uint64(buckets))
            parcels.append((bucket, described(settled[heads], lengths, [None] * len(heads))))
        open_ = np.flatnonzero(~known)
        least = _minimisers(hashes, width)[starts[open_]]
        heads, lengths = group_runs(starts[open_], least)
        bucket = (least[heads] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        heads, lengths, bucket = open_[heads][order], lengths[order], bucket[order]
        raw = data.tobytes()
        last = starts[heads] + lengths + width - 2
        edges = np.flatnonzero(np.diff(bucket, prepend=-1))
        for a, b in zip(edges, [*edges[1:], len(bucket)]):
            texts = [raw[i:j] for i, j in zip(words.starts[starts[heads[a:b]]].tolist(),
                                              words.ends[last[a:b]].tolist())]
            parcels.append((int(bucket[a]), described(heads[a:b], lengths[a:b], texts)))
        yield from (parcel(*p) for p in parcels)

    return send


def _compare(width: int):
    def compare(parcels: pa.Table) -> pa.Table:
        runs, settled = unpack(parcels)
        if not len(runs):
            return settled
        words, hashes = hashed_words(*text_bytes(runs["text"].chunk(0)))
        starts = window_starts(words.rows, width)
        row = np.searchsorted(words.rows, starts, "right") - 1
        ids = runs["doc_id"].to_numpy()
        hit = np.flatnonzero(repeated(hashes, starts, ids[row], width))
        heads, lengths = group_runs(starts[hit])
        at, row = starts[hit[heads]], row[hit[heads]]
        found = pa.Table.from_arrays(
            [pa.array(ids[row]), pa.array(runs["text_key"].to_numpy()[row]),
             pa.array(runs["first"].to_numpy()[row] + at - words.rows[row]), pa.array(lengths)],
            schema=settled.schema)
        return pa.concat_tables([settled, found])

    return compare


def repeated_windows(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Runs of repeated windows: doc_id, text_key, first (word, from 0) and windows.

    `docs` has doc_id, text and text_key, which tells apart rows that share a doc_id.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    parcels = docs.select("doc_id", "text_key", "text").mapInArrow(
        _send(buckets, width), "bucket bigint, runs binary")
    return parcels.groupBy("bucket").applyInArrow(
        _compare(width), FOUND)


def _cut(width: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["first"]: span["first"] + span["windows"] + width - 1] = False
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(compress(words, keep) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])

    return cut


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the words of repeated windows.

    Columns: doc_id, n_words, n_removed and kept_text, the words left, joined
    by one space. Windows are judged on the input: a passage stays in the
    document with the smallest doc_id that has it. Null texts have no words.
    Rows with the same doc_id don't count as repeating each other; rows
    without one come last and don't remove anything from other rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                       F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_key"))
    found = stored(repeated_windows(docs, width), "repeated_windows")
    spans = found.groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("first", "windows")).alias("spans")).withColumnsRenamed(
            {"doc_id": "span_id", "text_key": "span_key"})
    same = ((F.coalesce("doc_id", F.lit(int(NO_ID))) == F.col("span_id"))
            & (F.col("text_key") == F.col("span_key")))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut(width), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when 13-word windows seen before are removed.

    Columns: doc_id, n_words, n_removed, kept_sha256.
    """
    return remove_repeated_passages(documents(spark, tables)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256)
        .alias("kept_sha256"))
