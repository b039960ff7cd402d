"""Packing documents into fixed-length token sequences for training.

Every partition packs its own documents in one pass over them and keeps only
a fixed number of open windows in memory (bounded-space online packing): a
document goes to the open window it fills best; if it fits in none, the
fullest window is closed. What is left open at the end of a partition is
merged into full windows. Nothing is shuffled, and a lost task is simply run
again on its input split.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.common import documents
from tidemark.llm.wordbytes import find_words, ragged, row_blocks, text_bytes, word_hashes

WINDOW = 2048
OPEN_WINDOWS = 64
END_OF_TEXT = 1
# A closing window is topped up with the front of the next document unless
# fewer tokens than this are missing.
LEAST_PIECE = 16


class WordTokenizer:
    """Token ids of many texts at once, encoding each distinct word only once.

    For tokenizers that drop white space and never join two words into one
    token. Known words are kept as compact arrays, up to `most_words` of them.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.firsts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: np.ndarray, texts: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(counts.sum()))
        firsts = len(self.ids) + np.cumsum(counts) - counts
        place = np.searchsorted(self.words, words)  # both are sorted
        self.words = np.insert(self.words, place, words)
        self.firsts = np.insert(self.firsts, place, firsts)
        self.counts = np.insert(self.counts, place, counts)
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows in a row, and the number of ids before each row."""
        words = find_words(data, offsets)
        distinct, at, which = np.unique(word_hashes(data, words), return_index=True,
                                        return_inverse=True)
        if len(self.words) + len(distinct) > self.most_words:
            self._forget()
        place = np.searchsorted(self.words, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.words)
        known[inside] = self.words[place[inside]] == distinct[inside]
        if not known.all():
            raw, new = data.tobytes(), at[~known]
            self._learn(distinct[~known], [
                raw[a:b].decode("utf-8", "replace")
                for a, b in zip(words.starts[new].tolist(), words.ends[new].tolist())
            ])
            place = np.searchsorted(self.words, distinct)
        counts = self.counts[place][which]
        ids = self.ids[ragged(self.firsts[place][which], counts)]
        return ids, np.concatenate([[0], np.cumsum(counts)])[words.rows]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int


class Packer:
    """Places pieces in windows of `size` tokens, keeping `most_open` windows open.

    Finished sequences, each a list of pieces, gather in `done`.
    """

    def __init__(self, size: int = WINDOW, most_open: int = OPEN_WINDOWS):
        self.size, self.most_open = size, most_open
        self.gaps: list[int] = []  # missing tokens of the open windows, ascending
        self.open: list[list[Piece]] = []  # in the order of `gaps`
        self.done: list[list[Piece]] = []

    def _keep(self, gap: int, pieces: list[Piece]) -> None:
        if gap == 0:
            self.done.append(pieces)
            return
        at = bisect.bisect(self.gaps, gap)
        self.gaps.insert(at, gap)
        self.open.insert(at, pieces)

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total = len(ids)

        def piece(start: int, end: int) -> Piece:
            return Piece(doc_id, start, ids[start:end].copy(), total)

        at = 0
        while total - at >= self.size:
            self.done.append([piece(at, at + self.size)])
            at += self.size
        while at < total:
            best = bisect.bisect_left(self.gaps, total - at)
            if best < len(self.gaps):
                gap, pieces = self.gaps.pop(best), self.open.pop(best)
                self._keep(gap - (total - at), [*pieces, piece(at, total)])
                return
            if len(self.gaps) < self.most_open:
                self._keep(self.size - (total - at), [piece(at, total)])
                return
            gap, pieces = self.gaps.pop(0), self.open.pop(0)
            if gap >= LEAST_PIECE:
                pieces.append(piece(at, at + gap))
                at += gap
            self.done.append(pieces)

    def finish(self) -> None:
        """Merge the windows still open into full ones; at most one stays short."""
        left, self.gaps, self.open = self.open, [], []
        window, room = [], self.size
        for piece in (p for pieces in left for p in pieces):
            while len(piece.ids):
                window.append(piece._replace(ids=piece.ids[:room]))
                piece = piece._replace(start=piece.start + len(piece.ids[:room]),
                                       ids=piece.ids[room:])
                room -= len(window[-1].ids)
                if room == 0:
                    self.done.append(window)
                    window, room = [], self.size
        if window:
            self.done.append(window)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _token_bytes(ids: np.ndarray) -> bytes:
    return ids.astype("<u2").tobytes()


# What a piece carries: its tokens as little-endian 16-bit integers, or the
# CRC-32 of its tokens as little-endian 32-bit integers.
CONTENTS = {
    "tokens": ("tokens", "binary", pa.binary(), _token_bytes),
    "checksum": ("ids_crc32", "bigint", pa.int64(), _checksum),
}


def pack_documents(docs: DataFrame, tokenizer: str, content: str = "tokens") -> DataFrame:
    """Pack every document of `docs` (doc_id, text) into sequences of 2048 tokens.

    `tokenizer` is the path of a tokenizer file on every executor; it must
    drop white space and have fewer than 65,536 ids. Each document ends with
    the id 1, so a null or empty text is that one token.

    One row per piece of a document: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (place in the
    sequence) and its content (see CONTENTS). Sequences are filled without
    gaps from offset 0; whatever is missing at their end is padding. Rows
    that repeat a doc_id are packed as documents of their own. A sequence_id
    is unique within the result.
    """
    name, sql_type, arrow_type, content_of = CONTENTS[content]
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
              (name, arrow_type), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
              ("offset", pa.int64())]
    arrow_schema = pa.schema(fields)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = Packer(), TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in packer.done:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p.ids), content_of(p.ids),
                                 p.doc_tokens, sequence, offset))
                    offset += len(p.ids)
                sequence += 1
            packer.done = []
            columns = zip(*rows) if rows else [[] for _ in fields]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, (_, t) in zip(columns, fields)], schema=arrow_schema)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            data, offsets = text_bytes(batch.column("text"))
            for a, b in row_blocks(offsets, 4 << 20):
                ids, edges = _tokenizer(tokenizer).encode(
                    data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                for doc_id, start, end in zip(doc_ids[a:b], edges, edges[1:]):
                    packer.add(doc_id, np.append(ids[start:end], np.uint32(END_OF_TEXT)))
                yield finished()
        packer.finish()
        yield finished()

    schema = (f"doc_id bigint, start bigint, length bigint, {name} {sql_type}, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    narrow = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return narrow.mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed with the word-level vocabulary, one row per piece.

    The tokenizer file is taken from the folder named by TOKENIZER_DIR.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, tables), tokenizer, "checksum")
