"""Words and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

These helpers run inside tasks on Arrow batches. A text column is one byte
array plus row offsets; words are positions into it, so nothing is turned
into Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

# A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a fixed one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = n + (n >> 3)
        for_each = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        for steps in for_each:
            steps[0] = 1
        _powers, _inverses = (np.cumprod(steps, dtype=np.uint64) for steps in for_each)
    return _powers, _inverses


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end]; equal spans hash alike wherever they lie."""
    powers, inverses = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and len(column) + 1 row offsets; null is empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, edges, data = column.buffers()
    edges = np.frombuffer(edges, np.int64 if large else np.int32)
    edges = edges[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[edges[0]: edges[-1]], edges - edges[0]


def row_blocks(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of at most `most_bytes` each; a longer row comes alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


class Words(NamedTuple):
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    rows: np.ndarray  # number of words before each row, and in all


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of bytes other than ASCII white space; no word crosses a row."""
    solid = ~IS_SPACE[data]
    edges = offsets[1:-1]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    inner = edges[edges < len(data)]
    begins[inner] = solid[inner]
    inner = edges[edges > 0] - 1
    stops[inner] = solid[inner]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return span_hashes(_BYTE_VALUES[data], words.starts, words.ends)


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... (count of them) of every span, joined."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """find_words and word_hashes in blocks, so that temporary arrays stay small."""
    parts, hashes, before = [], [np.zeros(0, np.uint64)], 0
    for a, b in row_blocks(offsets, 1 << 20):
        block = data[offsets[a]: offsets[b]]
        words = find_words(block, offsets[a: b + 1] - offsets[a])
        hashes.append(word_hashes(block, words))
        parts.append(Words(words.starts + offsets[a], words.ends + offsets[a],
                           words.rows[:-1] + before))
        before += len(words.starts)
    joined = [np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*parts)]
    starts, ends, rows = joined or [np.zeros(0, np.int64)] * 3
    return Words(starts, ends, np.append(rows, before)), np.concatenate(hashes)
