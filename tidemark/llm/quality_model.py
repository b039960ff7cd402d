"""A learned quality score for documents.

Words get vectors by random indexing: every word has a fixed random vector,
and its context vector is the sum of the random vectors of the words around
it in the sample. So do word shapes (letters, capitals, digits and runs of
punctuation), which cover the words that the sample lacks. A document is the
mean of its words' vectors; a small two-layer network turns it into a
probability, calibrated by a temperature on part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import documents, is_held_out
from tidemark.llm.samples import labelled_sample
from tidemark.llm.wordbytes import (
    Words, find_words, row_blocks, span_hashes, text_bytes, word_hashes,
)

WORD_SLOTS, SHAPE_SLOTS = 1 << 16, 1 << 12
DIMENSIONS = 32
REACH = 2  # words on either side that count as context
LEAST_SEEN = 5  # rarer words have no context vector
TEXTS_PER_LABEL = 3000  # bound of the sample the model is fitted on
HIDDEN = 32
FEATURES = 3 * DIMENSIONS + 3
GOOD = 0.3  # least score of a document predicted as good

# Classes of bytes in a word's shape: a-z and other letters, A-Z, 0-9, and every other sign itself.
_CLASSES = np.arange(256, dtype=np.uint64)
_CLASSES[97:123] = _CLASSES[128:] = 97
_CLASSES[65:91], _CLASSES[48:58] = 65, 48


def word_slots(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash slots of every word and of its shape (runs of one class count once)."""
    kinds = _CLASSES[data]
    fresh = np.ones(len(kinds), bool)
    fresh[1:] = kinds[1:] != kinds[:-1]
    fresh[words.starts] = True
    before = np.concatenate([[0], np.cumsum(fresh)])
    shapes = span_hashes(kinds[fresh] + np.uint64(1), before[words.starts], before[words.ends])
    hashes = word_hashes(data, words)
    return (hashes % np.uint64(WORD_SLOTS)).astype(np.int64), (
        shapes % np.uint64(SHAPE_SLOTS)).astype(np.int64)


def random_vectors(slots: int, seed: int) -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1."""
    draws = np.random.default_rng(seed).random((slots, DIMENSIONS))
    return ((draws < 0.125).astype(np.float32) - (draws > 0.875)).astype(np.float32)


def context_vectors(units: list[np.ndarray], slots: int, seed: int) -> np.ndarray:
    """Unit-length sums of the random vectors around each slot, over all texts in `units`."""
    index = random_vectors(slots, seed)
    total, seen = np.zeros((slots, DIMENSIONS)), np.zeros(slots)
    for text in units:
        around = np.zeros((len(text), DIMENSIONS), np.float32)
        for step in range(1, REACH + 1):
            around[step:] += index[text[:-step]]
            around[:-step] += index[text[step:]]
        np.add.at(total, text, around)
        seen += np.bincount(text, minlength=slots)
    total[seen < LEAST_SEEN] = 0
    return (total / np.maximum(np.linalg.norm(total, axis=1), 1e-9)[:, None]).astype(np.float32)


class QualityModel(NamedTuple):
    words: np.ndarray  # context vector, then random vector, of every word slot
    shapes: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        words = find_words(data, offsets)
        names, shapes = word_slots(data, words)
        out = np.zeros((len(offsets) - 1, FEATURES), np.float32)
        for row, a, b in zip(out, words.rows, words.rows[1:]):
            if b > a:
                pooled = self.words[names[a:b]].mean(axis=0)
                row[: DIMENSIONS] = pooled[: DIMENSIONS]
                row[DIMENSIONS: 2 * DIMENSIONS] = self.shapes[shapes[a:b]].mean(axis=0)
                # The mean of random vectors is short when many different words
                # share the text, and long when a few are repeated.
                row[2 * DIMENSIONS: 3 * DIMENSIONS] = np.abs(pooled[DIMENSIONS:])
                row[-3] = (names[a + 1: b] == names[a: b - 1]).sum() / (b - a)
                row[-2] = np.log(np.square(pooled[DIMENSIONS:]).sum() + 1e-3)
                row[-1] = np.log(b - a)
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        return _sigmoid(_forward((features - self.centre) / self.scale, self.layers)[1]
                        / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, hidden @ w2 + b2[0]


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 600) -> tuple[np.ndarray, ...]:
    """Logistic loss with weight decay, minimised by Adam on the whole sample."""
    draw = np.random.default_rng(5)
    layers = [draw.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, np.sqrt(1 / HIDDEN), HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    for step in range(1, steps + 1):
        hidden, logit = _forward(x, tuple(layers))
        error = (_sigmoid(logit) - y) / len(y)
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [x.T @ back, back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        for p, g, m, v in zip(layers, slopes, first, second):
            g += 1e-4 * p
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return tuple(p.astype(np.float32) for p in layers)


def fit(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Fit vectors, network and temperature; `texts` must be a bounded sample.

    Without both labels in the sample, every score is the share of label 1
    (one half for an empty sample).
    """
    columns = [text_bytes(pa.array([t])) for t in texts]
    units = [word_slots(data, find_words(data, edges)) for data, edges in columns]
    words = np.concatenate([context_vectors([u[0] for u in units], WORD_SLOTS, 1),
                            random_vectors(WORD_SLOTS, 2)], axis=1)
    shapes = context_vectors([u[1] for u in units], SHAPE_SLOTS, 3)
    blank = QualityModel(words, shapes, np.zeros(FEATURES, np.float32),
                         np.ones(FEATURES, np.float32),
                         (np.zeros((FEATURES, 1)), np.zeros(1), np.zeros(1), np.zeros(1)), 1.0)
    y = np.asarray(labels, np.float32)
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean(), 1e-6, 1 - 1e-6) if len(y) else 0.5
        return blank._replace(layers=(*blank.layers[:3], np.array([np.log(share / (1 - share))])))
    x = np.concatenate([blank.features(data, edges) for data, edges in columns])
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - centre) / scale
    calibration = np.arange(len(y)) % 5 == 0
    if len(y) < 50 or len(set(y[~calibration].tolist())) < 2:
        calibration[:] = False
    layers = train_network(x[~calibration], y[~calibration])
    held = calibration if calibration.any() else ~calibration
    logit, truth = _forward(x[held], layers)[1], y[held]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(logit / temperature), 1e-7, 1 - 1e-7)
        return -np.mean(truth * np.log(p) + (1 - truth) * np.log(1 - p))

    return blank._replace(centre=centre, scale=scale, layers=layers,
                          temperature=float(min(np.geomspace(0.25, 16, 49), key=loss)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of the documents that `labels` (doc_id, quality) marks."""
    marks = labels.select("doc_id", F.col("quality").alias("label"))
    sample = labelled_sample(docs, marks, TEXTS_PER_LABEL)
    return fit(list(sample["text"]), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every row of `docs` (doc_id, text).

    A null text counts as empty; an empty text is scored like any other.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores = [np.zeros(0)]
            for a, b in row_blocks(offsets, 1 << 20):
                part = data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]
                scores.append(model.score(model.features(*part)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(scores), pa.float64())],
                names=["doc_id", "score"])

    narrow = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    return narrow.mapInArrow(score, "doc_id bigint, score double")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, learned from the labels table.

    Columns: doc_id, held_out (not learned from), score, predicted.
    """
    docs = documents(spark, tables)
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
