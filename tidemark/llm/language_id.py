"""Language identification with string kernels.

Two texts are alike by how many byte n-grams (one to three bytes, letters in
lower case) occur in both: a blended-spectrum presence kernel, scaled to 1
for equal sets. A one-versus-rest kernel ridge regression is fitted for every
language on a bounded sample, with some of its texts as Nystroem landmarks.
The kernel is a dot product of presence vectors, so the landmarks fold into
one weight per n-gram and language and a block of documents is scored by a
single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import documents, is_held_out
from tidemark.llm.samples import labelled_sample
from tidemark.llm.wordbytes import LOWER, row_blocks, text_bytes

UNKNOWN = "und"
SLOTS = 1 << 15  # n-grams are hashed to this many columns
TEXTS_PER_LANGUAGE = 200  # bound of the sample the model is fitted on
LANDMARKS_PER_LANGUAGE = 50
RIDGE = 1e-3
_MULTIPLIERS = {1: 0x9E3779B1, 2: 0x85EBCA77, 3: 0xC2B2AE3D}


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text and one column per n-gram slot: 1 where the text has the n-gram."""
    low = LOWER[data]
    # Upper-case letters of Latin-1 are 0xC3 0x80-0x9E in UTF-8, lower-case ones 0x20 higher.
    accented = (low[:-1] == 0xC3) & (low[1:] >= 0x80) & (low[1:] <= 0x9E)
    low[1:] += accented.astype(np.uint8) * np.uint8(0x20)
    seen = np.zeros((len(offsets) - 1, SLOTS), np.uint8)
    gram = np.zeros(len(low), np.uint32)
    for n, multiplier in _MULTIPLIERS.items():
        if len(low) < n:
            break
        gram = (gram[: len(low) - n + 1] << np.uint32(8)) | low[n - 1:]
        slots = (gram * np.uint32(multiplier)) >> np.uint32(17)
        for row, start, end in zip(seen, offsets, offsets[1:] - n + 1):
            if end > start:
                row[slots[start:end]] = 1
    return seen


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # n-gram slots x languages

    def scores(self, seen: np.ndarray) -> np.ndarray:
        """Regression outputs (about 1 for the language, -1 for others), texts x languages."""
        sizes = np.maximum(seen.sum(axis=1, dtype=np.float32), 1)
        return (seen.astype(np.float32) @ self.weights) / np.sqrt(sizes)[:, None]


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit one ridge regression per language; `texts` must be a bounded sample."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    seen = np.concatenate([presence(*text_bytes(pa.array([t]))) for t in texts])
    sizes = np.sqrt(np.maximum(seen.sum(axis=1, dtype=np.float32), 1))
    labels = np.array(languages)
    chosen = np.concatenate([np.flatnonzero(labels == n)[:LANDMARKS_PER_LANGUAGE] for n in names])
    landmarks = seen[chosen].astype(np.float32) / sizes[chosen, None]
    kernel = np.concatenate([
        seen[i: i + 256].astype(np.float32) @ landmarks.T for i in range(0, len(seen), 256)
    ]).astype(np.float64) / sizes[:, None]
    target = np.where(labels[:, None] == np.array(names), 1.0, -1.0)
    # Every language weighs the same, whatever its share of the sample.
    weight = 1 / np.array([(labels == x).sum() for x in labels])[:, None]
    system = kernel.T @ (weight * kernel) + RIDGE * kernel[chosen]
    system += 1e-9 * np.trace(system) * np.eye(len(chosen))
    dual = np.linalg.solve(system, kernel.T @ (weight * target))
    return LanguageModel(names, (landmarks.T @ dual).astype(np.float32))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of the documents whose `lang` is given."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, TEXTS_PER_LANGUAGE)
    return fit(list(sample["text"]), list(sample["label"]))


def predict_languages(docs: DataFrame, model: LanguageModel,
                      language: str = "lang_pred", score: str = "score") -> DataFrame:
    """`docs` with two more columns, named `language` and `score` (0 to 1).

    A null text, or one without a letter, is `und` with score 0, and so is
    everything if the model was fitted on nothing. Other columns pass through;
    give other names for the new ones if `docs` has columns of that name.
    """
    out_schema = T.StructType([*docs.schema.fields, T.StructField(language, T.StringType()),
                               T.StructField(score, T.DoubleType())])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            best, sure = [], []
            for start, end in row_blocks(offsets, 1 << 20):
                for a in range(start, end, 64):
                    b = min(a + 64, end)
                    edges = offsets[a: b + 1]
                    if not model.languages:
                        best += [UNKNOWN] * (b - a)
                        sure += [0.0] * (b - a)
                        continue
                    out = model.scores(presence(data[edges[0]: edges[-1]], edges - edges[0]))
                    best += [model.languages[i] for i in out.argmax(axis=1)]
                    sure += np.clip((1 + out.max(axis=1)) / 2, 0, 1).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                names=[*batch.schema.names, language, score])

    found = docs.mapInArrow(predict, out_schema)
    return found.withColumns({
        language: F.when(lettered, F.col(language)).otherwise(F.lit(UNKNOWN)),
        score: F.when(lettered, F.col(score)).otherwise(F.lit(0.0)),
    })


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document.

    Columns: doc_id, held_out (not learned from), lang_pred, score.
    """
    docs = documents(spark, tables)
    found = predict_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                        "lang_pred", "score")
