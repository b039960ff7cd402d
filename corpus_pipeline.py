"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, tables) and returns a DataFrame; it is written
as Parquet and read again as the next stage's documents. All stages but the
last return the columns of the documents table.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, language_id, mixing, near_duplicates, packing
from tidemark.llm.common import clean_name, documents, in_written_order, stored


def identify_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    language, score = clean_name(docs, "lang_pred"), clean_name(docs, "lang_score")
    model = language_id.fit_languages(docs)
    found = language_id.predict_languages(docs, model, language, score)
    # Without a labelled document there is nothing to judge by, and all stay.
    kept = found.where(F.col(language) != language_id.UNKNOWN) if model.languages else found
    return kept.select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.drop_copies(docs, exact_dedup.new_index(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Order the documents so that the sources are mixed by weight throughout."""
    return mixing.in_mixed_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them, in their mixed order, into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(in_written_order(docs, "doc_id", "text"), tokenizer)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result is returned."""
    docs = documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
