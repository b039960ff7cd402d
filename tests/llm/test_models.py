"""Language identification, quality score and quality rules."""

import re
from collections import Counter

from conftest import data_dir
from pyspark.sql import functions as F
from text_fixtures import no_docs, odd_docs

from tidemark.llm import language_id, quality_model, quality_rules


def test_languages_of_held_out_documents(spark):
    tables = data_dir("sf0.01")
    truth = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).join(truth, "doc_id").where(
        "held_out and lang is not null").toPandas()
    assert len(found) > 100 and (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_languages_of_odd_texts(odd_docs, no_docs):
    clash = odd_docs.withColumn("score", F.lit("own"))
    model = language_id.fit_languages(clash)
    found = language_id.predict_languages(clash, model, "language", "sure").collect()
    assert {r.doc_id for r in found if r.language == "und"} == {4, 5, 6, 14}
    assert {r["score"] for r in found} == {"own"} and len(found) == odd_docs.count()
    blank = language_id.fit_languages(no_docs)
    assert {r.lang_pred for r in language_id.predict_languages(odd_docs, blank).collect()} == {"und"}


def test_quality_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality_model.document_quality(spark, tables).join(labels, "doc_id").where(
        "held_out and quality is not null").toPandas()
    assert len(found) > 300 and (found["quality"] == found["predicted"]).mean() > 0.97


def test_quality_without_labels(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = quality_model.score_quality(odd_docs, quality_model.fit_quality(odd_docs, labels))
    assert {r.score for r in found.collect()} == {0.5}


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if often[w] > 1:
            covered.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_text_counts(odd_docs, no_docs):
    for r in quality_rules.text_counts(odd_docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(
            r.text or "")
    assert quality_rules.judge_quality(odd_docs).count() == odd_docs.count()
    assert quality_rules.judge_quality(no_docs).count() == 0


def test_outliers_are_the_documents_marked_bad(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality_rules.quality_verdicts(spark, tables).join(labels, "doc_id").where(
        "not base_failed and quality is not null").toPandas()
    good = found["quality"] == 1
    assert found["kept"][good].mean() > 0.999 and found["kept"][~good].mean() < 0.05


def test_a_third_of_odd_documents_is_rejected(spark):
    # Invented statistics: 1,000 rows of one group, of which 350 are odd in the same way.
    odd, noise = F.col("id") < 350, [F.randn(i) for i in range(3)]
    rows = spark.range(1000).select(
        "id", F.lit("one").alias("kind"), (1.6 + 0.03 * noise[0] + F.when(odd, 0.6).otherwise(0)).alias(
            "word_length"), (0.3 + 0.1 * noise[1] + F.when(odd, 3).otherwise(0)).alias("symbol_rate"),
        (0.3 + 0.1 * noise[2] + F.when(odd, 3).otherwise(0)).alias("line_rate"))
    found = quality_rules.robust_distances(rows, "kind").collect()
    assert {r.id for r in found if r.distance > quality_rules.FURTHEST} == set(range(350))
