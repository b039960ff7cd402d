"""Source mixing, packing and the pipeline that ends in them."""

import os
import zlib

import numpy as np
import pytest
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from text_fixtures import invented, no_docs, odd_docs, unique_docs

import corpus_pipeline
from tidemark.llm import mixing, packing


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(0, 200)), min_size=1, max_size=8))
def test_schedule_stays_within_one_block_of_the_target(sources):
    """Until a source runs out, each of those left has its share of the slots since the last one did."""
    shares, blocks = zip(*sources)
    schedule, quotas = [], None
    for phase in mixing.phases(list(blocks), list(shares)):
        schedule += [phase.period[i % len(phase.period)][0] for i in range(phase.slots)]
    assert [schedule.count(i) for i in range(len(blocks))] == list(blocks)
    left, since, count = list(blocks), 0, [0] * len(blocks)
    for source in schedule:
        quotas = [s if n else 0 for s, n in zip(shares, left)] if not since else quotas
        since += 1
        count[source] += 1
        left[source] -= 1
        assert all(abs(c - since * q / sum(quotas)) < 1 for c, q in zip(count, quotas))
        if not left[source]:
            since, count = 0, [0] * len(blocks)


def test_small_tables_keep_their_weights(spark):
    """Sources of 4,000 and 1,000 documents are mixed 2:1 until the smaller one ends."""
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 4000, "large")
                                    .otherwise("small").alias("source"))
    order = [r.source for r in mixing.mix_sources(docs).orderBy("position").collect()]
    end = len(order) - order[::-1].index("small")
    for n in range(0, end, 500):
        assert abs(order[:n].count("small") - n / 3) <= mixing.BLOCK + n / 500
    assert abs(end - 3000) <= 3 * mixing.BLOCK


def test_mixing_keeps_every_row(odd_docs, no_docs):
    placed = mixing.mix_sources(odd_docs, {"a": 3, "b": 1}).collect()
    assert len(placed) == odd_docs.select("doc_id", "source").distinct().count()
    assert len({r.position for r in placed}) == len(placed)
    mixed = mixing.in_mixed_order(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, odd_docs.collect()))
    assert mixing.mix_sources(no_docs).count() == 0
    with pytest.raises(ValueError):
        mixing.mix_sources(odd_docs, {"a": 0})


def test_rows_without_source_and_small_sources_have_their_weight(spark):
    source = F.when(F.col("id") < 16000, None).when(F.col("id") < 24000, "large").otherwise(
        F.concat(F.lit("small"), F.col("id") % 100))
    docs = spark.range(32000).select(F.col("id").alias("doc_id"), source.alias("source"))
    start = mixing.mix_sources(docs).orderBy("position").limit(4000).toPandas()["source"]
    roots = {"null": 16000 ** 0.5, "large": 8000 ** 0.5, "small": 100 * 80 ** 0.5}
    found = start.fillna("null").str.rstrip("0123456789").value_counts(normalize=True)
    assert all(abs(found[k] - r / sum(roots.values())) < 0.02 for k, r in roots.items())
    assert start.nunique() == 101


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(unique_docs, no_docs, tokenizer):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer).encode
    pieces = packing.pack_documents(unique_docs, tokenizer).toPandas()
    sums = packing.pack_documents(unique_docs, tokenizer, "checksum").toPandas()
    for r in unique_docs.collect():
        want = [*encode(r.text or "", add_special_tokens=False).ids, 1]
        own = pieces[pieces["doc_id"] == r.doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own["tokens"]), "<u2").tolist() == want
        for p in sums[sums["doc_id"] == r.doc_id].itertuples():
            part = np.array(want[p.start: p.start + p.length], "<u4").tobytes()
            assert (p.ids_crc32, p.doc_tokens) == (zlib.crc32(part), len(want))
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
        assert own["length"].sum() <= 2048
    assert packing.pack_documents(no_docs, tokenizer).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 400), max_size=80))
def test_packer_leaves_little_padding(sizes):
    packer = packing.Packer(size=128, most_open=4)
    for i, size in enumerate(sizes):
        packer.add(i, np.arange(size))
    packer.finish()
    placed = sorted((p.doc_id, p.start, len(p.ids)) for w in packer.done for p in w)
    ends = [0] * len(sizes)
    for doc_id, start, length in placed:
        assert start == ends[doc_id]
        ends[doc_id] += length
    assert ends == sizes
    short = [128 - sum(len(p.ids) for p in w) for w in packer.done]
    assert sum(gap >= packing.LEAST_PIECE for gap in short) <= 1


def test_pipeline_stages(spark, odd_docs):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == odd_docs.columns
    assert sorted(r.doc_id for r in docs.collect()) == [1, 7, 9, 10, 11, 12, 15]


def test_pipeline_over_a_table(spark):
    pieces = corpus_pipeline.run(spark, data_dir("sf0.001")).toPandas()
    assert len(pieces) and pieces.groupby("sequence_id")["length"].sum().max() <= 2048


def test_sequences_follow_the_written_order(spark, scratch_dir):
    # Invented texts of more than one sequence each, in three files; the second is the largest.
    rows = [(i, invented(i, 5000 if 14 <= i < 28 else 2500)) for i in range(42)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), "doc_id long, text string"
                          ).write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    assert len(docs.inputFiles()) == 3
    full = corpus_pipeline.pack_sequences(spark, docs, "").where("start = 0 and length = 2048")
    assert [r.doc_id for r in full.orderBy("sequence_id").collect()] == list(range(42))
