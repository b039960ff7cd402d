"""Exact copies, near copies and similar lines."""

import random
import re
from itertools import combinations
from pathlib import Path

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from text_fixtures import  no_docs, odd_docs, unique_docs

from tidemark.llm import exact_dedup, near_duplicates
from tidemark.llm.components import components
from tidemark.workspace import run_folder


def test_exact_copies_match_sql(spark):
    import duckdb

    tables = data_dir("sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
    want = con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(want) == sorted(map(tuple, exact_dedup.exact_copies(spark, tables).collect()))


def test_index_remembers_earlier_batches(spark, odd_docs):
    folder = run_folder(spark, "test_index")
    first = exact_dedup.find_copies(odd_docs.where("doc_id = 16"),
                                    exact_dedup.DigestIndex(spark, folder, 4)).collect()
    assert {(r.keep_id, r.group_size, r.kept) for r in first} == {(16, 2, True)}
    index = exact_dedup.DigestIndex(spark, folder, 4)  # opened again, as by a later job
    again = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_copies(odd_docs, index).collect()}
    assert again[1] == again[2] == again[None] == (16, False)
    assert again[4] == (4, True) and again[5] == (4, False) and again[6] == (6, True)
    rows = index.read().count()
    assert rows == index.read().distinct().count() == 13
    exact_dedup.find_copies(odd_docs, index)
    assert index.read().count() == rows


def test_drop_copies_keeps_all_columns(spark, odd_docs):
    clash = odd_docs.withColumn("digest", F.lit(1)).withColumn("Keep_ID", F.lit("x"))
    out = exact_dedup.drop_copies(clash, exact_dedup.new_index(spark))
    assert out.columns == clash.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 3, 4, 6, *range(7, 16)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(40, 60)] + [(7, 7), (99, 98)]
    out = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert out == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(40, 60), 40), 98: 98, 99: 98}


def _brute_force_groups(rows, width, percent):
    sets = {}
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))
                          } if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(unique_docs, width, percent):
    found = near_duplicates.near_duplicate_groups(unique_docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _brute_force_groups(
        unique_docs.collect(), width, percent)


def test_near_duplicates_drop_all_but_one(odd_docs, no_docs):
    out = near_duplicates.drop_near_duplicates(odd_docs)
    assert out.columns == odd_docs.columns
    assert sorted(r.doc_id for r in out.collect()) == [1, 4, 5, 6, 7, *range(9, 13), 14, 15]
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]
