"""Searches over vectors, against comparing every query with every row."""

import random

import pytest

from tidemark.llm import top_scores, vector_tree
from tidemark.llm.hard_negatives import hard_negatives


@pytest.fixture(scope="module")
def vectors(spark):
    """Vectors with copies, ties, nulls, NaN, other lengths and a column of a clashing name."""
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.3) for _ in range(6)], draw.randrange(3), i) for i in range(400)]
    rows += [(i, rows[i % 7][1], i % 3, i) for i in range(400, 500)]
    rows += [(i, [round(x, 1) for x in rows[i % 90][1]], i % 2, i) for i in range(500, 560)]
    rows += [(600, None, 1, 0), (700, [0.1, None], 1, 0), (701, [float("nan")] * 6, 1, 0),
             (702, [float("inf")] * 6, 1, 0), (800, [], 1, 0), (801, [2.0], 1, 0), (900, [0.5] * 6, None, 0),
             (None, [0.5] * 6, 1, 0)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int, score int"
                                 ).repartition(4)


def whole(rows, scale):
    """vec_id -> (label, components) of the rows that take part."""
    from math import floor, isfinite
    return {r.vec_id: (r.label, [floor(scale * x) for x in r.embedding]) for r in rows
            if r.vec_id is not None and r.embedding is not None
            and all(x is not None and isfinite(x) for x in r.embedding)}


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("k, sizes", [(10, (512, 8192, 2048)), (3, (2, 50, 16)), (1000, (512, 64, 64))])
def test_top_scores_match_brute_force(vectors, monkeypatch, k, sizes):
    for name, value in zip(("QUERIES", "ROWS", "BINS"), sizes):
        monkeypatch.setattr(top_scores, name, value)
    rows = whole(vectors.collect(), 1024)
    want = []
    for q, (_, a) in rows.items():
        if q % 20 == 0:
            best = sorted((-product(a, b), i) for i, (_, b) in rows.items() if i != q)[:k]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    found = top_scores.top_scores(vectors.where("vec_id % 20 = 0"), vectors, k)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_top_scores_of_empty_tables(vectors):
    none = vectors.where("false")
    assert top_scores.top_scores(none, vectors).count() == 0
    assert top_scores.top_scores(vectors, none).count() == 0


def test_repeated_rows_are_matches_of_their_own(spark):
    rows = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (1, [1.0]), (1, [1.0])],
                                 "vec_id bigint, embedding array<float>")
    found = top_scores.top_scores(rows.where("vec_id = 0"), rows, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 2), (0, 2, 1, 2)]


@pytest.mark.parametrize("sizes", [{}, {"LEAF_ROWS": 4, "LEAVES": 3, "TREE_ROWS": 70, "QUERIES": 5,
                                        "HELD": 1, "HITS": 20}])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(vector_tree, name, value)
    rows = {i: r for i, r in whole(vectors.collect(), 256).items() if r[0] is not None}
    want = []
    for anchor, (label, a) in rows.items():
        if anchor % 20:
            continue
        order = sorted((-product(a, b), i) for i, (_, b) in rows.items() if i != anchor)
        for p, positive in [x for x in order if rows[x[1]][0] == label][:5]:
            near = [(s, i) for s, i in order if rows[i][0] != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            want += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)]
    found = hard_negatives(vectors.where("vec_id % 20 = 0"), vectors)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_hard_negatives_of_empty_tables(vectors):
    none = vectors.where("false")
    assert hard_negatives(none, vectors).count() == 0
    assert hard_negatives(vectors, none).count() == 0
