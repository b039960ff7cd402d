"""Radix select and range-partitioned row numbers against plain Python."""

import random

import pytest

from tidemark.operators.order_stats import kth_smallest
from tidemark.operators.ranking import global_row_number


@pytest.mark.parametrize("seed", [1, 2])
def test_kth_smallest(spark, seed):
    rng = random.Random(seed)
    values = ([0] * 200 + [rng.randrange(1, 70_000) for _ in range(100)]
              + [rng.randrange(2**40, 2**41) for _ in range(50)] + [2**62 + 5, 2**62 + 5, 1])
    rng.shuffle(values)
    n = len(values)
    ranks = [1, 2, 200, 201, 250, n - 1, n]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    targets = spark.createDataFrame([(float(k), k) for k in ranks], "target double, k long")
    got = {r["target"]: r["value"] for r in kth_smallest(df, "v", targets, "k", "target").collect()}
    ordered = sorted(values)
    assert got == {float(k): ordered[k - 1] for k in ranks}


def test_kth_smallest_rank_beyond_count(spark):
    df = spark.createDataFrame([(3,), (1,)], "v long")
    targets = spark.createDataFrame([(1.0, 3)], "target double, k long")
    assert kth_smallest(df, "v", targets, "k", "target").collect() == []


@pytest.mark.parametrize("n_ranges", [1, 3, 16])
def test_global_row_number(spark, n_ranges):
    rng = random.Random(n_ranges)
    # Made-up ids with mixed case, spaces and non-ASCII text, compared in byte order.
    ids = list({"".join(rng.choice("abcXYZ -é09") for _ in range(rng.randrange(1, 8))) for _ in range(400)})
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["rank"] for r in global_row_number(df, "id", n_ranges=n_ranges).collect()}
    ordered = sorted(ids, key=lambda s: s.encode("utf-8"))
    assert got == {s: i for i, s in enumerate(ordered)}


def test_kth_smallest_with_value_bound(spark):
    values = [0, 5, 5, 70_000, 2**20, 2**33 + 7]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    targets = spark.createDataFrame([(float(k), k) for k in range(1, 7)], "target double, k long")
    got = {r["target"]: r["value"] for r in
           kth_smallest(df, "v", targets, "k", "target", max_value=max(values)).collect()}
    assert got == {float(k): sorted(values)[k - 1] for k in range(1, 7)}
