"""Level shifts of a sensor, and its offset from the other sensors of its group."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from tidemark.operators.running import running_sums
from tidemark.plans import drift

CASES = [
    (drift.sensor_level_shifts, drift.SENSOR_LEVEL_SHIFTS_SQL),
    (drift.sensor_peer_offsets, drift.SENSOR_PEER_OFFSETS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)


def test_running_sums_of_a_key_with_most_rows(spark):
    rows = [("hot" if i % 10 else f"key-{i % 7}", i, i % 5) for i in range(3_000)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "name string, place long, amount long")
    sums, expected = {}, []
    for name, place, amount in sorted(rows, key=lambda r: r[1]):
        sums[name] = sums.get(name, 0) + amount
        expected.append((name, place, amount, sums[name]))
    assert rows_of(running_sums(df, "name", ["place"], {"total": "amount"})) == sorted(expected, key=repr)


def test_a_clear_shift_is_found(spark):
    rows = [("up", i, i, i, 20.0 + i % 2 + (5 if i >= 60 else 0)) for i in range(100)]
    rows += [("level", i, i, i, 7.0) for i in range(50)] + [("single", 1, 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "sensor_id string, event_ms long, arrival_ms long, seq long, reading double")
    found = {r.sensor_id: r for r in drift.level_shifts(df).collect()}
    assert set(found) == {"up", "level"}
    # 60 readings below 40 others: each pair counts once, and negative as the later ones are higher.
    assert (found["up"].n_before, found["up"].shift_ms, found["up"].statistic) == (60, 60, -60 * 40)
    assert found["up"].p_value < 1e-10
    assert (found["level"].n_before, found["level"].statistic, found["level"].p_value) == (1, 0, 1.0)


def test_differences_for_groups_of_every_size(spark):
    draw = random.Random(2)
    groups = {f"g{size}": [float(draw.randint(0, 6)) for _ in range(size)] for size in range(1, 9)}
    rows = [(g, 0, f"{g}-{i}", x) for g, values in groups.items() for i, x in enumerate(values)]
    df = spark.createDataFrame(rows, "sensor_group string, t_ms long, sensor_id string, reading double")
    expected = {f"{g}-{i}": x - median(values[:i] + values[i + 1:])
                for g, values in groups.items() if len(values) > 1 for i, x in enumerate(values)}
    assert {r.sensor_id: r.difference for r in drift.peer_differences(df).collect()} == expected


def test_running_sums_in_given_parts(spark):
    rows = [("a", i, i % 5) for i in range(100)]
    df = spark.createDataFrame(rows[::-1], "name string, place long, amount long")
    found = running_sums(df, "name", ["place"], {"total": "amount"}, part=F.floor(F.col("place") / 7))
    assert {r.place: r.total for r in found.collect()} == {i: sum(r[2] for r in rows[:i + 1]) for i in range(100)}
