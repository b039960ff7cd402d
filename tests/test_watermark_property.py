"""The two-level running maximum against a brute-force scan, on random tables."""

import random

import pytest

from tidemark.operators.watermark import Bucketing, running_max_before, with_watermark_ms


def _random_rows(seed, n=300):
    rng = random.Random(seed)
    rows, seq = [], 0
    for _ in range(n):
        seq += rng.choice([0, 1, 1, 2])  # equal seq only for copies below
        arrival = rng.randrange(0, 50) * rng.choice([1, 7])  # many equal arrival times
        event = arrival - rng.randrange(-5, 40) if rng.random() > 0.05 else rng.randrange(-100, 0)
        key = rng.choice(["a", "b", "c"])
        rows.append((key, event, arrival, seq))
        if rng.random() < 0.1:  # a replayed copy of the same delivery
            rows.append((key, event, arrival, seq))
    # a delivery number is unique per delivery: keep the first content seen for each
    first = {}
    return [first.setdefault(r[3], r) for r in rows]


def _brute(rows, inclusive, keyed):
    out = []
    for r in rows:
        k, _, a, s = r
        if inclusive:
            earlier = [x[1] for x in rows if (x[2], x[3]) <= (a, s) and (not keyed or x[0] == k)]
        else:
            earlier = [x[1] for x in rows if (x[2], x[3]) < (a, s) and (not keyed or x[0] == k)]
        out.append((r, max(earlier) if earlier else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("width", [1, 5, 13, 1000])
@pytest.mark.parametrize("inclusive,keyed", [(False, False), (True, False), (False, True)])
def test_running_max_matches_brute_force(spark, seed, width, inclusive, keyed):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, "k string, event_ms long, arrival_ms long, seq long")
    got = running_max_before(df, "event_ms", inclusive=inclusive, out="m",
                             bucketing=Bucketing(0, width), keys=("k",) if keyed else ())
    got = sorted((((r["k"], r["event_ms"], r["arrival_ms"], r["seq"]), r["m"]) for r in got.collect()), key=repr)
    assert got == _brute(rows, inclusive, keyed)


def test_watermark_floor_and_delay(spark):
    rows = [("a", 5000, 1, 1), ("a", 30000, 2, 2), ("a", 1000, 3, 3), ("a", 1000, 3, 3)]
    df = spark.createDataFrame(rows, "k string, event_ms long, arrival_ms long, seq long")
    got = sorted((r["seq"], r["watermark_ms"]) for r in with_watermark_ms(df, 12000).collect())
    assert got == [(1, -12000), (2, -7000), (3, 18000), (3, 18000)]
