import bisect
import math

import duckdb
import pytest

from conftest import data_dir
from tidemark.plans import health as H

VALID = H.VALID


def _con(d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW readings AS SELECT * FROM read_parquet('{d}/readings.parquet')")
    return con


def _rank_ok(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    if lo == hi:
        return False
    # The exact order statistic at rank ceil(q * n) is always accepted; for
    # very small groups no value meets the rank tolerance.
    exact_rank = max(1, math.ceil(q * n))
    if lo + 1 <= exact_rank <= hi:
        return True
    # ranks lo+1 .. hi hold this value
    best = min(abs(r / n - q) for r in (lo + 1, hi, min(max(lo + 1, math.ceil(q * n)), hi)))
    return best <= 0.01 + 1e-12


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_arrival_lag_quantiles(spark, sf):
    d = data_dir(sf)
    con = _con(d)
    lags = {}
    for g, lag in con.execute(f"SELECT sensor_group, arrival_ms - event_ms FROM readings WHERE {VALID}").fetchall():
        lags.setdefault(g, []).append(lag)
    rows = H.arrival_lag_quantiles(spark, d).collect()
    assert len(rows) == len(lags)
    for r in rows:
        vals = sorted(lags[r["sensor_group"]])
        assert r["n"] == len(vals)
        for q, c in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            if len(vals) < 100:
                assert r[c] == vals[math.ceil(q * len(vals)) - 1]
            else:
                assert _rank_ok(vals, r[c], q), (r["sensor_group"], q, r[c])


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_group_reading_quantiles(spark, sf):
    d = data_dir(sf)
    con = _con(d)
    vals = {}
    q = (f"SELECT sensor_group, event_ms - ((event_ms % 600000) + 600000) % 600000, reading "
         f"FROM readings WHERE {VALID} AND reading::VARCHAR <> 'nan'")
    for g, w, v in con.execute(q).fetchall():
        vals.setdefault((g, w), []).append(v)
    rows = H.group_reading_quantiles(spark, d).collect()
    assert len(rows) == len(vals)
    for r in rows:
        xs = sorted(vals[(r["sensor_group"], r["window_start_ms"])])
        assert r["n"] == len(xs)
        assert _rank_ok(xs, r["p50"], 0.5)
        assert _rank_ok(xs, r["p99"], 0.99)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_approx_distinct_sensors(spark, sf):
    d = data_dir(sf)
    con = _con(d)
    q = (f"SELECT sensor_group, event_ms - ((event_ms % 60000) + 60000) % 60000 AS w, count(*), "
         f"count(DISTINCT sensor_id) FROM readings WHERE {VALID} GROUP BY ALL")
    exact = {(g, w): (n, k) for g, w, n, k in con.execute(q).fetchall()}
    rows = H.approx_distinct_sensors(spark, d).collect()
    assert len(rows) == len(exact)
    for r in rows:
        n, k = exact[(r["sensor_group"], r["window_start_ms"])]
        assert r["n_rows"] == n
        assert abs(r["approx_sensors"] - k) <= max(1, 0.05 * k)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_sensors_approx(spark, sf):
    d = data_dir(sf)
    con = _con(d)
    counts = dict(con.execute(f"SELECT sensor_id, count(*) FROM readings WHERE {VALID} GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["sensor_id"]: r["est_rows"] for r in H.heavy_sensors_approx(spark, d).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got
        if c < 0.005 * total:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.005 * total
