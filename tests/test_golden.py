"""Seven hand-made readings with results worked out by hand."""

import pytest
from pyspark.sql import functions as F
from tidemark.operators import windows as W
from tidemark.plans import paths
from tidemark.sources.tables import READINGS_SCHEMA

T0 = 1704067200000  # 2024-01-01 00:00:00 UTC

# Made-up readings; times are ms after T0.
GOLDEN = [
    # seq, group, sensor, event, arrival, reading
    (1, "group-000", "sensor-0000", 1000, 1500, 10.0),
    (2, "group-000", "sensor-0080", 4000, 4200, 100.0),
    (3, "group-000", "sensor-0000", 2000, 4900, 30.0),
    (4, "group-000", "sensor-0080", 4999, 5000, 150.5),
    (5, "group-001", "sensor-0001", 5000, 6000, -5.0),
    (6, "group-000", "sensor-0000", 3000, 9000, 20.0),
    (7, "group-000", "sensor-0000", 10000, 10500, 40.0),
]


@pytest.fixture()
def golden(spark):
    rows = [(g, s, T0 + e, r, T0 + a, q) for q, g, s, e, a, r in GOLDEN]
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def _rel(rows, *cols):
    return sorted(tuple(r[c] - T0 if c in ("window_start_ms", "ts_ms") else r[c] for c in cols) for r in rows)


def test_threshold_keeps_row_four(golden):
    from tidemark.plans.health import is_alert

    assert [r["seq"] for r in golden.filter(is_alert()).collect()] == [4]


def test_group_max_event_time(golden):
    df = W.group_max(W.tumbling_window(golden), "sensor_group")
    assert _rel(df.collect(), "sensor_group", "window_start_ms", "ts_ms", "value") == [
        ("group-000", 0, 3000, 150.5), ("group-000", 10000, 10000, 40.0), ("group-001", 5000, 5000, 0.0)]


def test_group_max_arrival_time(golden):
    df = paths.arrival_group_max(golden)
    assert _rel(df.collect(), "sensor_group", "window_start_ms", "ts_ms", "value") == [
        ("group-000", 0, 2000, 100.0), ("group-000", 5000, 3000, 150.5),
        ("group-000", 10000, 10000, 40.0), ("group-001", 5000, 5000, 0.0)]


def test_clock_panes(golden):
    df = paths.clock_panes(golden)
    assert _rel(df.collect(), "sensor_group", "window_start_ms", "pane", "ts_ms", "value") == [
        ("group-000", 0, -1, 2000, 100.0), ("group-000", 0, 4, 4999, 150.5),
        ("group-000", 0, 6, 3000, 20.0), ("group-000", 10000, -1, 10000, 40.0),
        ("group-001", 5000, -1, 5000, 0.0)]


def test_sliding_average(golden):
    df = W.window_mean(W.sliding_window(golden), "sensor_id")
    got = _rel(df.collect(), "sensor_id", "window_start_ms", "value")
    want = ([("sensor-0000", -50000, 20.0)] + [("sensor-0000", s, 25.0) for s in range(-40000, 1, 10000)]
            + [("sensor-0000", 10000, 40.0)] + [("sensor-0001", s, -5.0) for s in range(-50000, 1, 10000)]
            + [("sensor-0080", s, 125.25) for s in range(-50000, 1, 10000)])
    assert got == sorted(want)


def test_window_before_epoch(spark):
    df = spark.createDataFrame([(-1,)], "event_ms long")
    assert W.tumbling_window(df).first()["window_start_ms"] == -5000


def test_strict_record_rejects_nulls(spark):
    from pyspark.errors import PySparkException

    from tidemark.sources.tables import as_readings

    # Made-up rows: the second lacks its sensor id.
    rows = [("group-000", "sensor-0000", 1, 1.0, 2, 1), ("group-000", None, 1, 1.0, 2, 2)]
    df = spark.createDataFrame(rows, READINGS_SCHEMA)
    assert as_readings(df, strict=False).count() == 1
    with pytest.raises(Exception) as err:
        as_readings(df).collect()
    assert "reading without sensor_id" in str(err.value)
    assert isinstance(err.value, PySparkException)


def test_sliding_sums_shuffle_a_reading_before_it_is_dealt_to_windows(golden):
    sums = W.sliding_sums(golden)
    got = sorted((r.sensor_id, r.window_start_ms - T0, r.total, r.n)
                 for r in sums.where("sensor_id = 'sensor-0000'").collect())
    assert got == ([("sensor-0000", -50000, 60.0, 3)] + [("sensor-0000", s, 100.0, 4) for s in range(-40000, 1, 10000)]
                   + [("sensor-0000", 10000, 40.0, 1)])
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
