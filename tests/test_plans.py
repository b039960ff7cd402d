"""Plan shape guards: no pair-producing joins and no Python in the batch queries."""

import contextlib
import io

import pytest

from conftest import data_dir
from tidemark.plans import health, lateness, paths, registry

QUERIES = [
    paths.tumbling_group_max, paths.sliding_sensor_avg, paths.window_fold, paths.window_apply,
    lateness.watermark_progress, lateness.late_readings, lateness.out_of_order_readings,
    lateness.late_window_corrections, lateness.window_emit_latency, lateness.event_time_lag_by_minute,
    health.reading_quality_report, health.sensor_gaps, health.alert_sessions, health.group_window_stats,
    health.group_window_argmax, health.sensor_avg_deltas, health.top_alerting_sensors,
    registry.unknown_sensor_readings, registry.retired_sensor_readings, registry.sensor_completeness,
]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pairs_and_no_python(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(paths.sliding_sensor_avg(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(sensor_group), IsNotNull(sensor_id), IsNotNull(event_ms), IsNotNull(reading)]" in plan
    assert "ReadSchema: struct<sensor_group:string,sensor_id:string,event_ms:bigint,reading:double>" in plan
