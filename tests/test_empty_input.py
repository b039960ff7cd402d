"""Every whole-table query on empty tables: no failure, the usual schema."""

import pytest

from tidemark.plans import drift, feeds, health, lateness, paths, registry
from tidemark.sources.tables import CONSOLE_LINES_SCHEMA, READINGS_SCHEMA, SENSORS_SCHEMA

QUERIES = [
    paths.tumbling_windows, paths.sliding_windows, paths.tumbling_group_max, paths.sliding_sensor_avg,
    paths.window_fold, paths.window_apply,
    lateness.watermark_progress, lateness.late_readings, lateness.late_readings_by_sensor,
    lateness.watermark_delay_coverage, lateness.minimum_watermark_delay, lateness.out_of_order_readings,
    lateness.shard_watermarks, lateness.late_window_corrections, lateness.window_emit_latency,
    lateness.event_time_lag_by_minute, lateness.stream_late_rows,
    health.reading_quality_report, health.arrival_lag_by_group, health.arrival_lag_quantiles,
    health.group_reading_quantiles, health.approx_distinct_sensors, health.heavy_sensors_approx,
    health.sensor_gaps, health.alert_sessions, health.alert_counts_per_group_window,
    health.top_alerting_sensors, health.sliding_sensor_stats, health.group_window_stats,
    health.group_window_argmax, health.sensor_avg_deltas, health.hourly_sensor_summary,
    registry.unknown_sensor_readings, registry.group_mismatch_readings, registry.silent_sensors,
    registry.retired_sensor_readings, registry.sensor_completeness,
    feeds.delay_arrivals, feeds.generate_readings, feeds.text_sink_roundtrip, feeds.ingest_readings,
    
    drift.sensor_level_shifts, drift.sensor_peer_offsets,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in (("readings", READINGS_SCHEMA), ("sensors", SENSORS_SCHEMA),
                         ("console_lines", CONSOLE_LINES_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_empty_tables(spark, empty_tables, query):
    rows = query(spark, empty_tables).collect()
    if query is lateness.watermark_delay_coverage:
        assert [r["n_rows"] for r in rows] == [0] * 7
        assert all(r["late_share"] is None for r in rows)
    else:
        assert rows == []
