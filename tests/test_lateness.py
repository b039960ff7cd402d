import pytest

from conftest import assert_same_rows, data_dir
from tidemark.plans import lateness as L

CASES = [
    (L.watermark_progress, L.WATERMARK_PROGRESS_SQL),
    (L.late_readings, L.LATE_READINGS_SQL),
    (L.late_readings_by_sensor, L.LATE_READINGS_BY_SENSOR_SQL),
    (L.watermark_delay_coverage, L.WATERMARK_DELAY_COVERAGE_SQL),
    (L.minimum_watermark_delay, L.MINIMUM_WATERMARK_DELAY_SQL),
    (L.out_of_order_readings, L.OUT_OF_ORDER_READINGS_SQL),
    (L.shard_watermarks, L.SHARD_WATERMARKS_SQL),
    (L.stream_late_rows, L.STREAM_LATE_ROWS_SQL),
    (L.emitted_sensor_avg, L.EMITTED_SENSOR_AVG_SQL),
    (L.late_window_corrections, L.LATE_WINDOW_CORRECTIONS_SQL),
    (L.window_emit_latency, L.WINDOW_EMIT_LATENCY_SQL),
    (L.event_time_lag_by_minute, L.EVENT_TIME_LAG_BY_MINUTE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)
