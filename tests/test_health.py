import math

from pyspark.sql import functions as F

import pytest

from conftest import assert_same_rows, data_dir, duck_rows
from tidemark.plans import health as H
from tidemark.plans.paths import readings as _readings
from tidemark.plans import registry as R

CASES = [
    (H.reading_quality_report, H.READING_QUALITY_REPORT_SQL),
    (H.arrival_lag_by_group, H.ARRIVAL_LAG_BY_GROUP_SQL),
    (H.sensor_gaps, H.SENSOR_GAPS_SQL),
    (H.alert_sessions, H.ALERT_SESSIONS_SQL),
    (H.alert_counts_per_group_window, H.ALERT_COUNTS_PER_GROUP_WINDOW_SQL),
    (H.top_alerting_sensors, H.TOP_ALERTING_SENSORS_SQL),
    (H.sliding_sensor_stats, H.SLIDING_SENSOR_STATS_SQL),
    (H.group_window_stats, H.GROUP_WINDOW_STATS_SQL),
    (H.group_window_argmax, H.GROUP_WINDOW_ARGMAX_SQL),
    (H.sensor_avg_deltas, H.SENSOR_AVG_DELTAS_SQL),
    (H.hourly_sensor_summary, H.HOURLY_SENSOR_SUMMARY_SQL),
    (R.unknown_sensor_readings, R.UNKNOWN_SENSOR_READINGS_SQL),
    (R.group_mismatch_readings, R.GROUP_MISMATCH_READINGS_SQL),
    (R.retired_sensor_readings, R.RETIRED_SENSOR_READINGS_SQL),
    (R.sensor_completeness, R.SENSOR_COMPLETENESS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_silent_sensors(spark, sf):
    d = data_dir(sf)
    got = sorted(r["sensor_id"] for r in R.silent_sensors(spark, d).collect())
    want = sorted(r[0] for r in duck_rows(R.SILENT_SENSORS_SQL, d, ["sensor_id"]))
    assert got == want


@pytest.mark.parametrize("bucket_ms", [1, 7_000, 600_000, 10**12])
def test_gaps_and_sessions_do_not_depend_on_buckets(spark, bucket_ms):
    from tidemark.operators import sequences

    d = data_dir("odd")
    df = _readings(spark, d).select("sensor_id", "event_ms", "reading")
    assert_same_rows(sequences.gaps(df, "sensor_id", "event_ms", 30_000, bucket_ms), H.SENSOR_GAPS_SQL, d)
    alerts = H.alerts(spark, d).select("sensor_id", "event_ms", "reading")
    s = sequences.session_starts(alerts, "sensor_id", "event_ms", 60_000, bucket_ms, out="start_ms")
    out = s.groupBy("sensor_id", "start_ms").agg(
        F.max("event_ms").alias("end_ms"), F.count(F.lit(1)).alias("n_alerts"), F.max("reading").alias("max_reading"))
    assert_same_rows(out, H.ALERT_SESSIONS_SQL, d)


def test_hourly_rerun_replaces_only_its_hours(spark, scratch_dir):
    d = data_dir("odd")
    valid = _readings(spark, d)
    path = f"{scratch_dir}/hourly"
    H.write_hourly_summary(H.hourly_summary(valid), path)
    before = {(r["sensor_id"], r["hour_start_ms"]): r["n"] for r in spark.read.parquet(path).collect()}
    hours = sorted({h for _, h in before})
    assert len(hours) >= 2
    last = hours[-1]
    # Rerun over the last hour only, with half of its rows.
    part = valid.filter((F.col("event_ms") >= last) & (F.col("seq") % 2 == 0))
    H.write_hourly_summary(H.hourly_summary(part), path)
    after = {(r["sensor_id"], r["hour_start_ms"]): r["n"] for r in spark.read.parquet(path).collect()}
    assert {k: v for k, v in after.items() if k[1] != last} == {k: v for k, v in before.items() if k[1] != last}
    assert sum(v for k, v in after.items() if k[1] == last) < sum(v for k, v in before.items() if k[1] == last)
