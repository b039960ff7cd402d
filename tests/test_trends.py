import math

import pytest

from conftest import assert_same_rows, data_dir
from tidemark.plans import registry, trends
from tidemark.session import settings
from tidemark.sources.tables import READINGS_SCHEMA, SENSORS_SCHEMA

CASES = [
    (trends.alert_context, trends.ALERT_CONTEXT_SQL),
    (trends.group_alert_rate_trend, trends.GROUP_ALERT_RATE_TREND_SQL),
    (trends.sensor_reading_outliers, trends.SENSOR_READING_OUTLIERS_SQL),
    (trends.resample_readings, trends.RESAMPLE_READINGS_SQL),
    (registry.repair_reading_keys, registry.REPAIR_READING_KEYS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)


def test_context_of_many_alerts_at_once(spark, scratch_dir):
    """Alerts are not paired with the readings before them, nor listed for each other."""
    n = 20_000
    rows = spark.range(n).selectExpr("'g' sensor_group", "concat('s', id % 2) sensor_id", "id event_ms",
                                     "101D reading", "id arrival_ms", "id seq")
    rows.write.parquet(f"{scratch_dir}/readings.parquet")
    spark.createDataFrame([], SENSORS_SCHEMA).write.parquet(f"{scratch_dir}/sensors.parquet")
    assert spark.read.parquet(f"{scratch_dir}/readings.parquet").columns == READINGS_SCHEMA.names
    found = trends.alert_context(spark, scratch_dir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "alert_seq" not in plan and "collect_set" not in plan
    assert found.where("n_before = seq div 2 and n_other_sensors = 1").count() == n


def test_grid_copies_are_not_shuffled(spark):
    plan = trends.resample_readings(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_medians_are_joined_without_sorting_the_readings(spark, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trends.sensor_reading_outliers(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
