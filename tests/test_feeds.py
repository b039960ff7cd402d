import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from tidemark.plans import feeds, paths
from tidemark.sources import generate

CASES = [
    (feeds.events_as_readings, feeds.EVENTS_AS_READINGS_SQL),
    (feeds.delay_arrivals, feeds.DELAY_ARRIVALS_SQL),
    (paths.window_fold, paths.WINDOW_FOLD_SQL),
    (paths.window_apply, paths.WINDOW_APPLY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_arrival_and_clock_panes(spark, sf):
    d = data_dir(sf)
    valid = paths.readings(spark, d)
    assert_same_rows(paths.arrival_group_max(valid), paths.ARRIVAL_GROUP_MAX_SQL, d)
    assert_same_rows(paths.clock_panes(valid), paths.CLOCK_PANES_SQL, d)


def test_generate_readings(spark):
    d = data_dir("sf0.001")
    assert_same_rows(feeds.generate_readings(spark, d), feeds.GENERATE_READINGS_SQL, d)


def test_generated_properties(spark):
    from pyspark.sql import functions as F

    df = feeds.generate_readings(spark, data_dir("sf0.001"))
    lag = F.col("arrival_ms") - F.col("event_ms")
    row = df.agg(F.min(lag), F.max(lag), F.count(F.lit(1)), F.count_distinct("seq"),
                 F.min("reading"), F.max("reading")).first()
    assert 1 <= row[0] and row[1] <= 10_999
    assert row[2] == row[3]
    assert 0.0 <= row[4] and row[5] < 200.0


def test_generated_same_under_any_partitioning(spark):
    from tidemark.sources import generate
    from tidemark.sources.tables import read_sensors

    sensors = read_sensors(spark, data_dir("sf0.001"))
    a = generate.generate_readings(sensors, ticks=5)
    b = generate.generate_readings(sensors.repartition(7), ticks=5)
    assert sorted(a.collect()) == sorted(b.collect())


def test_generated_stream_equals_table(spark, scratch_dir):
    import time

    from tidemark.sources import generate
    from tidemark.sources.tables import read_sensors

    sensors = read_sensors(spark, data_dir("sf0.001"))
    ticks = 3
    stream = generate.generate_readings_stream(spark, sensors, ticks=ticks)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/cp")
             .trigger(processingTime="0 seconds").start(f"{scratch_dir}/out"))
    deadline = time.monotonic() + 120
    while time.monotonic() < deadline:
        progress = query.recentProgress
        if progress and max(p["batchId"] for p in progress) >= ticks + 1:
            break
        time.sleep(0.5)
    query.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").collect())
    want = sorted(tuple(r) for r in generate.generate_readings(sensors, ticks=ticks).collect())
    assert got == want


def test_generated_rows_are_never_behind_the_watermark(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.watermark import with_watermark_ms
    from tidemark.sources import generate
    from tidemark.sources.tables import read_sensors

    sensors = read_sensors(spark, data_dir("sf0.001"))
    rows = generate.generate_readings(sensors, ticks=40)
    n_sensors = sensors.count()
    per_tick = rows.groupBy(((F.col("seq") / n_sensors).cast("long")).alias("tick")).agg(
        F.count_distinct("sensor_id").alias("n"))
    assert {r["n"] for r in per_tick.collect()} == {n_sensors}
    marked = with_watermark_ms(rows, 12_000)
    assert marked.filter(F.col("event_ms") < F.col("watermark_ms")).count() == 0


def test_events_delay_scales_with_k(spark):
    from pyspark.sql import functions as F

    from tidemark.sources import generate
    from tidemark.sources.tables import read_events

    events = read_events(spark, data_dir("sf0.001"))
    out = generate.events_as_readings(events, k=1440)
    want = (F.col("seq") * 7919) % 6000 * 1440
    assert out.filter((F.col("arrival_ms") - F.col("event_ms")) != want).count() == 0
    assert out.count() == events.filter("ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL").count()


def test_row_numbers_survive_a_write(spark, scratch_dir):
    """More rows than range partitioning samples, in more than one range."""
    from tidemark.operators.ranking import global_row_number

    ids = spark.range(200_000).selectExpr("concat('sensor-', sha1(string(id))) AS sensor_id")
    global_row_number(ids, "sensor_id", n_ranges=8).write.parquet(f"{scratch_dir}/ranked")
    ranks = spark.read.parquet(f"{scratch_dir}/ranked").agg({"rank": "max"}).first()[0]
    assert ranks == 199_999
    assert spark.read.parquet(f"{scratch_dir}/ranked").select("rank").distinct().count() == 200_000


def test_generated_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(generate, "ROWS_PER_TASK", 1_000)
    sensors = spark.range(200).selectExpr("concat('s', id) sensor_id", "'g' sensor_group")
    rows = generate.generate_readings(sensors, ticks=100)
    tasks = rows.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 10 and max(r["count"] for r in tasks) < 5_000


def test_a_full_hour_is_written_by_many_tasks(spark, scratch_dir, monkeypatch):
    from tidemark.sources import ingest

    monkeypatch.setattr(ingest, "ROWS_PER_FILE", 100)
    raw = spark.range(4_000).selectExpr("'g' sensor_group", "'s' sensor_id", "id event_ms", "1D reading",
                                        "id arrival_ms", "id seq")
    ingest.ingest(spark, raw, f"{scratch_dir}/table", f"{scratch_dir}/bad")
    table = ingest.read_ingested(spark, f"{scratch_dir}/table")
    assert table.count() == 4_000
    assert table.select(F.input_file_name()).distinct().count() > ingest.FILES_PER_HOUR
