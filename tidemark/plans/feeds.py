"""Input feeds: conformed events, generated readings, replayed arrivals, text round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import VERBOSE, alert_line
from tidemark.plans.health import alerts
from tidemark.sources import generate
from tidemark.sources.tables import READINGS_SCHEMA, read_events, read_readings, read_sensors
from tidemark.sources.text_sink import read_lines, write_lines
from tidemark.workspace import run_folder


def events_as_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared events table as recorded readings (user = sensor, value = reading)."""
    return generate.events_as_readings(read_events(spark, base_dir))


def delay_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings re-stamped with a repeatable stand-in delay after their event time."""
    return generate.delay_arrivals(read_readings(spark, base_dir))


def generate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Synthetic readings for every registered sensor, written as a readings table and read back."""
    rows = generate.generate_readings(read_sensors(spark, base_dir))
    path = f"{run_folder(spark, 'generate_readings')}/readings"
    rows.write.parquet(path)
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def text_sink_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verbose alert lines written to a text folder and read back."""
    lines = alerts(spark, base_dir).select(alert_line(VERBOSE).alias("line"))
    path = f"{run_folder(spark, 'text_sink_roundtrip')}/alerts"
    write_lines(lines, path)
    return read_lines(spark, path)


VALID = ("sensor_group IS NOT NULL AND sensor_id IS NOT NULL "
         "AND event_ms IS NOT NULL AND reading IS NOT NULL")

# Reference SQL (DuckDB dialect).
EVENTS_AS_READINGS_SQL = """
SELECT printf('group-%03d', user_id % 80) AS sensor_group, printf('sensor-%04d', user_id) AS sensor_id,
       epoch_us(ts) // 1000 AS event_ms, value AS reading,
       epoch_us(ts) // 1000 + ((event_id * 7919) % 6000) AS arrival_ms, event_id AS seq
FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value IS NOT NULL
"""

DELAY_ARRIVALS_SQL = """
SELECT sensor_group, sensor_id, event_ms, reading, event_ms + ((seq * 7919) % 6000) AS arrival_ms, seq
FROM readings
"""

GENERATE_READINGS_SQL = """
WITH s AS (SELECT sensor_id, sensor_group, row_number() OVER (ORDER BY sensor_id) - 1 AS r,
                  count(*) OVER () AS n FROM sensors),
g AS (SELECT s.*, k, k * n + r AS seq, 1704067202500 + 5000 * k AS tick_ms FROM s, range(720) t(k)),
u AS (SELECT *,
        ('0x' || substr(md5('42:' || seq || ':event'), 1, 13))::BIGINT / 4503599627370496.0 AS ue,
        ('0x' || substr(md5('42:' || seq || ':arrival'), 1, 13))::BIGINT / 4503599627370496.0 AS ua,
        ('0x' || substr(md5('42:' || seq || ':value'), 1, 13))::BIGINT / 4503599627370496.0 AS uv,
        ('0x' || substr(md5('42:' || seq || ':alert'), 1, 13))::BIGINT / 4503599627370496.0 AS ul
      FROM g)
SELECT sensor_group, sensor_id, tick_ms - 1 - floor(ue * 5000)::BIGINT AS event_ms,
       CASE WHEN ul < 0.0005 THEN 100 + 100 * uv ELSE 100 * uv END AS reading,
       tick_ms + floor(ua * 6000)::BIGINT AS arrival_ms, seq
FROM u
"""


def ingest_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the readings files into a clean table partitioned by event hour, then read it back."""
    from tidemark.sources import ingest

    folder = run_folder(spark, "ingest_readings")
    raw = ingest.read_raw_files(spark, f"{base_dir.rstrip('/')}/readings.parquet")
    ingest.ingest(spark, raw, f"{folder}/table", f"{folder}/quarantine")
    return ingest.read_ingested(spark, f"{folder}/table")


INGEST_READINGS_SQL = f"""
SELECT DISTINCT ON (seq) sensor_group, sensor_id, event_ms, reading, arrival_ms, seq,
       make_timestamp(event_ms * 1000) AS event_time,
       make_timestamp((event_ms - ((event_ms % 3600000) + 3600000) % 3600000) * 1000) AS event_hour
FROM readings WHERE {VALID}
"""
