"""Readings checked against the sensor registry.

Ids are compared exactly as received: a case change, a stray space or a
suffix makes a different sensor. Where a query only needs per-sensor
facts, readings are reduced to one row per received id before the join,
so the join input grows with the number of sensors rather than readings.
Join strategies are left to Spark: the registry is broadcast only when its
measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to, timestamp_to_ms
from tidemark.plans.paths import readings
from tidemark.sources.tables import is_valid_reading, read_readings, read_sensors
from tidemark.workspace import run_folder

MINUTE_MS = 60_000
CLOCK_SET_FROM_MS = 946_684_800_000  # 2000-01-01 00:00:00 UTC


def unknown_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received sensor ids that are not registered, with how much each sent."""
    df = read_readings(spark, base_dir).filter(F.col("sensor_id").isNotNull())
    per_id = df.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_valid_reading()).alias("n_valid"),
        F.min("arrival_ms").alias("first_arrival_ms"),
        F.max("arrival_ms").alias("last_arrival_ms"),
    )
    known = read_sensors(spark, base_dir).select("sensor_id")
    out = per_id.join(known, "sensor_id", "left_anti")
    return out.withColumn("id_length", F.char_length("sensor_id"))


def group_mismatch_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered sensor and received group: rows whose group differs from the registry's."""
    df = read_readings(spark, base_dir).filter(
        F.col("sensor_id").isNotNull() & F.col("sensor_group").isNotNull())
    per_pair = df.groupBy("sensor_id", F.col("sensor_group").alias("received_group")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    reg = read_sensors(spark, base_dir).select("sensor_id", F.col("sensor_group").alias("registered_group"))
    out = per_pair.join(reg, "sensor_id").filter(F.col("received_group") != F.col("registered_group"))
    return out.select("sensor_id", "received_group", "registered_group", "n_rows")


def silent_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registered sensors, not retired, with no valid reading under their exact id."""
    heard = readings(spark, base_dir).select("sensor_id").distinct()
    reg = read_sensors(spark, base_dir).filter(F.col("retired_at").isNull())
    return reg.join(heard, "sensor_id", "left_anti").select(
        "sensor_id", "sensor_group", "shard", "installed_at")


def retired_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid readings taken at or after the registry's retirement time of their sensor."""
    retired = read_sensors(spark, base_dir).filter(F.col("retired_at").isNotNull()).select(
        "sensor_id", timestamp_to_ms("retired_at").alias("retired_ms"))
    df = readings(spark, base_dir).select("seq", "sensor_id", "event_ms", "reading")
    out = df.join(retired, "sensor_id").filter(F.col("event_ms") >= F.col("retired_ms"))
    return out.select("seq", "sensor_id", "event_ms", "retired_ms", "reading")


def sensor_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registered sensor and minute of the recording: expected and received readings.

    The minute grid runs from the first to the last minute of valid
    readings with a set clock; each registered sensor gets every minute of
    it (the grid is the result, one row per sensor and minute). Replayed
    deliveries count once.
    """
    valid = readings(spark, base_dir)
    dated = valid.filter(F.col("event_ms") >= CLOCK_SET_FROM_MS)
    first = dated.select(F.min(floor_to("event_ms", MINUTE_MS))).scalar()
    last = dated.select(F.max(floor_to("event_ms", MINUTE_MS))).scalar()
    grid = read_sensors(spark, base_dir).select(
        "sensor_id",
        F.floor(F.try_divide(F.lit(MINUTE_MS), F.col("interval_ms"))).cast("long").alias("expected"),
        F.explode(F.sequence(first, last, F.lit(MINUTE_MS).cast("long"))).alias("minute_start_ms"),
    )
    received = valid.dropDuplicates(["seq"]).groupBy(
        "sensor_id", floor_to("event_ms", MINUTE_MS).alias("minute_start_ms")).agg(
        F.count(F.lit(1)).alias("received"))
    out = grid.join(received, ["sensor_id", "minute_start_ms"], "left").fillna(0, ["received"])
    return out.select(
        "sensor_id", "minute_start_ms", "expected", "received",
        F.try_divide(F.col("received").cast("double"), F.col("expected").cast("double")).alias("completeness"),
    )


# Reference SQL (DuckDB dialect) over views named after the tables.
VALID = ("r.sensor_group IS NOT NULL AND r.sensor_id IS NOT NULL "
         "AND r.event_ms IS NOT NULL AND r.reading IS NOT NULL")

UNKNOWN_SENSOR_READINGS_SQL = f"""
SELECT r.sensor_id, count(*) AS n_rows, count(*) FILTER ({VALID}) AS n_valid,
       min(arrival_ms) AS first_arrival_ms, max(arrival_ms) AS last_arrival_ms,
       length(r.sensor_id)::INT AS id_length
FROM readings r WHERE r.sensor_id IS NOT NULL
  AND r.sensor_id NOT IN (SELECT sensor_id FROM sensors)
GROUP BY r.sensor_id
"""

GROUP_MISMATCH_READINGS_SQL = """
SELECT r.sensor_id, r.sensor_group AS received_group, s.sensor_group AS registered_group,
       count(*) AS n_rows
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE r.sensor_group IS NOT NULL AND r.sensor_group <> s.sensor_group
GROUP BY ALL
"""

SILENT_SENSORS_SQL = f"""
SELECT sensor_id, sensor_group, shard, installed_at FROM sensors s
WHERE retired_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.sensor_id = s.sensor_id AND {VALID})
"""

RETIRED_SENSOR_READINGS_SQL = f"""
SELECT r.seq, r.sensor_id, r.event_ms, epoch_us(s.retired_at) // 1000 AS retired_ms, r.reading
FROM readings r JOIN sensors s ON r.sensor_id = s.sensor_id
WHERE {VALID} AND s.retired_at IS NOT NULL AND r.event_ms >= epoch_us(s.retired_at) // 1000
"""

SENSOR_COMPLETENESS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (seq) * FROM readings r WHERE {VALID}),
b AS (SELECT min(event_ms - ((event_ms % 60000) + 60000) % 60000) AS lo,
             max(event_ms - ((event_ms % 60000) + 60000) % 60000) AS hi
      FROM readings r WHERE {VALID} AND event_ms >= 946684800000),
m AS (SELECT unnest(range(lo, hi + 1, 60000)) AS minute_start_ms FROM b),
c AS (SELECT sensor_id, event_ms - ((event_ms % 60000) + 60000) % 60000 AS minute_start_ms,
             count(*) AS received FROM v GROUP BY ALL)
SELECT s.sensor_id, m.minute_start_ms, 60000 // s.interval_ms AS expected,
       coalesce(c.received, 0) AS received,
       coalesce(c.received, 0) / (60000 // s.interval_ms) AS completeness
FROM sensors s, m LEFT JOIN c ON c.sensor_id = s.sensor_id AND c.minute_start_ms = m.minute_start_ms
"""


def _plain_id(name: str):
    """An id without outer spaces, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(name), upper, upper.lower())


def registered_ids(received: DataFrame, sensors: DataFrame) -> DataFrame:
    """sensor_id, registered_id and registered_group of every received id that means one registered sensor.

    That is the sensor of exactly this id or else the only one that differs in
    outer spaces and case alone.
    """
    sensors = sensors.dropDuplicates(["sensor_id"]).select(
        F.col("sensor_id").alias("registered_id"), F.col("sensor_group").alias("registered_group"),
        _plain_id("sensor_id").alias("plain_id"))
    ids = received.select("sensor_id", _plain_id("sensor_id").alias("plain_id")).distinct()
    found = ids.join(sensors, "plain_id").withColumn("exact", F.col("sensor_id") == F.col("registered_id"))
    best = found.groupBy("sensor_id").agg(
        F.max_by(F.struct("registered_id", "registered_group"), "exact").alias("sensor"),
        F.max("exact").alias("exact"), F.count("*").alias("n"))
    return best.filter("exact or n = 1").select("sensor_id", "sensor.*")


def repair_reading_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings under the id and group of their registered sensor, written as a table and read back.

    Readings that belong to no sensor, or could belong to several, go to a
    quarantine beside the table as received.
    """
    rows = read_readings(spark, base_dir).dropDuplicates(["seq"])
    folder = run_folder(spark, "repair_reading_keys")
    ids = registered_ids(read_readings(spark, base_dir), read_sensors(spark, base_dir))
    rows.join(ids, "sensor_id", "left_anti").write.parquet(f"{folder}/quarantine")
    rows.join(ids, "sensor_id").select(
        F.col("registered_group").alias("sensor_group"), F.col("registered_id").alias("sensor_id"),
        "event_ms", "reading", "arrival_ms", "seq",
        (F.col("sensor_id") != F.col("registered_id")).alias("id_repaired"),
        (~F.col("sensor_group").eqNullSafe(F.col("registered_group"))).alias("group_repaired"),
    ).write.parquet(f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")


REPAIR_READING_KEYS_SQL = """
WITH s AS (SELECT DISTINCT ON (sensor_id) *, lower(trim(sensor_id, ' ')) AS plain FROM sensors),
     r AS (SELECT DISTINCT ON (seq) * FROM readings),
     found AS (SELECT r.*, s.sensor_id AS to_id, s.sensor_group AS to_group, r.sensor_id = s.sensor_id AS exact,
                      count(*) OVER (PARTITION BY r.seq) AS n, bool_or(r.sensor_id = s.sensor_id)
                      OVER (PARTITION BY r.seq) AS any_exact
               FROM r JOIN s ON lower(trim(r.sensor_id, ' ')) = s.plain)
SELECT to_group AS sensor_group, to_id AS sensor_id, event_ms, reading, arrival_ms, seq,
       sensor_id <> to_id AS id_repaired, sensor_group IS DISTINCT FROM to_group AS group_repaired
FROM found WHERE exact OR (n = 1 AND NOT any_exact)
"""
