"""Landing raw reading files into a clean readings table.

Valid rows are typed, stamped with their event time and hour, and
appended to a table partitioned by event hour (hours since 1970, so no time
zone is involved), minus any delivery number the table already holds. The
lookup joins on (hour, seq): copies of
a delivery share their event time, so they share the hour, and the join
only has to read the table's partitions for the hours being loaded
(dynamic partition pruning). Rows lacking a record field go to a
quarantine with the name of the first missing field. Loading the same
files again appends nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timecols import floor_to, ms_to_timestamp
from tidemark.sources.tables import READING_COLUMNS, READINGS_SCHEMA, invalid_readings, valid_readings

HOUR_MS = 3_600_000
FILES_PER_HOUR = 8  # at most, for each load, unless an hour needs more
ROWS_PER_FILE = 1_000_000  # about, in such an hour
TABLE_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("event_time", T.TimestampType()),
                             T.StructField("hour", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([*READINGS_SCHEMA.fields, T.StructField("reason", T.StringType())])


def _existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at `path`, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _hour() -> Column:
    return (floor_to("event_ms", HOUR_MS) / HOUR_MS).cast("bigint")


def clean_rows(raw: DataFrame) -> DataFrame:
    """Valid rows, one per delivery number, with event_time and hour."""
    rows = valid_readings(raw).dropDuplicates(["seq"])
    return rows.select(*READING_COLUMNS,
                       ms_to_timestamp("event_ms").alias("event_time"),
                       _hour().alias("hour"))


def _spread(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean rows dealt to the tasks that write them: those of a full hour go to as many as it needs."""
    files = F.greatest(F.lit(FILES_PER_HOUR), F.ceil(F.count("*") / ROWS_PER_FILE))
    hours = valid_readings(raw).groupBy(_hour().alias("hour")).agg(files.alias("files"))
    rows = rows.join(F.broadcast(hours), "hour")
    keys = ["hour", F.pmod("seq", "files")]
    tasks = raw.count() // ROWS_PER_FILE
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(*keys) if few else rows.repartition(tasks, *keys)).drop("files")


def ingest(spark: SparkSession, raw: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Append new valid deliveries to the table and new bad rows to the quarantine."""
    rows = clean_rows(raw)
    table = _existing(spark, table_path, TABLE_SCHEMA)
    if table is not None:
        rows = rows.join(table.select("hour", "seq"), ["hour", "seq"], "left_anti")
    (_spread(rows, raw)
     .write.mode("append").partitionBy("hour").parquet(table_path))

    bad = invalid_readings(raw).dropDuplicates(["seq"])
    old_bad = _existing(spark, quarantine_path, QUARANTINE_SCHEMA)
    if old_bad is not None:
        bad = bad.join(old_bad.select("seq"), "seq", "left_anti")
    bad.select(*READING_COLUMNS, "reason").write.mode("append").parquet(quarantine_path)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The table with event_hour as a timestamp."""
    df = spark.read.schema(TABLE_SCHEMA).parquet(table_path)
    return df.select(*READING_COLUMNS, "event_time",
                     ms_to_timestamp(floor_to("event_ms", HOUR_MS)).alias("event_hour"))


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(READINGS_SCHEMA).parquet(path)
