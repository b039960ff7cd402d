"""Schemas and readers for the three sensor tables.

Every reader passes an explicit schema, so nothing is inferred from the data
and Parquet column pruning and filter pushdown apply from the first
operator on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_group", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("event_ms", T.LongType()),
        T.StructField("reading", T.DoubleType()),
        T.StructField("arrival_ms", T.LongType()),
        T.StructField("seq", T.LongType()),
    ]
)

READING_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# The four fields of a reading record; a row with any of them null is not a reading.
RECORD_COLUMNS = ["sensor_group", "sensor_id", "event_ms", "reading"]

SENSORS_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.StringType()),
        T.StructField("sensor_group", T.StringType()),
        T.StructField("shard", T.LongType()),
        T.StructField("shard_index", T.IntegerType()),
        T.StructField("interval_ms", T.IntegerType()),
        T.StructField("installed_at", T.TimestampType()),
        T.StructField("retired_at", T.TimestampType()),
    ]
)

CONSOLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "sensors": SENSORS_SCHEMA,
    "console_lines": CONSOLE_LINES_SCHEMA,
    "events": EVENTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` inside a folder of `<name>.parquet` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "readings")


def read_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sensors")


def read_console_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "console_lines")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events")


def is_valid_reading() -> Column:
    """True for rows whose four record fields are all set (NaN readings count as set)."""
    cond = F.lit(True)
    for name in RECORD_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_readings(df: DataFrame) -> DataFrame:
    """Keep the rows that form a reading; the filter is pushed into the Parquet scan."""
    return df.filter(is_valid_reading())


def invalid_readings(df: DataFrame) -> DataFrame:
    """Rows set aside by `valid_readings`, with the first null field as the reason."""
    reason = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in RECORD_COLUMNS]
    )
    return df.filter(~is_valid_reading()).withColumn("reason", reason)


def as_readings(df: DataFrame, strict: bool = True) -> DataFrame:
    """Conform any table or stream to the recorded-reading record.

    Columns are cast to the record types and put in record order. With
    `strict`, a row lacking one of the four record fields fails the job, as
    constructing a reading without them is an error; otherwise such rows
    are dropped.
    """
    cols = []
    for field in READINGS_SCHEMA.fields:
        c = F.col(field.name).cast(field.dataType)
        if strict and field.name in RECORD_COLUMNS:
            c = F.when(
                c.isNull(),
                F.raise_error(F.lit(f"reading without {field.name}")),
            ).otherwise(c)
        cols.append(c.alias(field.name))
    out = df.select(*cols)
    return out if strict else valid_readings(out)
