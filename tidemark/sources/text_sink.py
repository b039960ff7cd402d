"""Plain-text line sink: one output line per record, as the console printed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "errorifexists") -> None:
    """Write one text line per row (UTF-8, no quoting or trimming)."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back, one row per line, as column `line`."""
    return spark.read.text(path).select(F.col("value").alias("line"))
