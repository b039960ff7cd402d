"""Alerts appended to a table and to a text log by Spark's own file sinks.

Alerts need no state, so plain streaming writes are enough: the sinks record which
files each micro-batch finished, and a job that starts again loses and repeats
nothing. The log follows the table, so every alert is found once and the readings
are read once. Read both folders with Spark, which leaves out files of a
micro-batch that broke off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import alert_line
from tidemark.plans.health import is_alert
from tidemark.sources.tables import valid_readings
from tidemark.sources.text_sink import read_lines

ALERTS = "seq bigint, arrival_ms bigint, line string"


@dataclass
class AlertLog:
    """The alert job in `folder`: a table of alerts, and a folder of text files with a line for each."""

    folder: str

    def _append(self, df: DataFrame, name: str, file_format: str, trigger: dict) -> StreamingQuery:
        return (df.writeStream.format(file_format).outputMode("append").trigger(**trigger)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}").start(f"{self.folder}/{name}"))

    def record(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Append the alerts among the readings of `stream` to the table."""
        alerts = valid_readings(stream).where(is_alert())
        return self._append(alerts.select("seq", "arrival_ms", alert_line().alias("line")), "alerts", "parquet", trigger)

    def print(self, spark: SparkSession, **trigger) -> StreamingQuery:
        """Follow the table that `record` has begun, and append its lines to the text files."""
        lines = spark.readStream.schema(ALERTS).parquet(f"{self.folder}/alerts").select("line")
        return self._append(lines, "lines", "text", trigger)

    def start(self, stream: DataFrame, interval: str = "1 second") -> list[StreamingQuery]:
        """Record and print alerts until both queries are stopped."""
        return [self.record(stream, processingTime=interval), self.print(stream.sparkSession, processingTime=interval)]

    def catch_up(self, stream: DataFrame) -> None:
        """Record and print the alerts among all readings delivered so far."""
        self.record(stream, availableNow=True).awaitTermination()
        self.print(stream.sparkSession, availableNow=True).awaitTermination()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """seq, arrival_ms and line of every alert so far."""
        return spark.read.schema(ALERTS).parquet(f"{self.folder}/alerts")

    def lines(self, spark: SparkSession) -> DataFrame:
        """The text log, as column `line`."""
        return read_lines(spark, f"{self.folder}/lines")
