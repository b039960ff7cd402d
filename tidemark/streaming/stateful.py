"""Streaming jobs that keep a table up to date, whatever the order of the input.

* `dedup_table`: every delivery number once. A copy carries the arrival time of
  its original, so each micro-batch is compared with the stored rows of the
  same arrival hours only. However late a row comes, it is not lost, and
  however late a copy comes, it is found.
* `latest_per_sensor`: a current-value table. A streaming aggregation keeps
  each sensor's winning row (largest event time, then last to arrive) and
  emits the sensors it changed in each micro-batch (update mode).
* `corrected_avg_table`: per-sensor sliding averages that late rows revise. The
  rows that a micro-batch adds to the deduplicated table are counted in their
  six windows, and its sums and counts are stored per window.

The upsert tables are kept merge-on-read: each micro-batch appends the
changed keys to `updates/batch_id=N` (overwritten when a batch is
replayed), and reading the table keeps, per key, the newest version. The
merge rule of each table is idempotent, so replays and restarts give the
same final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.operators import windows as W
from tidemark.sources.tables import READING_COLUMNS, READINGS_SCHEMA, valid_readings
from tidemark.streaming.replay import read_output, write_batch

HOUR_MS = 3_600_000
DELIVERIES_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                              for f in READINGS_SCHEMA.fields) + ", arrival_hour bigint"
LATEST_UPDATES_SCHEMA = ("sensor_id string, row struct<sensor_group:string,sensor_id:string,event_ms:bigint,"
                         "reading:double,arrival_ms:bigint,seq:bigint>")
CORRECTED_UPDATES_SCHEMA = "sensor_id string, window_start_ms bigint, total double, n bigint"
WINNER_ORDER = ("event_ms", "arrival_ms", "seq")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job failed: {query.exception()}")


def add_deliveries(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Store the rows of a micro-batch whose delivery number is new, and return them.

    Running a batch again replaces what it stored.
    """
    rows = batch.select(*READING_COLUMNS, floor_to("arrival_ms", HOUR_MS).alias("arrival_hour"))
    if batch_id:
        stored = read_output(batch.sparkSession, folder, "table", batch_id - 1, DELIVERIES_SCHEMA)
        rows = rows.join(stored.select("arrival_hour", "seq"), ["arrival_hour", "seq"], "left_anti")
    write_batch(rows.dropDuplicates(["seq"]), folder, "table", batch_id, "arrival_hour")
    table = read_output(batch.sparkSession, folder, "table", schema=DELIVERIES_SCHEMA)
    return table.where(F.col("batch_id") == batch_id).select(*READING_COLUMNS)


def _run_batches(stream: DataFrame, folder: str, handle) -> None:
    _run(stream.writeStream.foreachBatch(handle).trigger(availableNow=True)
         .option("checkpointLocation", f"{folder}/checkpoint").start())


def latest_per_sensor_updates(stream: DataFrame) -> DataFrame:
    """Per sensor, the winning valid row so far (emitted for the sensors each batch changes)."""
    rec = F.struct(*READING_COLUMNS)
    key = F.struct(*WINNER_ORDER)
    return valid_readings(stream).groupBy("sensor_id").agg(F.max_by(rec, key).alias("row"))


def merged_latest(updates: DataFrame) -> DataFrame:
    """The current-value table from all update batches: per sensor, the winning row."""
    key = F.struct(*[F.col(f"row.{c}") for c in WINNER_ORDER])
    merged = updates.groupBy("sensor_id").agg(F.max_by("row", key).alias("row"))
    return merged.select("sensor_id", "row.sensor_group", "row.event_ms", "row.reading",
                         "row.arrival_ms", "row.seq")


def window_sums(rows: DataFrame) -> DataFrame:
    """Sum and count of the readings in each sensor's sliding windows."""
    return W.sliding_sums(valid_readings(rows))


def merged_corrected(updates: DataFrame) -> DataFrame:
    """The results table: per (sensor, window), the mean over all batches."""
    return updates.groupBy("sensor_id", "window_start_ms").agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.sum("n").alias("n")).select(
        "sensor_id", F.col("window_start_ms").alias("ts_ms"), "value", "n")


def run_upsert(updates: DataFrame, folder: str, available_now: bool = True):
    """Run a stream of changed keys, appending each micro-batch's changes under `folder/updates`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folder, "updates", batch_id)

    writer = (updates.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_reading_table(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    _run(run_upsert(latest_per_sensor_updates(stream), folder))
    return merged_latest(read_output(spark, folder, "updates", schema=LATEST_UPDATES_SCHEMA))


def corrected_avg_table(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(window_sums(add_deliveries(batch, folder, batch_id)), folder, "updates", batch_id)

    _run_batches(stream, folder, handle)
    return merged_corrected(read_output(spark, folder, "updates", schema=CORRECTED_UPDATES_SCHEMA))


def dedup_table(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    def handle(batch: DataFrame, batch_id: int) -> None:
        add_deliveries(batch, folder, batch_id)

    _run_batches(stream, folder, handle)
    return read_output(spark, folder, "table", schema=DELIVERIES_SCHEMA).select(*READING_COLUMNS)
