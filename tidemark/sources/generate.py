"""Repeatable synthetic readings and stand-in arrival times.

The generator makes one reading per registered sensor per tick, stamped
up to 5 s before the tick, delivered up to 6 s after it, with rare values
above the alert threshold. Every random field is a hash draw of
(seed, seq, tag), so the same rows come out as a table or as a stream and
under any partitioning. Rows are produced by exploding the tick range per
sensor: no join, and the work spreads with the sensor table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.draws import uniform
from tidemark.functions.timecols import col_of
from tidemark.operators.ranking import global_row_number
from tidemark.sources.tables import READING_COLUMNS

# Defaults of the sample feed: seed, first tick, number of ticks, tick spacing,
# backdating and delivery spread, and the share of high values.
SEED = 42
START_MS = 1_704_067_202_500
TICKS = 720
INTERVAL_MS = 5_000
BACKDATE_MS = 5_000
DELIVERY_SPREAD_MS = 6_000
HIGH_VALUE_SHARE = 0.0005

# Stand-in delivery delays: ((seq * 7919) mod 6000) * k milliseconds.
DELAY_MULTIPLIER = 7_919
DELAY_MODULUS = 6_000


def reading_columns(seq, tick_ms, seed: int = SEED) -> list[Column]:
    """event_ms, arrival_ms and reading of row `seq` at tick `tick_ms`."""
    seq, tick_ms = col_of(seq), col_of(tick_ms)
    backdate = F.floor(uniform(seed, seq, "event") * F.lit(BACKDATE_MS)).cast("long")
    delay = F.floor(uniform(seed, seq, "arrival") * F.lit(DELIVERY_SPREAD_MS)).cast("long")
    value = F.lit(100.0) * uniform(seed, seq, "value")
    high = uniform(seed, seq, "alert") < F.lit(HIGH_VALUE_SHARE)
    return [
        (tick_ms - F.lit(1) - backdate).alias("event_ms"),
        F.when(high, F.lit(100.0) + value).otherwise(value).alias("reading"),
        (tick_ms + delay).alias("arrival_ms"),
    ]


ROWS_PER_TASK = 250_000  # generated rows, about


def ranked_sensors(sensors: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Registry rows with `rank` 0..N-1 by sensor_id in byte order, and `n_sensors`.

    The registry grows with the fleet, so it is ranked by range partitions
    rather than one global window.
    """
    reg = sensors.select("sensor_id", "sensor_group")
    ranked = global_row_number(reg, "sensor_id", "rank", n_ranges=n_ranges)
    return ranked.withColumn("n_sensors", reg.select(F.count(F.lit(1))).scalar())


def generate_readings(sensors: DataFrame, seed: int = SEED, start_ms: int = START_MS,
                      ticks: int = TICKS, interval_ms: int = INTERVAL_MS) -> DataFrame:
    """One reading per registered sensor and tick, with seq = tick * N + rank.

    The registry is small beside the rows made from it, so its sensors are dealt
    to a number of tasks that follows from the rows.
    """
    tasks = max(1, -(-sensors.count() * ticks // ROWS_PER_TASK))
    ranked = ranked_sensors(sensors).repartition(tasks, "rank")
    rows = ranked.select("sensor_id", "sensor_group", "rank", "n_sensors",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ticks - 1).cast("long"))).alias("tick"))
    rows = rows.select(
        "sensor_group", "sensor_id",
        (F.col("tick") * F.col("n_sensors") + F.col("rank")).alias("seq"),
        (F.lit(start_ms) + F.col("tick") * F.lit(interval_ms)).alias("tick_ms"),
    )
    return rows.select("sensor_group", "sensor_id", *reading_columns("seq", "tick_ms", seed), "seq") \
        .select(*READING_COLUMNS)


def generate_readings_stream(spark: SparkSession, sensors: DataFrame, seed: int = SEED,
                             start_ms: int = START_MS, interval_ms: int = INTERVAL_MS,
                             ticks: int | None = None) -> DataFrame:
    """The same rows as `generate_readings`, as a stream with one tick per micro-batch.

    A `rate-micro-batch` source numbers rows 0, 1, 2, ...; row v is sensor
    rank v mod N at tick v div N. The ranked registry is a static side of a
    stream-static join on the rank.
    """
    ranked = ranked_sensors(sensors).cache()
    n = ranked.select("n_sensors").first()[0]
    src = (spark.readStream.format("rate-micro-batch")
           .option("rowsPerBatch", n)
           .option("startTimestamp", 0)
           .load())
    rows = src.select(F.col("value").alias("seq"),
                      (F.col("value") % F.lit(n)).alias("rank"),
                      (F.col("value") / F.lit(n)).cast("long").alias("tick"))
    if ticks is not None:
        rows = rows.filter(F.col("tick") < F.lit(ticks))
    rows = rows.join(ranked.select("rank", "sensor_id", "sensor_group"), "rank")
    rows = rows.withColumn("tick_ms", F.lit(start_ms) + F.col("tick") * F.lit(interval_ms))
    return rows.select("sensor_group", "sensor_id", *reading_columns("seq", "tick_ms", seed), "seq") \
        .select(*READING_COLUMNS)


def delay_arrivals(df: DataFrame, k: int = 1) -> DataFrame:
    """Replace arrival_ms with event_ms + ((seq * 7919) mod 6000) * k.

    The delay depends only on seq, so copies of one delivery keep equal
    times and the result does not depend on partitioning.
    """
    delay = (F.col("seq") * F.lit(DELAY_MULTIPLIER)) % F.lit(DELAY_MODULUS) * F.lit(int(k))
    return df.withColumn("arrival_ms", F.col("event_ms") + delay).select(*READING_COLUMNS)


def epoch_ms_of_utc_wall_clock(ts) -> Column:
    """Milliseconds of a wall-clock timestamp (no zone) read as UTC, rounded down.

    Computed from its date and time fields, so the session time zone plays
    no part.
    """
    ts = col_of(ts)
    micros_of_minute = F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000)
        + F.minute(ts).cast("long") * F.lit(60_000)
        + F.floor(micros_of_minute / F.lit(1_000)).cast("long")
    )


def events_as_readings(events: DataFrame, k: int = 1) -> DataFrame:
    """Conform the shared events table to recorded readings.

    user_id is the sensor, user_id mod 80 its group, value the reading and
    event_id the delivery number; arrival is a stand-in delay after ts.
    """
    df = events.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("value").isNotNull())
    out = df.select(
        F.format_string("group-%03d", F.col("user_id") % F.lit(80)).alias("sensor_group"),
        F.format_string("sensor-%04d", F.col("user_id")).alias("sensor_id"),
        epoch_ms_of_utc_wall_clock(F.col("ts").cast("timestamp_ntz")).alias("event_ms"),
        F.col("value").cast("double").alias("reading"),
        F.lit(None).cast("long").alias("arrival_ms"),
        F.col("event_id").alias("seq"),
    )
    return delay_arrivals(out, k)
