"""Alerts in context, alert rates, faulty spikes, and readings on a common time grid.

Rows that look at their neighbours in time are cut into hours first, with the
few neighbours from the next or last hour copied in. A sensor or group with most
of the rows is so spread over as many tasks as it has hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import floor_to
from tidemark.plans.health import is_alert
from tidemark.plans.paths import readings
from tidemark.sources.tables import read_sensors

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
BROADCAST_ROWS = 500_000  # of a sensor and a minute


def _by_hour(df: DataFrame, before_ms: int, after_ms: int, time_col: str = "event_ms") -> DataFrame:
    """Each row in its own `hour` (`own` is true) and in every hour whose rows look back or ahead to it."""
    e, hour = F.col(time_col), F.lit(HOUR_MS).cast("bigint")
    hours = F.sequence(floor_to(e - after_ms, HOUR_MS), floor_to(e + before_ms, HOUR_MS), hour)
    return df.withColumn("hour", F.explode(hours)).withColumn("own", F.col("hour") == floor_to(e, HOUR_MS))


def _minute_before(alerts: DataFrame, rows: DataFrame) -> DataFrame:
    """Per sensor and time of an alert, count and mean of the sensor's readings in the 60 s before it.

    Those 60 s are the end of one calendar minute and the start of the next. Only
    such minutes are moved. Running sums from both ends of a minute serve all of
    its alerts, so no alert is paired with each reading before it.
    """
    minute, e = floor_to("event_ms", MINUTE_MS), F.col("event_ms")
    ends = F.inline(F.array(
        F.struct(minute.alias("minute"), e.alias("at_ms"), F.lit(True).alias("is_start")),
        F.struct((minute - MINUTE_MS).alias("minute"), (e - MINUTE_MS).alias("at_ms"), F.lit(False).alias("is_start"))))
    asked = alerts.select("sensor_id", "event_ms").distinct().select("sensor_id", e.alias("alert_ms"), ends)
    minutes = asked.select("sensor_id", "minute").distinct()
    if minutes.count() <= BROADCAST_ROWS:  # else Spark joins them by a shuffle
        minutes = F.broadcast(minutes)
    near = rows.filter(~F.isnan("reading")).select("sensor_id", minute.alias("minute"), e.alias("at_ms"), "reading", "seq")
    near = near.join(minutes, ["sensor_id", "minute"], "left_semi").dropDuplicates(["sensor_id", "minute", "seq"])
    both = near.drop("seq").unionByName(asked, allowMissingColumns=True)
    # At one time, an alert stands before the readings: they count towards the end of a minute only.
    is_reading = F.col("alert_ms").isNull()
    sensor_minute = Window.partitionBy("sensor_id", "minute")
    upto = sensor_minute.orderBy("at_ms", is_reading).rowsBetween(Window.unboundedPreceding, 0)
    since = sensor_minute.orderBy(F.desc("at_ms"), is_reading.desc()).rowsBetween(Window.unboundedPreceding, 0)
    sums = both.select("sensor_id", "alert_ms", *[
        F.when(F.col("is_start"), f("reading").over(upto)).otherwise(f("reading").over(since)).alias(name)
        for f, name in ((F.count, "n"), (F.sum, "total"))]).filter("alert_ms is not null")
    n = F.sum("n")
    return sums.groupBy("sensor_id", F.col("alert_ms").alias("event_ms")).agg(
        n.alias("n_before"), F.when(n > 0, F.sum("total") / n).alias("avg_before"))


def _sensors_around(alerts: DataFrame, within_ms: int) -> DataFrame:
    """Per group and time of an alert, how many sensors of the group alerted at most `within_ms` before or after.

    A sensor's alerts are near to certain stretches of time. Counting the stretches
    that have begun and not ended tells how many sensors are near, without a list
    of them for each alert.
    """
    times = _by_hour(alerts.select("sensor_group", "sensor_id", "event_ms").distinct(), within_ms, within_ms)
    e = F.col("event_ms")
    sensor = Window.partitionBy("sensor_group", "hour", "sensor_id").orderBy("event_ms")
    times = times.withColumn("begins", F.coalesce(e - F.lag(e).over(sensor) > 2 * within_ms, F.lit(True))).withColumn(
        "ends", F.coalesce(F.lead(e).over(sensor) - e > 2 * within_ms, F.lit(True)))

    def mark(at: Column, place: int, change: Column, asked: Column) -> Column:
        return F.struct(at.alias("event_ms"), F.lit(place).alias("place"), change.alias("change"), asked.alias("asked"))

    marks = times.select("sensor_group", "hour", F.inline(F.array(
        mark(e - within_ms, 0, F.col("begins").cast("bigint"), F.lit(False)),
        mark(e, 1, F.lit(0).cast("bigint"), F.col("own")),
        mark(e + within_ms, 2, -F.col("ends").cast("bigint"), F.lit(False)))))
    so_far = Window.partitionBy("sensor_group", "hour").orderBy("event_ms", "place").rowsBetween(
        Window.unboundedPreceding, 0)
    return marks.withColumn("n_sensors", F.sum("change").over(so_far)).filter("asked").select(
        "sensor_group", "event_ms", "n_sensors").distinct()


def alert_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert with its sensor's last minute, its shard, and how many others in its group alerted too.

    "Too" means at most 5 s before or after, the sensors' reporting interval.
    """
    rows = readings(spark, base_dir)
    alerts = rows.filter(is_alert()).dropDuplicates(["seq"])
    shards = read_sensors(spark, base_dir).select("sensor_id", F.col("shard").cast("bigint").alias("shard"))
    return (alerts.join(_minute_before(alerts, rows), ["sensor_id", "event_ms"])
            .join(_sensors_around(alerts, 5 * SECOND_MS), ["sensor_group", "event_ms"])
            .join(shards.dropDuplicates(["sensor_id"]), "sensor_id", "left").select(
                "seq", "sensor_id", "sensor_group", "event_ms", "reading", "shard", "n_before", "avg_before",
                (F.col("n_sensors") - 1).alias("n_other_sensors")))


def group_alert_rate_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts per group and minute, with the rate and the sensors involved over the last ten minutes."""
    minute = floor_to("event_ms", MINUTE_MS)
    per_sensor = readings(spark, base_dir).groupBy("sensor_group", "sensor_id", minute.alias("minute")).agg(
        F.count_distinct(F.when(is_alert(), F.col("seq"))).alias("alerts"))
    # A minute counts in its own row and in those of the nine minutes after it.
    later = F.explode(F.sequence(F.lit(0), F.lit(9))).alias("later")
    spread = per_sensor.select("*", later).withColumn("minute_start_ms", F.col("minute") + F.col("later") * MINUTE_MS)
    own = F.col("later") == 0
    sensors = spread.groupBy("sensor_group", "minute_start_ms", "sensor_id").agg(
        F.sum("alerts").alias("alerts"), F.sum(F.when(own, F.col("alerts"))).alias("own_alerts"))
    return sensors.groupBy("sensor_group", "minute_start_ms").agg(
        F.sum("own_alerts").alias("n_alerts"),
        (F.sum("alerts") / 10).alias("alerts_per_minute"),
        F.count("*").alias("n_sensors"),
        F.count_if(F.col("alerts") > 0).alias("n_alert_sensors"),
    ).filter("n_alerts is not null")


def sensor_reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts, and readings over ten median deviations from their sensor's median of the hour.

    Alerts that are no outliers are real ones; the others are faulty spikes.
    """
    once = readings(spark, base_dir).filter(~F.isnan("reading")).dropDuplicates(["seq"])
    rows = once.select("seq", "sensor_id", floor_to("event_ms", HOUR_MS).alias("hour_start_ms"), "event_ms", "reading")
    keys = ["sensor_id", "hour_start_ms"]
    distance = F.abs(F.col("reading") - F.col("median"))
    # One median an hour is held in memory, instead of sorting all readings of a busy sensor's hour.
    rows = rows.join(rows.groupBy(*keys).agg(F.median("reading").alias("median")).hint("shuffle_hash"), keys)
    rows = rows.join(rows.groupBy(*keys).agg(F.median(distance).alias("mad")).hint("shuffle_hash"), keys)
    return rows.select("seq", *keys, "event_ms", "reading", "median", "mad", is_alert().alias("is_alert"),
                       (distance > 10 * F.col("mad")).alias("is_outlier")).filter("is_alert or is_outlier")


def resample_readings(spark: SparkSession, base_dir: str, step_ms: int = 5 * SECOND_MS,
                      hold_ms: int = 30 * SECOND_MS) -> DataFrame:
    """Every sensor's latest reading at each multiple of `step_ms`, if it is younger than `hold_ms`."""
    rows = readings(spark, base_dir).filter(~F.isnan("reading"))
    last = F.max(F.struct("event_ms", "arrival_ms", "seq", "reading")).alias("last")
    # One reading per grid step. It holds until the sensor's next one, or until it is too old.
    steps = rows.groupBy("sensor_id", (-floor_to(-F.col("event_ms"), step_ms)).alias("t_ms")).agg(last)
    steps = _by_hour(steps.select("sensor_id", "t_ms", "last.event_ms", "last.reading"), 0, hold_ms, "t_ms")
    following = F.lead("t_ms").over(Window.partitionBy("sensor_id", "hour").orderBy("t_ms"))
    until = F.least(F.col("event_ms") + F.lit(hold_ms - 1), following - F.lit(1))  # without a next one, the former
    held = steps.withColumn("until", until).filter("own and until >= t_ms")
    grid = held.select("sensor_id", "event_ms", "reading", F.explode(
        F.sequence("t_ms", "until", F.lit(step_ms).cast("bigint"))).alias("t_ms"))
    return grid.select("sensor_id", "t_ms", "event_ms", "reading", (F.col("t_ms") - F.col("event_ms")).alias("age_ms"))


VALID = ("sensor_group IS NOT NULL AND sensor_id IS NOT NULL "
         "AND event_ms IS NOT NULL AND reading IS NOT NULL")
ONCE = f"(SELECT DISTINCT ON (seq) *, reading::VARCHAR = 'nan' AS is_nan FROM readings WHERE {VALID})"

# Reference SQL (DuckDB dialect).
ALERT_CONTEXT_SQL = f"""
WITH v AS MATERIALIZED {ONCE}, a AS MATERIALIZED (SELECT * FROM v WHERE reading > 100 AND NOT is_nan)
SELECT a.seq, a.sensor_id, a.sensor_group, a.event_ms, a.reading,
       (SELECT max(shard) FROM sensors s WHERE s.sensor_id = a.sensor_id) AS shard,
       (SELECT count(*) FROM v WHERE v.sensor_id = a.sensor_id AND NOT v.is_nan
        AND v.event_ms >= a.event_ms - 60000 AND v.event_ms < a.event_ms) AS n_before,
       (SELECT avg(v.reading) FROM v WHERE v.sensor_id = a.sensor_id AND NOT v.is_nan
        AND v.event_ms >= a.event_ms - 60000 AND v.event_ms < a.event_ms) AS avg_before,
       (SELECT count(DISTINCT o.sensor_id) FROM a o WHERE o.sensor_group = a.sensor_group
        AND o.sensor_id <> a.sensor_id AND abs(o.event_ms - a.event_ms) <= 5000) AS n_other_sensors
FROM a
"""

GROUP_ALERT_RATE_TREND_SQL = f"""
WITH v AS MATERIALIZED (SELECT *, event_ms - ((event_ms % 60000) + 60000) % 60000 AS m,
                               reading > 100 AND NOT is_nan AS alert FROM {ONCE}),
     g AS (SELECT sensor_group, m, count(*) FILTER (alert) AS n_alerts FROM v GROUP BY ALL)
SELECT g.sensor_group, g.m AS minute_start_ms, any_value(g.n_alerts) AS n_alerts,
       count(*) FILTER (v.alert) / 10 AS alerts_per_minute, count(DISTINCT v.sensor_id) AS n_sensors,
       count(DISTINCT v.sensor_id) FILTER (v.alert) AS n_alert_sensors
FROM g JOIN v ON v.sensor_group = g.sensor_group AND v.m BETWEEN g.m - 540000 AND g.m
GROUP BY g.sensor_group, g.m
"""

SENSOR_READING_OUTLIERS_SQL = f"""
WITH v AS (SELECT *, event_ms - ((event_ms % 3600000) + 3600000) % 3600000 AS hour_start_ms
           FROM {ONCE} WHERE NOT is_nan),
     m AS (SELECT *, median(reading) OVER (PARTITION BY sensor_id, hour_start_ms) AS median FROM v),
     d AS (SELECT *, median(abs(reading - median)) OVER (PARTITION BY sensor_id, hour_start_ms) AS mad FROM m)
SELECT seq, sensor_id, hour_start_ms, event_ms, reading, median, mad, reading > 100 AS is_alert,
       abs(reading - median) > 10 * mad AS is_outlier
FROM d WHERE reading > 100 OR abs(reading - median) > 10 * mad
"""

RESAMPLE_READINGS_SQL = f"""
WITH v AS (SELECT *, event_ms + (((-event_ms) % 5000) + 5000) % 5000 + i * 5000 AS t_ms
           FROM {ONCE}, range(6) r(i) WHERE NOT is_nan)
SELECT DISTINCT ON (sensor_id, t_ms) sensor_id, t_ms, event_ms, reading, t_ms - event_ms AS age_ms
FROM v WHERE t_ms - event_ms < 30000 ORDER BY sensor_id, t_ms, event_ms DESC, arrival_ms DESC, seq DESC
"""
