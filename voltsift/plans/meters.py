"""Jobs that look at a meter's readings over time: gaps in its reporting, and load that is unusual for the hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsift.operators import cleaning
from voltsift.operators.joins import join_small
from voltsift.operators.medians import middle_values
from voltsift.plans.readings import readings
from voltsift.plans.sql_fragments import READING_TS
from voltsift.session import materialize, read_table

# SQL restating what each job returns, over the tables registered as views.
REPORTING_GAPS_SQL = f"""WITH times AS (
  SELECT DISTINCT r.meter_id, interval_s, {READING_TS} AS ts FROM power_readings r JOIN meters m ON m.meter_id = r.meter_id
  WHERE interval_s >= 1),
pairs AS (SELECT meter_id, interval_s, ts AS last_before, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS next_after
  FROM times WHERE ts IS NOT NULL),
gaps AS (SELECT meter_id, last_before, next_after, date_diff('second', last_before, next_after) // interval_s - 1 AS missing FROM pairs)
SELECT * FROM gaps WHERE missing >= 1"""
HOURLY_BASELINE_ANOMALIES_SQL = f"""WITH r AS (
  SELECT meter_id, ID, ts, CAST(hour(ts) AS INTEGER) AS hour, global_active_power, CAST(global_active_power * 10000 AS BIGINT) AS units
  FROM (SELECT *, {READING_TS} AS ts FROM power_readings) WHERE ts IS NOT NULL AND global_active_power IS NOT NULL),
u AS (SELECT meter_id, hour, list_sort(list(units)) AS s, s[(len(s) + 1) // 2] + s[len(s) // 2 + 1] AS twice
  FROM r GROUP BY meter_id, hour),
d AS (SELECT r.*, twice, abs(2 * units - twice) AS off FROM r JOIN u ON u.meter_id = r.meter_id AND u.hour = r.hour),
m AS (SELECT meter_id, hour, list_sort(list(off)) AS s, s[(len(s) + 1) // 2] + s[len(s) // 2 + 1] AS twice_off
  FROM d GROUP BY meter_id, hour)
SELECT d.meter_id, ID, ts, d.hour, global_active_power, CAST(twice * 0.00005 AS DECIMAL(11,5)) AS usual,
  CAST(twice_off * 0.000025 AS DECIMAL(13,6)) AS spread,
  CAST(2 * 6745 * off > 35000 * twice_off AS DOUBLE) AS prediction
FROM d JOIN m ON m.meter_id = d.meter_id AND m.hour = d.hour"""


def _seconds(ts: Column) -> Column:
    """Seconds since 1970 of a wall-clock time, whatever the session's time zone."""
    return F.datediff(ts, F.lit("1970-01-01")).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def find_gaps(times: DataFrame, meters: DataFrame) -> DataFrame:
    """Stretches in which a registered meter skipped readings: last_before, next_after and how many are missing.

    `times` holds meter_id and ts; repeats and null times change nothing. A
    meter is never sorted as a whole: successive readings are compared within
    each day, and each day's last reading with the first of the next day that has any.
    """
    known = meters.where(F.col("interval_s") >= 1).select("meter_id", "interval_s")
    daily = join_small(times.where(F.col("ts").isNotNull()), known, ["meter_id"]).select(
        "meter_id", "interval_s", F.to_date("ts").alias("day"), "ts")
    within = Window.partitionBy("meter_id", "day").orderBy("ts")
    between = Window.partitionBy("meter_id").orderBy("day")
    inner = daily.select("meter_id", "interval_s", F.col("ts").alias("last_before"), F.lead("ts").over(within).alias("next_after"))
    outer = daily.groupBy("meter_id", "interval_s", "day").agg(F.min("ts").alias("first"), F.max("ts").alias("last")).select(
        "meter_id", "interval_s", F.col("last").alias("last_before"), F.lead("first").over(between).alias("next_after"))
    missing = F.expr("(_to - _from) div interval_s - 1")
    return inner.unionByName(outer).withColumns({"_from": _seconds(F.col("last_before")), "_to": _seconds(F.col("next_after"))}).select(
        "meter_id", "last_before", "next_after", missing.cast("long").alias("missing")).where(F.col("missing") >= 1)


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages: stretches in which a meter sent none of the readings due at its registered interval."""
    return find_gaps(cleaning.with_ts(readings(spark, tables_dir)).select("meter_id", "ts"), read_table(spark, tables_dir, "meters"))


def flag_unusual_load(rows: DataFrame) -> DataFrame:
    """Flag readings (meter_id, ID, ts, global_active_power) far from what is usual for their meter at that hour of day.

    usual is the median of the meter and hour, spread the median distance from
    it. A reading is flagged when 0.6745 times its distance is more than 3.5
    times the spread. Values are whole multiples of 0.0001, so all sums are exact.
    """
    by = ["meter_id", "hour"]
    timed = rows.where(F.col("ts").isNotNull() & F.col("global_active_power").isNotNull()).select(
        "meter_id", "ID", "ts", F.hour("ts").alias("hour"), "global_active_power",
        (F.col("global_active_power") * 10_000).cast("long").alias("units"))
    timed = materialize(timed, "timed-load")
    twice_usual = middle_values(timed, by, "units").select(*by, (F.col("low") + F.col("high")).alias("twice_usual"))
    off = join_small(timed, materialize(twice_usual, "usual-load"), by).withColumn("off", F.abs(2 * F.col("units") - F.col("twice_usual")))
    twice_spread = middle_values(off, by, "off").select(*by, (F.col("low") + F.col("high")).alias("twice_spread"))
    return join_small(off, twice_spread, by).select(
        "meter_id", "ID", "ts", "hour", "global_active_power",
        F.expr("cast(cast(twice_usual as decimal(18,0)) * 0.00005BD as decimal(11,5))").alias("usual"),
        F.expr("cast(cast(twice_spread as decimal(18,0)) * 0.000025BD as decimal(13,6))").alias("spread"),
        (2 * 6745 * F.col("off") > 35_000 * F.col("twice_spread")).cast("double").alias("prediction"))


def hourly_baseline_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose active power is unusual for their meter at that hour, which shares of a reading's sum cannot show."""
    return flag_unusual_load(cleaning.with_ts(readings(spark, tables_dir)))
