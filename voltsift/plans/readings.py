"""Jobs over the typed readings table: parsing, cleaning, selection and reports.

Every job takes a session and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.features import all_present, as_double
from voltsift.operators import cleaning, reports, selection
from voltsift.schema import CHANNELS
from voltsift.plans.sql_fragments import ALL_PRESENT as ALL_PRESENT_SQL
from voltsift.plans.sql_fragments import CHANNEL_ROWS, CHANNEL_VALUE, COMPLETE, READING_TS, TYPED_READINGS
from voltsift.plans.sql_fragments import ROW_SUM as ROW_SUM_SQL
from voltsift.session import read_table

# SQL restating what each job returns, over the tables registered as views.
PARSE_TIMESTAMPS_SQL = f"SELECT ID, meter_id, {READING_TS} AS ts FROM power_readings"
COMPLETE_READINGS_SQL = f"""WITH {TYPED_READINGS}, {COMPLETE}
SELECT ID, meter_id, ts, global_active_power, global_reactive_power, voltage, global_intensity,
       sub_metering_1, sub_metering_2, sub_metering_3 FROM complete"""
BUILD_FEATURES_SQL = f"""WITH {TYPED_READINGS}, {COMPLETE}
SELECT ID, meter_id, ts, CASE WHEN s <> 0 THEN [global_active_power / s, global_reactive_power / s, voltage / s,
  global_intensity / s, sub_metering_1 / s, sub_metering_2 / s, sub_metering_3 / s] END AS features
FROM complete"""
ID_RANGE_SLICE_SQL = "SELECT * FROM power_readings WHERE ID > 1000 AND ID <= 1050"
LATEST_READINGS_SQL = f"""WITH t AS (SELECT meter_id, ID, {READING_TS} AS ts FROM power_readings),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC, ID DESC) AS INTEGER) AS rank
      FROM t WHERE ts IS NOT NULL)
SELECT meter_id, ID, ts, rank FROM r WHERE rank <= 100"""
TAIL_READINGS_SQL = f"""WITH r AS (SELECT meter_id, ID, {READING_TS} AS ts,
  CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ID DESC) AS INTEGER) AS rank FROM power_readings)
SELECT meter_id, ID, ts, rank FROM r WHERE rank <= 100"""
SLICE_READINGS_SQL = """WITH r AS (SELECT meter_id, ID, row_number() OVER (PARTITION BY meter_id ORDER BY ID) AS position
  FROM power_readings)
SELECT meter_id, ID, CAST(position AS BIGINT) AS position FROM r WHERE position > 9 AND position <= 58"""
NUMBER_READINGS_SQL = f"""WITH t AS (SELECT meter_id, ID, {READING_TS} AS ts FROM power_readings)
SELECT meter_id, ID, ts, CAST(row_number() OVER (PARTITION BY meter_id ORDER BY ts, ID) AS BIGINT) AS seq
FROM t WHERE ts IS NOT NULL"""
DEDUPE_READINGS_SQL = """SELECT * FROM power_readings QUALIFY row_number() OVER (
  PARTITION BY meter_id, Date, Time, global_active_power, global_reactive_power, voltage, global_intensity,
  sub_metering_1, sub_metering_2, sub_metering_3 ORDER BY ID) = 1"""
READING_QUALITY_REPORT_SQL = f"""WITH {TYPED_READINGS},
flags AS (SELECT *, {ALL_PRESENT_SQL} AS complete FROM typed),
dups AS (SELECT meter_id, count(*) - count(DISTINCT (Date, Time, global_active_power, global_reactive_power,
    voltage, global_intensity, sub_metering_1, sub_metering_2, sub_metering_3)) AS repeated FROM power_readings
  GROUP BY meter_id)
SELECT f.meter_id, count(*) AS total_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE NOT complete) AS incomplete,
  count(*) FILTER (WHERE complete AND {ROW_SUM_SQL} = 0) AS zero_sum,
  count(*) FILTER (WHERE ts IS NOT NULL AND complete AND {ROW_SUM_SQL} <> 0) AS usable,
  any_value(d.repeated) AS repeated,
  count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 3600 SECOND) AS late
FROM flags f JOIN dups d USING (meter_id) GROUP BY f.meter_id"""
READING_COUNTS_SQL = f"""WITH {TYPED_READINGS}
SELECT meter_id, CAST(ts AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (WHERE ts IS NOT NULL AND {ALL_PRESENT_SQL}) AS complete_rows
FROM typed GROUP BY meter_id, CAST(ts AS DATE)"""
CHANNEL_SERIES_SQL = f"""WITH {TYPED_READINGS}, {CHANNEL_ROWS}
SELECT meter_id, ID, ts, channel, label, {CHANNEL_VALUE} AS value
FROM typed, channels WHERE ts IS NOT NULL"""
CHANNEL_ENVELOPE_SQL = f"""WITH {TYPED_READINGS}, {COMPLETE}, {CHANNEL_ROWS},
long AS (SELECT meter_id, channel, {CHANNEL_VALUE} AS value FROM complete, channels)
SELECT meter_id, channel, count(value) AS rows, min(value) - stddev_pop(value) AS lo,
  max(value) + stddev_pop(value) AS hi FROM long GROUP BY meter_id, channel"""


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed readings table."""
    return read_table(spark, tables_dir, "power_readings")


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's ID and meter with `ts` combined from its Date and Time text (null if invalid)."""
    return cleaning.with_ts(readings(spark, tables_dir)).select("ID", "meter_id", "ts")


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with a valid time and all seven measurements present, measurements as doubles."""
    return cleaning.complete_readings(readings(spark, tables_dir))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete readings with their seven measurements divided by the signed row sum (null when it is zero)."""
    return cleaning.with_features(readings(spark, tables_dir))


def id_range_slice(spark: SparkSession, tables_dir: str, cursor: int = 1000, size: int = 50) -> DataFrame:
    """Readings with cursor < ID <= cursor + size, all columns unchanged."""
    return selection.id_range(readings(spark, tables_dir), cursor, size)


def latest_readings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Per meter, the n most recent readings by (ts, ID); rank 1 is the latest."""
    df = cleaning.with_ts(readings(spark, tables_dir)).select("meter_id", "ID", "ts")
    return selection.latest_n(df, n).select("meter_id", "ID", "ts", F.col("rank").cast("int"))


def tail_readings(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Per meter, the n readings that arrived last (greatest ID); rank 1 is the last."""
    df = cleaning.with_ts(readings(spark, tables_dir)).select("meter_id", "ID", "ts")
    return selection.tail_n(df, n).select("meter_id", "ID", "ts", F.col("rank").cast("int"))


def slice_readings(spark: SparkSession, tables_dir: str, offset: int = 9, limit: int = 49) -> DataFrame:
    """Per meter in ID order, skip `offset` readings and return the next `limit`, with positions."""
    df = readings(spark, tables_dir).select("meter_id", "ID")
    return selection.slice_rows(df, offset, limit).select("meter_id", "ID", "position")


def number_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, readings with a valid time numbered 1, 2, ... in (ts, ID) order, without gaps."""
    df = cleaning.with_ts(readings(spark, tables_dir)).select("meter_id", "ID", "ts").where(F.col("ts").isNotNull())
    return selection.number_within(df, ["meter_id"], ["ts", "ID"], out="seq")


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table without repeated copies, keeping the first-stored (smallest ID) of each."""
    return cleaning.dedupe_readings(readings(spark, tables_dir))


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: total, bad-time, incomplete, zero-sum, usable, repeated and late readings."""
    return cleaning.reading_quality_report(readings(spark, tables_dir))


def reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and complete readings per meter and day."""
    return reports.reading_counts(cleaning.with_ts(readings(spark, tables_dir)))


def channel_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with a valid time as seven channel rows: name, display label and value."""
    df = cleaning.with_ts(readings(spark, tables_dir)).where(F.col("ts").isNotNull())
    return reports.channel_series(df)


def channel_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and channel over complete readings: count and min/max widened by one population stddev."""
    return reports.envelope(cleaning.complete_readings(readings(spark, tables_dir)), ["meter_id"])


def stand_in_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings scored by their first feature (active power over the row sum).

    A cheap, deterministic score column for exercising the labelling and
    report operators on the whole table without fitting forests.
    """
    df = cleaning.usable_readings(readings(spark, tables_dir))
    return df.select("meter_id", "ID", "ts", F.col("features")[0].alias("score"))


METER_REGISTRY_CHECK_SQL = f"""WITH t AS (SELECT meter_id, {READING_TS} AS ts FROM power_readings),
m AS (SELECT * FROM meters)
SELECT t.meter_id, bool_or(m.meter_id IS NOT NULL) AS registered, any_value(lower(trim(m.meter_kind))) AS meter_kind,
  count(*) AS readings, count(*) FILTER (WHERE t.ts IS NULL) AS bad_time,
  count(*) FILTER (WHERE CAST(t.ts AS DATE) < m.installed_on) AS before_install,
  count(*) FILTER (WHERE CAST(t.ts AS DATE) > m.retired_on) AS after_retire
FROM t LEFT JOIN m ON t.meter_id = m.meter_id GROUP BY t.meter_id"""


def meter_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter of the readings: whether the registry knows it, its kind (trimmed, lower case),
    and its readings without a valid time, before installation or after retirement.

    Readings are first counted per meter and day (map-side), so only that small
    table meets the registry.
    """
    per_day = cleaning.with_ts(readings(spark, tables_dir)).groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    meters = read_table(spark, tables_dir, "meters").select(
        "meter_id", F.lower(F.trim("meter_kind")).alias("meter_kind"), "installed_on", "retired_on",
        F.lit(True).alias("_known"))
    joined = per_day.join(meters, "meter_id", "left")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    return joined.groupBy("meter_id").agg(
        F.coalesce(F.max("_known"), F.lit(False)).alias("registered"),
        F.max("meter_kind").alias("meter_kind"),
        F.sum("n").cast("long").alias("readings"),
        rows_where(F.col("day").isNull()).alias("bad_time"),
        rows_where(F.col("day") < F.col("installed_on")).alias("before_install"),
        rows_where(F.col("day") > F.col("retired_on")).alias("after_retire"),
    )
