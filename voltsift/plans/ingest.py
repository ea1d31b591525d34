"""Loading jobs: uploaded CSV lines and telemetry messages into typed readings,
and the readings table written as day-partitioned Parquet, CSV or a keyed merge.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.functions.features import as_double
from voltsift.operators import cleaning
from voltsift.plans.readings import readings
from voltsift.plans.sql_fragments import CHANNEL_DOUBLES, READING_TS
from voltsift.schema import CHANNELS, READING_COLUMNS, READINGS_SCHEMA
from voltsift.session import read_table, scratch_path
from voltsift.sources import messages as msg
from voltsift.sources import reading_files as rf
from voltsift.sources.tables import export_csv, read_csv, write_by_day
from voltsift.sources.versions import append_rows, read_version, replace_days, replace_rows

LOADED_COLUMNS = ("upload_id", "line_no", "ID") + READING_COLUMNS[1:]
LOADED_SCHEMA = T.StructType([T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                              *READINGS_SCHEMA.fields])

# SQL restating what each job returns, over the tables registered as views.
_SPLIT_LINES = """lines AS (SELECT *, regexp_replace(line, '\\r$', '') AS clean FROM reading_lines WHERE line_no <> 1),
data AS (SELECT *, list_transform(string_split(clean, ','), lambda x: trim(x)) AS f FROM lines WHERE trim(clean) <> '')"""


def _typed_field(i: int, sql_type: str) -> str:
    return f"TRY_CAST(CASE WHEN f[{i}] NOT IN ('', '?') THEN f[{i}] END AS {sql_type})"


PARSE_READING_LINES_SQL = f"""WITH {_SPLIT_LINES}
SELECT upload_id, line_no, upper(split_part(string_split(file_name, '/')[-1], '_', 1)) AS meter_id,
  f[1] AS Date, f[2] AS Time,
  {_typed_field(3, "DECIMAL(10,4)")} AS global_active_power, {_typed_field(4, "DECIMAL(10,4)")} AS global_reactive_power,
  {_typed_field(5, "DECIMAL(10,3)")} AS voltage, {_typed_field(6, "DECIMAL(10,3)")} AS global_intensity,
  {_typed_field(7, "DOUBLE")} AS sub_metering_1, {_typed_field(8, "DOUBLE")} AS sub_metering_2,
  {_typed_field(9, "DECIMAL(10,3)")} AS sub_metering_3, received_at
FROM data WHERE len(f) = 9"""
REJECTED_READING_LINES_SQL = f"""WITH {_SPLIT_LINES}
SELECT upload_id, line_no, file_name, CAST(len(f) AS INTEGER) AS field_count, line FROM data WHERE len(f) <> 9"""

_NUM = "'^-?(0|[1-9][0-9]*)(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"


def _json_number(path: str) -> str:
    text = f"json_extract_string(payload, '{path}')"
    return f"CASE WHEN regexp_matches({text}, {_NUM}) THEN CAST({text} AS DOUBLE) END"


PARSE_METER_MESSAGES_SQL = f"""WITH j AS (
  SELECT message_id, received_at, payload,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN
      CASE json_extract_string(payload, '$.v') WHEN '1' THEN 1 WHEN '2' THEN 2 END END AS ver
  FROM meter_messages),
t AS (
  SELECT *,
    upper(trim(CASE ver WHEN 1 THEN json_extract_string(payload, '$.meter')
                        WHEN 2 THEN json_extract_string(payload, '$.meter_id') END)) AS meter,
    CASE ver WHEN 1 THEN CASE WHEN regexp_full_match(json_extract_string(payload, '$.ts'),
                                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                              THEN TRY_CAST(replace(json_extract_string(payload, '$.ts'), 'T', ' ') AS TIMESTAMP) END
             WHEN 2 THEN CASE WHEN regexp_full_match(json_extract_string(payload, '$.ts_ms'), '-?[0-9]{{1,15}}')
                              THEN make_timestamp(CAST(json_extract_string(payload, '$.ts_ms') AS BIGINT) * 1000) END
    END AS t
  FROM j),
v AS (SELECT *, coalesce(ver IS NOT NULL AND meter IS NOT NULL AND meter <> '' AND t IS NOT NULL, false) AS ok FROM t)
SELECT message_id, ok AS valid, CASE WHEN ok THEN ver END AS version, CASE WHEN ok THEN meter END AS meter_id,
  CASE WHEN ok THEN t END AS ts,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.p')} ELSE {_json_number('$.m.active')} END END AS global_active_power,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.q')} ELSE {_json_number('$.m.reactive')} END END AS global_reactive_power,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.u')} ELSE {_json_number('$.m.volt')} END END AS voltage,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.i')} ELSE {_json_number('$.m.amp')} END END AS global_intensity,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.s1')} ELSE {_json_number('$.m.sub[0]')} END END AS sub_metering_1,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.s2')} ELSE {_json_number('$.m.sub[1]')} END END AS sub_metering_2,
  CASE WHEN ok THEN CASE ver WHEN 1 THEN {_json_number('$.s3')} ELSE {_json_number('$.m.sub[2]')} END END AS sub_metering_3,
  received_at
FROM v"""
WRITE_READINGS_BY_DAY_SQL = f"SELECT *, {READING_TS} AS ts, CAST({READING_TS} AS DATE) AS day FROM power_readings"
EXPORT_READINGS_CSV_SQL = "SELECT * FROM power_readings"
UPSERT_READINGS_SQL = f"""SELECT meter_id, ts, ID, Date, Time, global_active_power, global_reactive_power, voltage,
  global_intensity, sub_metering_1, sub_metering_2, sub_metering_3, received_at
FROM (SELECT *, {READING_TS} AS ts FROM power_readings)
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, ID DESC) = 1"""


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reading_lines")


def parse_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded lines read as nine positional fields, typed, without writing anything."""
    return rf.parse_lines(reading_lines(spark, tables_dir))


def rejected_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded data lines that do not have nine fields, for quarantine."""
    return rf.rejected_lines(reading_lines(spark, tables_dir))


def _with_ids(parsed: DataFrame, first_id: int) -> DataFrame:
    """Give each parsed row a new unique ID at or above `first_id`."""
    return parsed.withColumn("ID", F.lit(first_id) + F.monotonically_increasing_id()).select(*LOADED_COLUMNS)


def _not_yet_in(rows: DataFrame, table: str) -> DataFrame:
    """The rows whose upload and line the table does not hold yet.

    Only the range of upload ids at hand is looked up, so old uploads are not read again.
    """
    spark = rows.sparkSession
    low, high = rows.agg(F.min("upload_id"), F.max("upload_id")).first()
    if low is None:
        return rows
    held = read_version(spark, table, rows.schema).where(F.col("upload_id").between(low, high))
    return rows.join(held.select("upload_id", "line_no"), ["upload_id", "line_no"], "left_anti").select(*rows.columns)


def load_uploads(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> int:
    """Append every line not yet in `target` to it, and rejected lines to `quarantine`.

    Each line of an upload is loaded once, however often the job is stopped and
    run again, and also when an upload arrives in several parts: lines already
    held are skipped, and what a load adds becomes visible in one step. New IDs
    start above the target's largest ID. Returns the number of rows added.
    """
    append_rows(_not_yet_in(rf.quarantine_rows(lines), quarantine), quarantine)
    top = read_version(spark, target, LOADED_SCHEMA).agg(F.max("ID")).first()[0]
    return append_rows(_with_ids(_not_yet_in(rf.parse_lines(lines), target), (top or 0) + 1), target)


def replace_uploads(spark: SparkSession, lines: DataFrame, target: str, quarantine: str) -> None:
    """Create or empty `target`, then fill it with one full load of all uploads (quarantine likewise).

    Readers see the table as it was until the new rows are complete.
    """
    replace_rows(rf.quarantine_rows(lines), quarantine)
    replace_rows(_with_ids(rf.parse_lines(lines), 1), target)


def loaded_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings that loads have put into `target`."""
    return read_version(spark, target, LOADED_SCHEMA)


def load_reading_files(spark: SparkSession, tables_dir: str, target: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Load all uploads that `target` does not hold yet into it, and return the table."""
    base = scratch_path(spark, "loads", uuid.uuid4().hex)
    target = target or f"{base}/readings"
    load_uploads(spark, reading_lines(spark, tables_dir), target, quarantine or f"{base}/quarantine")
    return loaded_readings(spark, target)


def replace_readings_table(spark: SparkSession, tables_dir: str, target: str | None = None,
                           quarantine: str | None = None) -> DataFrame:
    """Empty (or create) the typed readings table and fill it with one full load of the uploads."""
    base = scratch_path(spark, "loads", uuid.uuid4().hex)
    target = target or f"{base}/readings"
    replace_uploads(spark, reading_lines(spark, tables_dir), target, quarantine or f"{base}/quarantine")
    return loaded_readings(spark, target)


def parse_meter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every telemetry message parsed into a typed reading with a validity flag."""
    return msg.parse_messages(read_table(spark, tables_dir, "meter_messages"))


def write_readings_by_day(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the readings as Parquet partitioned by reading day and read the folder back."""
    path = path or scratch_path(spark, "by_day", uuid.uuid4().hex)
    df = cleaning.with_ts(readings(spark, tables_dir)).withColumn("day", F.to_date("ts"))
    write_by_day(df, path)
    schema = df.schema
    return spark.read.schema(schema).parquet(path).select(*READING_COLUMNS, "ts", "day")


def export_readings_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export the readings to a CSV folder with header lines and read it back with the table's schema."""
    path = path or scratch_path(spark, "csv", uuid.uuid4().hex)
    export_csv(readings(spark, tables_dir).select(*READING_COLUMNS), path)
    return read_csv(spark, path, READINGS_SCHEMA)


UPSERT_COLUMNS = ("meter_id", "ts", "ID") + READING_COLUMNS[2:]
UPSERT_SCHEMA = T.StructType([T.StructField("meter_id", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                              *(f for f in READINGS_SCHEMA.fields if f.name != "meter_id"), T.StructField("day", T.DateType())])


def upsert_batch(spark: SparkSession, batch: DataFrame, target: str, quarantine: str) -> None:
    """Merge a batch of readings into the keyed table at `target`.

    Key (meter_id, ts); the row with the greatest (received_at, ID) wins, so
    the result depends neither on batch order nor on repeats. Rows without a
    valid time go to `quarantine`. Only the days that the batch touches are read
    and written anew, and they all change in one step: a stopped merge leaves
    the table as it was.
    """
    typed = cleaning.with_ts(batch)
    untimed = typed.where(F.col("ts").isNull()).select(*READING_COLUMNS)
    held = read_version(spark, quarantine, READINGS_SCHEMA)
    append_rows(untimed.join(held.select("ID"), "ID", "left_anti").select(*READING_COLUMNS), quarantine)
    fresh = typed.where(F.col("ts").isNotNull()).select(*UPSERT_COLUMNS).withColumn("day", F.to_date("ts"))
    days = [r[0] for r in fresh.select("day").distinct().collect()]
    if days:
        merged = cleaning.latest_versions(read_version(spark, target, UPSERT_SCHEMA, days).unionByName(fresh),
                                          ("meter_id", "ts", "day"))
        replace_days(merged.select(*UPSERT_COLUMNS, "day"), target, days)


def upsert_readings(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the readings into a (meter_id, ts)-keyed table, one batch for each quarter of 2023 they were received in."""
    target = target or scratch_path(spark, "upsert", uuid.uuid4().hex)
    df = readings(spark, tables_dir)
    edges = [None, *(dt.datetime(2023, m, 1) for m in (4, 7, 10)), dt.datetime(2024, 1, 1), None]
    for low, high in zip(edges, edges[1:]):
        own = df if low is None else df.where(F.col("received_at") >= F.lit(low))
        own = own if high is None else own.where(F.col("received_at") < F.lit(high))
        upsert_batch(spark, own, target, f"{target}_quarantine")
    return read_version(spark, target, UPSERT_SCHEMA).select(*UPSERT_COLUMNS)


# Valid messages collapsed to the smallest message_id per (meter_id, ts): the stored readings after ingest.
INGEST_METER_MESSAGES_SQL = f"""WITH parsed AS ({PARSE_METER_MESSAGES_SQL})
SELECT meter_id, ts, message_id, version, global_active_power, global_reactive_power, voltage, global_intensity,
  sub_metering_1, sub_metering_2, sub_metering_3, received_at
FROM parsed WHERE valid
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY message_id) = 1"""


MERGED_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()), T.StructField("ts", T.TimestampNTZType()), T.StructField("source", T.StringType()),
    T.StructField("source_id", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in CHANNELS),
    T.StructField("received_at", T.TimestampNTZType())])
UNMERGED_SCHEMA = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()),
                                T.StructField("reason", T.StringType())])

# One reading per meter and time from all three sources; the latest received wins, then stored, upload, message.
MERGE_READING_SOURCES_SQL = f"""WITH lines_read AS ({PARSE_READING_LINES_SQL}), messages_read AS ({PARSE_METER_MESSAGES_SQL}),
every AS (
  SELECT 3 AS rank, 'stored' AS source, ID AS source_id, upper(trim(meter_id)) AS meter_id, {READING_TS} AS ts, {CHANNEL_DOUBLES}, received_at
  FROM power_readings
  UNION ALL SELECT 2, 'upload', line_id, upper(trim(meter_id)), {READING_TS}, {CHANNEL_DOUBLES}, u.received_at
  FROM lines_read u JOIN (SELECT upload_id, line_no, line_id FROM reading_lines) l ON l.upload_id = u.upload_id AND l.line_no = u.line_no
  UNION ALL SELECT 1, 'message', message_id, upper(trim(meter_id)), ts, {CHANNEL_DOUBLES}, received_at FROM messages_read WHERE valid)
SELECT meter_id, ts, source, source_id, global_active_power, global_reactive_power, voltage, global_intensity,
  sub_metering_1, sub_metering_2, sub_metering_3, received_at
FROM every WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, rank DESC, source_id DESC) = 1"""


def merge_sources(stored: DataFrame, lines: DataFrame, messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One reading per meter and time from stored readings, uploaded lines and telemetry messages, and what could not be used.

    The candidate received last wins whole; ties go to stored readings, then
    uploads, then messages, then the greater id. The second table names rejected
    lines, invalid messages and readings without a valid time, with the reason.
    """
    parsed = msg.parse_messages(messages)
    sources = [("stored", "ID", cleaning.with_ts(stored)), ("upload", "line_id", cleaning.with_ts(rf.parse_lines(lines, ("line_id",)))),
               ("message", "message_id", parsed.where("valid"))]
    every = reduce(DataFrame.unionByName, [
        df.select(F.lit(len(sources) - i).alias("rank"), F.lit(name).alias("source"), F.col(id_col).alias("source_id"),
                  F.upper(F.trim("meter_id")).alias("meter_id"), "ts", *(as_double(c).alias(c) for c in CHANNELS), "received_at")
        for i, (name, id_col, df) in enumerate(sources)])
    best = F.max(F.struct("received_at", "rank", "source_id", "source", *CHANNELS)).alias("best")
    merged = every.where(F.col("ts").isNotNull()).groupBy("meter_id", "ts").agg(best).select("meter_id", "ts", "best.*")
    unused = every.where(F.col("ts").isNull()).select("source", "source_id", F.lit("no valid time").alias("reason"))
    for name, id_col, rows, reason in (
            ("upload", "line_id", rf.split_lines(lines).where(F.col("field_count") != 9), F.lit("not nine fields")),
            ("message", "message_id", parsed.where(~F.col("valid")), F.lit("no valid message"))):
        unused = unused.unionByName(rows.select(F.lit(name).alias("source"), F.col(id_col).alias("source_id"), reason.alias("reason")))
    return merged.select(*MERGED_SCHEMA.names), unused


def merge_reading_sources(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write one table of readings merged from all three sources, so that detection can run over them together.

    What could not be used is listed in `<target>_quarantine`.
    """
    target = target or scratch_path(spark, "merged", uuid.uuid4().hex)
    merged, unused = merge_sources(readings(spark, tables_dir), reading_lines(spark, tables_dir),
                                   read_table(spark, tables_dir, "meter_messages"))
    replace_rows(unused, f"{target}_quarantine")
    replace_rows(merged, target)
    return read_version(spark, target, MERGED_SCHEMA)
