"""Uploaded readings CSV files, one row per physical line, parsed into typed readings.

Each upload is one file: line 1 is the header, then nine positional fields per
line (Date, Time and seven measurements). Lines with any other field count go
to quarantine. Parsing is a pure column expression over the line table, so it
runs where the lines are, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.schema import CHANNEL_TYPES, CHANNELS

PARSED_COLUMNS = ("upload_id", "line_no", "meter_id", "Date", "Time") + CHANNELS + ("received_at",)
REJECTED_COLUMNS = ("upload_id", "line_no", "file_name", "field_count", "line")


# What counts as a number. A cast alone would also read "1.5d", "12f" and "0x1p3", which only program text writes.
NUMBER = r"(?i)^[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf(inity)?)$"


def _clean_line() -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col("line"), "\r$", "")


def meter_from_file_name(file_name: Column) -> Column:
    """The meter id from `.../<meter>_<offset>.csv`: base name up to the first underscore, upper-cased."""
    base = F.substring_index(file_name, "/", -1)
    return F.upper(F.substring_index(base, "_", 1))


def measurement(text: Column, name: str) -> Column:
    """A measurement field typed as stored; '?', empty, unparseable or out-of-range text gives null.

    Decimals round half up to their scale, as a string-to-decimal cast does.
    """
    return F.when(text.rlike(NUMBER), text).try_cast(CHANNEL_TYPES[name])


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines of uploads (not line 1, not blank) with their trimmed fields and field count."""
    clean = _clean_line()
    data = lines.where((F.col("line_no") != 1) & (F.trim(clean) != ""))
    fields = F.transform(F.split(clean, ",", -1), lambda f: F.trim(f))
    return data.withColumn("_fields", fields).withColumn("field_count", F.size("_fields"))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings from the lines with exactly nine fields, with the columns `keep` of their lines."""
    split = split_lines(lines).where(F.col("field_count") == 9)
    f = F.col("_fields")
    cols = [
        F.col("upload_id"),
        F.col("line_no"),
        meter_from_file_name(F.col("file_name")).alias("meter_id"),
        f[0].alias("Date"),
        f[1].alias("Time"),
    ]
    cols += [measurement(f[i + 2], c).alias(c) for i, c in enumerate(CHANNELS)]
    cols += [F.col("received_at"), *keep]
    return split.select(*cols)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count is not nine, with the raw line unchanged."""
    split = split_lines(lines).where(F.col("field_count") != 9)
    return split.select("upload_id", "line_no", "file_name", F.col("field_count").cast("int"), "line")


def quarantine_rows(lines: DataFrame) -> DataFrame:
    """Rejected lines with a reason, for the quarantine table."""
    return rejected_lines(lines).withColumn(
        "reason", F.concat(F.lit("expected 9 fields, found "), F.col("field_count").cast("string"))
    )


def conform_readings(df: DataFrame) -> DataFrame:
    """Cast text measurement columns to their stored types; text that does not convert becomes null.

    Date and Time stay text. Works on any DataFrame holding the nine CSV fields.
    """
    cols = []
    for name in df.columns:
        if name in CHANNEL_TYPES:
            cols.append(measurement(F.trim(F.col(name).cast("string")), name).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def read_readings_csv(spark, path: str, sep: str = ",", null_value: str = "?") -> DataFrame:
    """Read readings CSV files: a header line, then nine positional fields per line.

    Fields are read as text under a declared schema (leading spaces skipped,
    `null_value` read as null) and then conformed to the stored types.
    """
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("Date", "Time") + CHANNELS])
    raw = (spark.read.schema(schema)
           .options(header="true", sep=sep, nullValue=null_value, ignoreLeadingWhiteSpace="true",
                    ignoreTrailingWhiteSpace="true", mode="PERMISSIVE")
           .csv(path))
    return conform_readings(raw)
