"""Row-level cleaning of the readings table: timestamps, completeness, features,
repeated readings, quality counts and the keyed merge of late versions.

Every function takes and returns DataFrames; all work stays in JVM expressions
and map-side-combined aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.functions.features import all_present, as_double, normalized_features, row_sum
from voltsift.functions.timestamps import reading_timestamp
from voltsift.schema import CHANNELS, READING_COLUMNS

# Columns that identify a reading stored more than once under different IDs.
DUPLICATE_KEY = ("meter_id", "Date", "Time") + CHANNELS


def with_ts(df: DataFrame, date_col: str = "Date", time_col: str = "Time") -> DataFrame:
    """Add `ts`, the reading time parsed from day-first Date and Time text (null if invalid)."""
    return df.withColumn("ts", reading_timestamp(date_col, time_col))


def complete_readings(readings: DataFrame) -> DataFrame:
    """Readings with a valid time and all seven measurements present, as doubles.

    Zero-sum rows and repeated readings are kept.
    """
    df = with_ts(readings)
    return df.where(F.col("ts").isNotNull() & all_present()).select(
        "ID", "meter_id", "ts", *[as_double(c).alias(c) for c in CHANNELS]
    )


def with_features(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete readings with `features`: each measurement divided by the signed row sum.

    `features` is null when the sum is zero; such rows are unusable for detection.
    """
    df = with_ts(readings) if "ts" not in readings.columns else readings
    df = df.where(F.col("ts").isNotNull() & all_present())
    return df.select("ID", "meter_id", "ts", normalized_features().alias("features"), *keep)


def usable_readings(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Readings that can be scored: valid time, all measurements present, nonzero sum."""
    return with_features(readings, keep).where(F.col("features").isNotNull())


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Drop readings stored more than once, keeping the copy with the smallest ID.

    Copies match on meter, Date and Time text and all seven measurements; null
    matches null and NaN matches NaN. One aggregation with a map-side partial
    `min`, so repeats never travel together beyond their own key.
    """
    others = [c for c in READING_COLUMNS if c not in DUPLICATE_KEY and c != "ID"]
    first = F.min(F.struct("ID", *others)).alias("_first")
    kept = readings.groupBy(*DUPLICATE_KEY).agg(first)
    return kept.select(
        *[F.col("_first.ID").alias("ID")]
        + [F.col(c) for c in DUPLICATE_KEY]
        + [F.col(f"_first.{c}").alias(c) for c in others]
    ).select(*READING_COLUMNS)


def reading_quality_report(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per meter: rows the detection jobs cannot use and why, plus repeated and late rows.

    First aggregated per repeated-reading key (the unusable flags depend only on
    that key), then per meter, so one pass and one shuffle chain give all counts.
    """
    df = with_ts(readings)
    late = F.col("ts").isNotNull() & (
        F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_after_seconds)} SECONDS")
    )
    complete = all_present()
    per_key = df.groupBy(*DUPLICATE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(late).alias("late"),
        F.first(F.col("ts").isNull()).alias("bad_time"),
    )
    s = row_sum()
    flags = per_key.select(
        "meter_id",
        "n",
        "late",
        "bad_time",
        (~complete).alias("incomplete"),
        (complete & (s == 0.0)).alias("zero_sum"),
        (~F.col("bad_time") & complete & (s != 0.0)).alias("usable"),
    )

    def times(flag):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).cast("long")

    return flags.groupBy("meter_id").agg(
        F.sum("n").cast("long").alias("total_rows"),
        times("bad_time").alias("bad_time"),
        times("incomplete").alias("incomplete"),
        times("zero_sum").alias("zero_sum"),
        times("usable").alias("usable"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated"),
        F.sum("late").cast("long").alias("late"),
    )


def latest_versions(rows: DataFrame, key: tuple[str, ...] = ("meter_id", "ts")) -> DataFrame:
    """For each key keep the row with the greatest received_at, ties broken by greater ID.

    `max` over a struct is commutative and associative, so the result does not
    depend on the order or split of the input, and it combines map-side.
    """
    others = [c for c in rows.columns if c not in key and c not in ("received_at", "ID")]
    best = F.max(F.struct("received_at", "ID", *others)).alias("_best")
    merged = rows.groupBy(*key).agg(best)
    return merged.select(
        *key, *[F.col(f"_best.{c}").alias(c) for c in ["received_at", "ID"] + others]
    )
