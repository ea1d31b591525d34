"""Telemetry messages: JSON payloads of two versions parsed into typed readings.

Version 1: {"v":1,"meter":..,"ts":"yyyy-MM-ddTHH:mm:ss","p","q","u","i","s1","s2","s3"}.
Version 2: {"v":2,"meter_id":..,"ts_ms":<epoch ms of wall-clock time>,
            "m":{"active","reactive","volt","amp","sub":[s1,s2,s3]}}.

The payload is read with one declared schema covering both versions. Every
leaf is read as text, so a JSON number and a string holding a number are
treated alike; a value counts when it is a finite decimal number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.schema import CHANNELS

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("v", T.StringType()),
        T.StructField("meter", T.StringType()),
        T.StructField("meter_id", T.StringType()),
        T.StructField("ts", T.StringType()),
        T.StructField("ts_ms", T.StringType()),
        T.StructField("p", T.StringType()),
        T.StructField("q", T.StringType()),
        T.StructField("u", T.StringType()),
        T.StructField("i", T.StringType()),
        T.StructField("s1", T.StringType()),
        T.StructField("s2", T.StringType()),
        T.StructField("s3", T.StringType()),
        T.StructField(
            "m",
            T.StructType(
                [
                    T.StructField("active", T.StringType()),
                    T.StructField("reactive", T.StringType()),
                    T.StructField("volt", T.StringType()),
                    T.StructField("amp", T.StringType()),
                    T.StructField("sub", T.ArrayType(T.StringType())),
                ]
            ),
        ),
    ]
)

# A decimal number, as JSON or people write it (optional sign, fraction and exponent).
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Version 1 reading time.
V1_TS_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
# Version 2 reading time: whole epoch milliseconds.
MILLIS_PATTERN = r"^-?[0-9]{1,15}$"

PARSED_COLUMNS = ("message_id", "valid", "version", "meter_id", "ts") + CHANNELS + ("received_at",)


def number(text: Column) -> Column:
    """Double from a JSON number or numeric string; null for anything else (including "NaN")."""
    value = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def _v1_ts(text: Column) -> Column:
    def part(i):
        return F.regexp_extract(text, V1_TS_PATTERN, i).cast("int")

    return F.when(
        text.rlike(V1_TS_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)),
    )


def _v2_ts(text: Column) -> Column:
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    secs = (text.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(20,3)")
    return F.when(text.rlike(MILLIS_PATTERN), epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: valid flag, version, meter, time and seven measurements.

    Invalid messages (null or unparseable payloads, versions other than 1 and
    2, no meter, no readable time) keep only message_id and received_at.
    """
    j = F.from_json(F.col("payload"), PAYLOAD_SCHEMA)
    # from_json keeps the fields read before a syntax error; a payload counts
    # only when all of it parses, as one JSON object. As the element of a list,
    # a payload with text after its object doesn't parse or isn't alone.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    whole = (listed.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
             & F.ltrim(F.col("payload")).startswith("{"))
    parsed = messages.select("message_id", "received_at", F.when(whole, j).alias("_j"))
    v = F.col("_j.v")
    version = F.when(v == "1", 1).when(v == "2", 2)
    meter_text = F.when(version == 1, F.col("_j.meter")).when(version == 2, F.col("_j.meter_id"))
    meter = F.upper(F.trim(meter_text))
    ts = F.when(version == 1, _v1_ts(F.col("_j.ts"))).when(version == 2, _v2_ts(F.col("_j.ts_ms")))
    sub = F.col("_j.m.sub")
    v1 = [F.col(f"_j.{k}") for k in ("p", "q", "u", "i", "s1", "s2", "s3")]
    v2 = [F.col("_j.m.active"), F.col("_j.m.reactive"), F.col("_j.m.volt"), F.col("_j.m.amp"),
          F.try_element_at(sub, F.lit(1)), F.try_element_at(sub, F.lit(2)), F.try_element_at(sub, F.lit(3))]
    typed = parsed.select(
        "message_id", "received_at",
        version.alias("_version"), meter.alias("_meter"), ts.alias("_ts"),
        *[F.when(version == 1, number(a)).when(version == 2, number(b)).alias(f"_{c}")
          for a, b, c in zip(v1, v2, CHANNELS)],
    )
    valid = F.col("_version").isNotNull() & F.col("_meter").isNotNull() & (F.col("_meter") != "") & F.col("_ts").isNotNull()
    out = typed.withColumn("valid", F.coalesce(valid, F.lit(False)))

    def keep(c):
        return F.when(F.col("valid"), F.col(c))

    return out.select(
        "message_id", "valid",
        keep("_version").cast("int").alias("version"),
        keep("_meter").alias("meter_id"),
        keep("_ts").alias("ts"),
        *[keep(f"_{c}").alias(c) for c in CHANNELS],
        "received_at",
    )


def invalid_reason() -> Column:
    """Why a message was rejected, for the quarantine table."""
    return F.when(F.col("payload").isNull(), F.lit("null payload")).otherwise(F.lit("unparseable or wrong shape"))


def first_per_reading(parsed: DataFrame) -> DataFrame:
    """Valid messages collapsed to one per (meter_id, ts): the one with the smallest message_id.

    A `min` over a struct led by message_id, combined map-side.
    """
    rest = ["version"] + list(CHANNELS) + ["received_at"]
    first = parsed.where(F.col("valid")).groupBy("meter_id", "ts").agg(
        F.min(F.struct("message_id", *rest)).alias("_m")
    )
    return first.select("meter_id", "ts", "_m.message_id", *[F.col(f"_m.{c}").alias(c) for c in rest])
