"""Telemetry message streams: parse, validate, deduplicate and store readings,
optionally scoring each new reading with its meter's stored model.

Each micro-batch: parse both payload versions; send invalid messages to
quarantine; merge valid messages into the readings table, which keeps for each
(meter_id, ts) the message with the smallest message_id, in whatever order they
arrive. Only the days present in the batch are read and rewritten. Every stored
reading names the batch its meter and time first came in, so a replayed batch
stores and scores the same readings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.functions.features import normalized_features
from voltsift.operators.forest import IsolationForestModel
from voltsift.sources import messages as msg
from voltsift.sources.versions import append_rows, read_version, replace_days
from voltsift.schema import CHANNELS
from voltsift.streaming.batches import landed_files, run_batches

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("broker_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)
READING_COLUMNS = ("meter_id", "ts", "message_id", "version") + CHANNELS + ("received_at",)
STORED_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("message_id", T.LongType()), T.StructField("version", T.IntegerType()),
    *[T.StructField(c, T.DoubleType()) for c in CHANNELS], T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("first_batch", T.LongType()), T.StructField("day", T.DateType())])
SCORED_COLUMNS = ("meter_id", "ts", "message_id", "features", "anomalyScore", "prediction")


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str, quarantine: str) -> DataFrame:
    """Merge one batch of messages into `target`; returns the stored readings that first came in this batch."""
    parsed = msg.parse_messages(batch).cache()
    bad = batch.join(parsed.where(~F.col("valid")).select("message_id"), "message_id", "left_semi")
    bad = bad.select("message_id", "received_at", msg.invalid_reason().alias("reason"))
    held = read_version(spark, quarantine, bad.schema)
    append_rows(bad.join(held.select("message_id"), "message_id", "left_anti"), quarantine)

    rest = [c for c in READING_COLUMNS if c not in ("meter_id", "ts")]
    merged = msg.first_per_reading(parsed).select(*READING_COLUMNS, F.lit(batch_id).cast("long").alias("first_batch"),
                                                  F.to_date("ts").alias("day"))
    days = [r[0] for r in merged.select("day").distinct().collect()]
    stored = read_version(spark, target, STORED_SCHEMA, days)
    merged = merged.unionByName(stored).groupBy("meter_id", "ts", "day").agg(
        F.min(F.struct(*rest)).alias("first"), F.min("first_batch").alias("first_batch"))
    merged = merged.select("meter_id", "ts", "first.*", "first_batch", "day")
    if days:
        replace_days(merged, target, days)
        merged = read_version(spark, target, STORED_SCHEMA, days)
    parsed.unpersist()
    return merged.where(F.col("first_batch") == batch_id)


def stored_readings(spark: SparkSession, target: str) -> DataFrame:
    """The readings that the stream has put into `target`."""
    return read_version(spark, target, STORED_SCHEMA).select(*READING_COLUMNS)


def start_ingest(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                 scored_out: str | None = None, model_path: str | None = None, available_now: bool = True):
    """Ingest the message stream landing at `source` into the readings table at `target`.

    With `model_path` and `scored_out`, each newly stored reading with seven
    values and a nonzero sum is also scored by its meter's stored model and
    appended to `scored_out` under its batch id.
    """
    model = IsolationForestModel.load(model_path) if model_path else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new = ingest_batch(spark, batch, batch_id, target, quarantine)
        if model is None:
            return
        feats = new.withColumn("features", normalized_features()).where(F.col("features").isNotNull())
        scored = model.transform(feats).where(F.col("threshold").isNotNull()).select(*SCORED_COLUMNS)
        scored.write.mode("overwrite").parquet(f"{scored_out}/batch={batch_id}")

    return run_batches(landed_files(spark, source, MESSAGE_SCHEMA), write_batch, checkpoint, available_now)
