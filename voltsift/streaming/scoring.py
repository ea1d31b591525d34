"""Streams that score arriving readings with stored per-meter models.

Models (node tables and thresholds) are fitted on stored readings before a
stream starts and loaded from storage; scoring is stateless, so each reading
is scored once, in the batch it arrives in. Each batch writes its results under
its own id, so a batch that is replayed after a restart replaces them. Batches
are scored as ordinary tables, which works for any number of models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.operators import cleaning
from voltsift.operators.forest import IsolationForestModel
from voltsift.plans.detection import SPLIT_INSTANT, detect_bounded
from voltsift.operators import selection
from voltsift.schema import READINGS_SCHEMA
from voltsift.streaming.batches import BatchTables, landed_files, run_batches, state_before

SCORED_COLUMNS = ("meter_id", "ID", "ts", "anomalyScore", "threshold", "prediction")


def scored_later_readings(stream: DataFrame, model: IsolationForestModel, since=SPLIT_INSTANT) -> DataFrame:
    """Usable readings on or after `since` of meters with a model, scored and flagged."""
    usable = cleaning.usable_readings(stream).where(F.col("ts") >= F.lit(since))
    scored = model.transform(usable).where(F.col("threshold").isNotNull())
    return scored.select(*SCORED_COLUMNS)


def start_scoring(spark: SparkSession, source: str, model_path: str, out: str, checkpoint: str,
                  available_now: bool = True):
    """Score arriving readings with the stored models; each batch goes to `out/batch=<id>`."""
    model = IsolationForestModel.load(model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        scored_later_readings(batch, model).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return run_batches(landed_files(spark, source, READINGS_SCHEMA), write_batch, checkpoint, available_now)


def start_daily_counts(spark: SparkSession, source: str, model_path: str, out: str, checkpoint: str,
                       available_now: bool = True):
    """Per-meter, per-day counts of scored and flagged readings, kept for each batch under `out/batch=<id>`.

    `daily_counts` adds them up, so a late reading counts for its own day however late it arrives.
    """
    model = IsolationForestModel.load(model_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = scored_later_readings(batch, model).groupBy("meter_id", F.to_date("ts").alias("day")).agg(
            F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1.0).alias("flagged"))
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return run_batches(landed_files(spark, source, READINGS_SCHEMA), write_batch, checkpoint, available_now)


def daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts of all batches so far: meter_id, day, scored, flagged."""
    return spark.read.parquet(out).groupBy("meter_id", "day").agg(
        F.sum("scored").alias("scored"), F.sum("flagged").alias("flagged"))


def start_latest_detection(spark: SparkSession, source: str, out: str, state: str, checkpoint: str,
                           n: int = 100, contamination=0.1, max_depth: int | None = 4, seed: int = 42,
                           available_now: bool = True):
    """Each trigger, re-run latest-n detection for every meter with the readings seen so far.

    The latest n readings per meter are kept as a small table under
    `state/batch=<id>` (at most n rows per meter), merged with each batch's
    readings; verdicts go to `out/batch=<id>`. Both writes replace their own
    batch folder, so a replayed batch changes nothing.
    """
    tables = BatchTables(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        tables.begin(batch_id)
        fresh = cleaning.with_ts(batch)
        previous = state_before(spark, state, batch_id, fresh.schema)
        if previous is not None:
            fresh = fresh.unionByName(previous)
        kept = selection.latest_n(fresh, n)
        tables.leave_state(kept, state)
        kept = spark.read.parquet(f"{state}/batch={batch_id}").drop("rank")
        verdicts = detect_bounded(kept, contamination, max_depth, seed).withColumn("batch_id", F.lit(batch_id))
        verdicts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return run_batches(landed_files(spark, source, READINGS_SCHEMA), write_batch, checkpoint, available_now)
