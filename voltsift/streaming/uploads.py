"""Uploaded CSV lines as a stream: each upload is loaded once, with quarantine.

Each micro-batch goes through the same loader as the batch job, which skips
lines the target already holds. So replays and restarts add nothing twice, and
an upload may arrive over several batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from voltsift.plans.ingest import load_uploads
from voltsift.streaming.batches import landed_files, run_batches

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def start_upload_loading(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Load uploads landing at `source` (Parquet line files) into `target` as they arrive."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_uploads(spark, batch, target, quarantine)

    return run_batches(landed_files(spark, source, LINE_SCHEMA, files_per_trigger), write_batch, checkpoint, available_now)
