"""Session helpers: table access and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<tables_dir>/<name>.parquet`.

    A table that arrives in fewer scan splits than there are cores (a small
    file with one row group) is spread round-robin, so that row-level parsing
    runs on every core; large tables keep their scan splits.
    """
    return spread(spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")))


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it if needed.

    The folder comes from the session setting ``spark.checkpoint.dir``. Jobs
    that cut lineage or keep streaming state need it; it must be a path every
    executor can reach (HDFS, S3, a shared mount), never a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "reachable by every executor"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def compute_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy Python stages: enough tasks to keep every core busy.

    Adaptive execution would merge a shuffle's small partitions by bytes, which
    puts CPU-heavy groups into one task; an explicit count is kept as given.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(cores * 2, shuffle)


# Parts into which a scan split is dealt at least: its rows take several times the room of its compressed file.
PARTS_OF_SPLIT = 8


def spread(df):
    """Round-robin a DataFrame with fewer partitions than cores before CPU-heavy mapping.

    The number of parts grows with that of the partitions, so no part grows with
    the input. Large inputs already arrive in many scan splits and are left as they are.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < cores:
        return df.repartition(max(cores * 2, splits * PARTS_OF_SPLIT))
    return df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    For inputs that several passes reuse (fitting, thresholds, scoring): the
    passes read compact columns instead of recomputing the parsing, and the
    lineage is cut, so a lost executor costs a re-read, not a recomputation.
    """
    import uuid

    spark = df.sparkSession
    path = scratch_path(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.parquet(path)
