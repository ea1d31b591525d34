"""Parquet tables whose changes become visible in one step.

Rows are written to a new folder under `<table>/rows`. A small file under
`<table>/versions` then lists the folders that make up the table from now on;
the file with the highest number counts. A job that stops before that file is
in place leaves the table as it was, and running it again is safe. Readers that
have begun keep the version they began with: folders are never changed, and
those of earlier versions stay until someone removes them.

One job writes to a table at a time. If two do, the later one fails and can be
run again.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Hadoop knows them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def current_version(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """The table's version number and the folders of its rows; 0 and none before the first write."""
    files, folder = _files(spark, f"{table}/versions")
    if not files.exists(folder):
        return 0, []
    names = [s.getPath().getName() for s in files.listStatus(folder)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, []
    stream = files.open(_files(spark, f"{table}/versions/{number:010d}")[1])
    try:
        return number, spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, number: int, folders: Sequence[str]) -> None:
    """Make `folders` the version after `number`. The rename fails if another job has made that version."""
    files, draft = _files(spark, f"{table}/versions/draft-{uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray("\n".join(folders).encode()))
    stream.close()
    jvm = spark._jvm
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    names.rename(draft, _files(spark, f"{table}/versions/{number + 1:010d}")[1], no_options)


def read_version(spark: SparkSession, table: str, schema: T.StructType, days: Sequence | None = None) -> DataFrame:
    """The table's rows, with `schema`; no rows before the first write.

    With `days`, only the folders of these days of a table written by `replace_days`.
    """
    folders = current_version(spark, table)[1]
    if days is not None:
        ends = tuple(f"slice={d}" for d in days)
        folders = [f for f in folders if f.endswith(ends)]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    return reader.parquet(*(f"{table}/rows/{f}" for f in folders))


def append_rows(rows: DataFrame, table: str) -> int:
    """Add the rows to the table and return how many there are."""
    return _write(rows, table, keep=True)


def replace_rows(rows: DataFrame, table: str) -> int:
    """Make the rows the table's only ones, creating it if missing, and return how many there are."""
    return _write(rows, table, keep=False)


def _write(rows: DataFrame, table: str, keep: bool) -> int:
    spark, folder = rows.sparkSession, uuid4().hex
    number, before = current_version(spark, table)
    rows.write.parquet(f"{table}/rows/{folder}")
    count = spark.read.schema(rows.schema).parquet(f"{table}/rows/{folder}").count()
    if count or not keep:
        _publish(spark, table, number, [*(before if keep else []), folder])
    return count


def replace_days(rows: DataFrame, table: str, days: Sequence) -> None:
    """Make the rows the table's only ones for `days`; other days stay. `rows` has a column `day`, never null."""
    spark, folder = rows.sparkSession, uuid4().hex
    number, before = current_version(spark, table)
    dealt = rows.withColumn("slice", F.col("day")).hint("rebalance", F.col("slice"))  # few files a day, large days split
    dealt.write.partitionBy("slice").parquet(f"{table}/rows/{folder}")
    ends = tuple(f"slice={d}" for d in days)
    _publish(spark, table, number, [*(f for f in before if not f.endswith(ends)), *(f"{folder}/{e}" for e in ends)])
