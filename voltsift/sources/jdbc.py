"""Relational sources and sinks for the typed readings table, over JDBC.

Connection settings (url, user, password, driver) always come from the
caller; nothing is stored here. Reads are split into ID ranges read in
parallel; the first and last ranges are open-ended, so every row is read
exactly once. Writes are batched inserts inside Spark's per-partition
transactions, never one commit per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.schema import READING_COLUMNS
from voltsift.sources.tables import read_or_none

# Column types used when the readings table has to be created.
READINGS_DDL = (
    "ID BIGINT, meter_id VARCHAR(64), Date VARCHAR(32), Time VARCHAR(32), "
    "global_active_power DECIMAL(10,4), global_reactive_power DECIMAL(10,4), "
    "voltage DECIMAL(10,3), global_intensity DECIMAL(10,3), "
    "sub_metering_1 DOUBLE, sub_metering_2 DOUBLE, sub_metering_3 DECIMAL(10,3), received_at TIMESTAMP"
)


def id_bounds_query(table: str, id_col: str = "ID", above: int | None = None) -> str:
    """SQL for the smallest and largest id (above `above`, when given)."""
    where = f" WHERE {id_col} > {int(above)}" if above is not None else ""
    return f"SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}{where}"


def id_window_query(table: str, cursor: int, size: int = 50, id_col: str = "ID") -> str:
    """SQL selecting the rows with cursor < id <= cursor + size; the database applies the bounds."""
    return f"SELECT * FROM {table} WHERE {id_col} > {int(cursor)} AND {id_col} <= {int(cursor) + int(size)}"


def _bounds(spark: SparkSession, url: str, table: str, props: dict, id_col: str, above: int | None):
    row = spark.read.format("jdbc").options(url=url, query=id_bounds_query(table, id_col, above), **props).load().first()
    return (None, None) if row is None else (row[0], row[1])


def read_partitioned(spark: SparkSession, url: str, table: str, props: dict, id_col: str = "ID",
                     num_partitions: int = 64, above: int | None = None) -> DataFrame:
    """Read `table` (rows with id > `above`, when given) in `num_partitions` parallel id ranges."""
    lo, hi = _bounds(spark, url, table, props, id_col, above)
    source = table if above is None else f"(SELECT * FROM {table} WHERE {id_col} > {int(above)}) new_rows"
    if lo is None:
        return spark.read.format("jdbc").options(url=url, dbtable=source, **props).load().limit(0)
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=source, partitionColumn=id_col, lowerBound=str(lo), upperBound=str(int(hi) + 1),
                 numPartitions=str(max(1, num_partitions)), **props)
        .load()
    )


def read_id_window(spark: SparkSession, url: str, table: str, props: dict, cursor: int, size: int = 50,
                   id_col: str = "ID") -> DataFrame:
    """The rows of one id window, selected by the database."""
    return spark.read.format("jdbc").options(url=url, query=id_window_query(table, cursor, size, id_col), **props).load()


def append_rows(df: DataFrame, url: str, table: str, props: dict, batch_size: int = 10_000,
                column_types: str = READINGS_DDL) -> None:
    """Append rows in batched inserts, creating the table with typed columns when it is missing."""
    (df.select(*READING_COLUMNS).write.mode("append").format("jdbc")
     .options(url=url, dbtable=table, batchsize=str(batch_size), createTableColumnTypes=column_types, **props)
     .save())


def replace_rows(df: DataFrame, url: str, table: str, props: dict, batch_size: int = 10_000,
                 column_types: str = READINGS_DDL) -> None:
    """Empty the table (keeping its definition) or create it, then insert the rows in batches."""
    (df.select(*READING_COLUMNS).write.mode("overwrite").format("jdbc")
     .options(url=url, dbtable=table, truncate="true", batchsize=str(batch_size),
              createTableColumnTypes=column_types, **props)
     .save())


def pull_new_rows(spark: SparkSession, url: str, table: str, props: dict, landing: str, id_col: str = "ID",
                  num_partitions: int = 64) -> int:
    """Copy rows with id above the landing table's largest id into the Parquet landing table.

    Each run re-reads the landing maximum and appends in one atomic write, so
    stopped and repeated runs add every row exactly once (ids must be
    committed in increasing order). The landing folder can be followed with
    `readStream`. Returns the number of rows appended.
    """
    existing = read_or_none(spark, landing)
    top = None if existing is None else existing.agg(F.max(id_col)).first()[0]
    fresh = read_partitioned(spark, url, table, props, id_col, num_partitions, above=top).select(*READING_COLUMNS)
    fresh = fresh.cache()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(landing)
    fresh.unpersist()
    return n
