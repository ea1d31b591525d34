"""Row selection per meter: id windows, latest and last-arrived readings, slices,
and gapless per-meter numbering.

Top-k selections use ranking windows with a small limit, which Spark plans as
a partial `WindowGroupLimit` before the shuffle, so at most k rows per meter
and map task cross the network whatever the meter's size.

Full numbering cannot use a window partitioned by meter: a meter holding a
third of the table would be sorted in one task. `number_within` range-partitions
by (meter, order) instead, ranks rows inside each sorted partition, and adds
per-partition offsets from a table with at most two rows per partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.session import materialize


def id_range(df: DataFrame, cursor: int, size: int = 50, id_col: str = "ID") -> DataFrame:
    """Rows with cursor < ID <= cursor + size. Both bounds reach the scan as pushed filters."""
    c = F.col(id_col)
    return df.where((c > F.lit(cursor)) & (c <= F.lit(cursor + size)))


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group in `order`, with their 1-based rank."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def latest_n(df: DataFrame, n: int = 100, by: Sequence[str] = ("meter_id",)) -> DataFrame:
    """Per group, the n rows with the greatest (ts, ID); rank 1 is the latest. Null ts never qualify."""
    valid = df.where(F.col("ts").isNotNull())
    return top_k_per_group(valid, by, [F.col("ts").desc(), F.col("ID").desc()], n)


def tail_n(df: DataFrame, n: int = 100, by: Sequence[str] = ("meter_id",), order: str = "ID") -> DataFrame:
    """Per group, the n rows that arrived last (greatest `order`); rank 1 is the last."""
    return top_k_per_group(df, by, [F.col(order).desc()], n)


def slice_rows(
    df: DataFrame, offset: int, limit: int, by: Sequence[str] = ("meter_id",), order: str = "ID"
) -> DataFrame:
    """Per group in `order`, skip `offset` rows and keep the next `limit`, with their 1-based position."""
    picked = top_k_per_group(df, by, [F.col(order).asc()], offset + limit, rank_col="position")
    return picked.where(F.col("position") > F.lit(offset)).withColumn("position", F.col("position").cast("long"))


def _rank_in_partition(keys: Sequence[str]):
    """mapInPandas body: 1-based rank of each row within its key inside one sorted partition."""

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        first_key = None
        prev_key = None
        prev_rank = 0
        for pdf in batches:
            if pdf.empty:
                continue
            kdf = pdf[list(keys)]
            rank = kdf.groupby(list(keys), sort=False, dropna=False).cumcount().to_numpy() + 1
            head = tuple(kdf.iloc[0])
            if first_key is None:
                first_key = head
            if prev_key is not None and head == prev_key:
                same = (kdf == pd.Series(head, index=list(keys))).all(axis=1).to_numpy()
                rank = rank + same * prev_rank
            tail = tuple(kdf.iloc[-1])
            prev_rank = int(rank[-1])
            prev_key = tail
            is_first = (kdf == pd.Series(first_key, index=list(keys))).all(axis=1).to_numpy()
            yield pdf.assign(_pid=pid, _rank=rank.astype("int64"), _first=is_first)

    return run


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "seq",
    partitions: int | None = None,
    store: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Number each group's rows 1, 2, ... in `order`, without gaps, for groups of any size.

    `order` must make rows unique within a group (end it with a unique id).
    One range shuffle on (keys, order); a hot group spreads over many
    partitions. Offsets for groups that span partitions come from a table with
    at most two rows per partition, broadcast under that proven bound. `store`
    writes the numbered rows to a table and reads them back.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys, order = list(keys), list(order)
    ranged = df.repartitionByRange(n_parts, *keys, *order).sortWithinPartitions(*keys, *order)

    schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("_pid", T.IntegerType()),
            T.StructField("_rank", T.LongType()),
            T.StructField("_first", T.BooleanType()),
        ]
    )
    # One rank pass, written out so that the summaries below and the final join
    # read the same partitions (a re-run of the range shuffle could sample other bounds).
    ranked = store(ranged.mapInPandas(_rank_in_partition(keys), schema), "ranks")

    heads = ranked.where(F.col("_first")).select("_pid", *keys).distinct()
    spans = ranked.join(F.broadcast(heads.select(*keys).distinct()), keys, "left_semi").groupBy("_pid", *keys).agg(
        F.max("_rank").alias("_cnt")
    )
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        spans.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).cast("long"))
        .join(F.broadcast(heads), ["_pid", *keys], "left_semi")
        .select("_pid", *keys, "_before")
    )
    numbered = ranked.join(F.broadcast(offsets), ["_pid", *keys], "left")
    cols = [c for c in df.columns]
    return numbered.select(
        *cols, (F.col("_rank") + F.coalesce(F.col("_before"), F.lit(0))).cast("long").alias(out)
    )
