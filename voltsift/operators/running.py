"""Running totals of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsift.operators.joins import join_small


def running_total(rows: DataFrame, by: Sequence[str], part: str, order: str, value: str, out: str) -> DataFrame:
    """Add `out`: `value` summed over the group's rows up to this one in `order`, rows that tie with it included.

    `part` is a column that never falls as `order` rises, such as the day of a
    time. Each part is summed by itself and starts at the total of the parts
    before it, so a large group is never sorted in one task.
    """
    by = list(by)
    inner = rows.withColumn(out, F.sum(value).over(Window.partitionBy(*by, part).orderBy(order)))
    before = F.sum("_sum").over(Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.groupBy(*by, part).agg(F.sum(value).alias("_sum")).select(*by, part, F.coalesce(before, F.lit(0)).alias("_before"))
    return join_small(inner, starts, [*by, part]).withColumn(out, F.col(out) + F.col("_before")).drop("_before")
