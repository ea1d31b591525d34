"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.operators.joins import join_small
from voltsift.operators.thresholds import kth_smallest


def middle_values(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Per group the two middle values, `low` and `high`; they are equal if the number of rows is odd.

    Null values are left out. The lower one is found by rank, and the one after
    it is either equal or the smallest larger value, so no group is sorted in one task.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()).select(*by, value)
    ranks = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).withColumn("k", F.expr("(n + 1) div 2"))
    low = ranks.join(kth_smallest(rows, by, value, ranks), by)
    v = F.col(value)
    after = join_small(rows, low, by).groupBy(*by, "n", "k", F.col("threshold").alias("low")).agg(
        F.count_if(v <= F.col("threshold")).alias("upto"), F.min(F.when(v > F.col("threshold"), v)).alias("next"))
    return after.select(*by, "low", F.when((F.col("n") % 2 == 1) | (F.col("upto") > F.col("k")), F.col("low"))
                        .otherwise(F.col("next")).alias("high"))
