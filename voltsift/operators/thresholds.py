"""Contamination thresholds: the k-th smallest score of each group, exactly or approximately.

For contamination q, k = n - floor(n*q) (q taken as an exact decimal), and a
row is flagged when its score is strictly above the k-th smallest score of its
group, repeats counted. So at most floor(n*q) rows are flagged and rows tied
with the threshold never are.

The exact threshold never sorts a whole group in one task. Each group keeps a
bracket [lo, hi] that holds rank k, with `below` rows under lo. A group with
more than `exact_limit` rows in its bracket narrows it with a grid of
approximate percentiles (a mergeable sketch, combined map-side), and the new
bracket's counts are checked exactly. Once brackets are small, distinct values
inside them are counted and a running sum per group finds rank k.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.operators.joins import join_small
from voltsift.session import materialize

# Percentile grid used to narrow large brackets, and the sketch accuracy.
GRID_STEPS = 1000
SKETCH_ACCURACY = 10000


def contamination_k(n: Column, contamination: float | str | Decimal) -> Column:
    """k = n - floor(n * q), with q read as an exact decimal (0.1 is one tenth, not a binary fraction)."""
    q = Decimal(str(contamination))
    if not (Decimal(0) <= q < Decimal(1)):
        raise ValueError("contamination must lie in [0, 1)")
    # As many decimal places as q has (at most 18), so that the product is exact.
    places = min(18, max(1, -q.as_tuple().exponent))
    flagged = F.floor(n.cast("decimal(19,0)") * F.lit(str(q)).cast(f"decimal({places},{places})"))
    return (n - flagged).cast("long")


def group_k(df: DataFrame, by: Sequence[str], contamination) -> DataFrame:
    """One row per group: n (rows) and k (rank of the threshold)."""
    counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("k", contamination_k(F.col("n"), contamination))


def kth_smallest(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    ranks: DataFrame,
    exact_limit: int = 2_000_000,
    max_rounds: int = 8,
) -> DataFrame:
    """Exact k-th smallest `value` per group. `ranks` holds by + n + k (1 <= k <= n).

    Returns by + `threshold`. Null values must be removed by the caller.
    """
    by = list(by)
    v = F.col(value)
    state = ranks.select(
        *by, "k",
        F.lit(None).cast("double").alias("_lo"),
        F.lit(None).cast("double").alias("_hi"),
        F.lit(0).cast("long").alias("_below"),
        F.col("n").cast("long").alias("_inside"),
    ).cache()

    grid = [i / GRID_STEPS for i in range(GRID_STEPS + 1)]
    margin = 1.0 / SKETCH_ACCURACY + 1.0 / GRID_STEPS
    for _ in range(max_rounds):
        big = state.where(F.col("_inside") > F.lit(exact_limit))
        if big.isEmpty():
            break
        rows = _in_bracket(join_small(df, big, by), v)
        sketch = rows.groupBy(*by).agg(F.percentile_approx(v, grid, SKETCH_ACCURACY).alias("_q"))
        p = (F.col("k") - F.col("_below")) / F.col("_inside")
        i_lo = F.greatest(F.floor((p - margin) * GRID_STEPS), F.lit(0)).cast("int")
        i_hi = F.least(F.ceil((p + margin) * GRID_STEPS), F.lit(GRID_STEPS)).cast("int")
        proposal = big.join(sketch, by).select(
            *by, "k", "_lo", "_hi", "_below", "_inside",
            # An end that the grid doesn't move stays where it is.
            F.coalesce(F.when(i_lo > 0, F.element_at("_q", i_lo + 1)), "_lo").alias("_nlo"),
            F.coalesce(F.when(i_hi < GRID_STEPS, F.element_at("_q", i_hi + 1)), "_hi").alias("_nhi"),
        ).cache()
        # Exact counts for the proposed brackets.
        lo2, hi2 = F.col("_nlo"), F.col("_nhi")
        counted = _in_bracket(join_small(df, proposal, by), v).groupBy(*by).agg(
            F.count_if(lo2.isNotNull() & (v < lo2)).alias("_under"),
            F.count_if((lo2.isNull() | (v >= lo2)) & (hi2.isNull() | (v <= hi2))).alias("_ninside"),
        )
        checked = proposal.join(counted, by).select(
            *by, "k", "_lo", "_hi", "_below", "_inside", "_nlo", "_nhi",
            (F.col("_below") + F.col("_under")).alias("_nbelow"), "_ninside",
        )
        holds = (F.col("_nbelow") < F.col("k")) & (F.col("k") <= F.col("_nbelow") + F.col("_ninside"))
        shrinks = F.col("_ninside") < F.col("_inside")
        ok = holds & shrinks
        refined = checked.select(
            *by, "k",
            F.when(ok, F.col("_nlo")).otherwise(F.col("_lo")).alias("_lo"),
            F.when(ok, F.col("_nhi")).otherwise(F.col("_hi")).alias("_hi"),
            F.when(ok, F.col("_nbelow")).otherwise(F.col("_below")).alias("_below"),
            # A bracket that cannot shrink further is finished exactly as it is.
            F.when(ok, F.col("_ninside")).otherwise(F.least(F.col("_inside"), F.lit(exact_limit))).alias("_inside"),
        )
        small = state.join(big.select(*by), by, "left_anti")
        # Written out, so that the next round's plan starts from here.
        refined_state = materialize(small.unionByName(refined), "brackets")
        state.unpersist()
        proposal.unpersist()
        state = refined_state

    rows = _in_bracket(join_small(df, state, by), v)
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counts.withColumn("_cum", F.sum("_c").over(upto))
    picked = join_small(cum, state.select(*by, "k", "_below"), by).where(
        (F.col("_below") + F.col("_cum") >= F.col("k")) & (F.col("_below") + F.col("_cum") - F.col("_c") < F.col("k"))
    )
    return picked.select(*by, v.alias("threshold"))


def _in_bracket(rows: DataFrame, v: Column) -> DataFrame:
    lo, hi = F.col("_lo"), F.col("_hi")
    return rows.where((lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi)))


def approx_kth_smallest(
    df: DataFrame, by: Sequence[str], value: str, ranks: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """A value of each group whose rank lies within about n/accuracy of k, in one map-side-combined pass.

    The percentile asked for is (k - 0.5) / n, so that rounding of the
    fraction cannot shift the rank. One sketch per group; nothing is sorted.
    """
    by = list(by)
    # percentile_approx needs one constant percentage, so groups are asked on a
    # fine grid and each picks the grid point nearest to its own rank.
    steps = accuracy * 2
    grid = [i / steps for i in range(steps + 1)]
    sk = df.groupBy(*by).agg(F.percentile_approx(F.col(value), grid, accuracy).alias("_q"))
    p = (F.col("k") - F.lit(0.5)) / F.col("n")
    idx = F.least(F.greatest(F.round(p * steps), F.lit(0)), F.lit(steps)).cast("int") + 1
    return join_small(sk, ranks, by).select(*by, F.element_at("_q", idx).alias("threshold"))


def label_above(scored: DataFrame, thresholds: DataFrame, by: Sequence[str], score: str,
                prediction: str = "prediction") -> DataFrame:
    """Join each row's group threshold and flag rows strictly above it (1.0) or not (0.0).

    Rows of groups without a threshold are kept with a null threshold and prediction.
    """
    joined = join_small(scored, thresholds, list(by), how="left")
    return joined.withColumn(
        prediction,
        F.when(F.col("threshold").isNull(), F.lit(None).cast("double"))
        .when(F.col(score) > F.col("threshold"), F.lit(1.0))
        .otherwise(F.lit(0.0)),
    )
