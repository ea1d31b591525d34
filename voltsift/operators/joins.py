"""Joins of large row sets with small per-group tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-group table broadcast to every task.
BROADCAST_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join `big` with a per-group table, broadcasting it only when its row count is within bound.

    The small table is cached and counted first (it is an aggregate, so this
    is cheap and the join reuses the cached rows).
    Beyond the bound the join is left to the planner: a shuffle join, where
    adaptive execution splits the partitions of a hot group.
    """
    small = small.cache()
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
