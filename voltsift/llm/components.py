"""Connected components of a graph given as links, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.session import materialize


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With `larger_only`, those above the node; else those below it and the node
    itself. The smallest is found by a grouped minimum that combines before the
    shuffle, and joined back, so a node with very many links is no one task's work.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger_only:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b")
    else:
        down = both.where("b < a")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        moved = (down.join(least, "a").select(F.col("least").alias("a"), "b")
                 .unionByName(least.select(F.col("least").alias("a"), F.col("a").alias("b"))))
    return moved.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Nodes with their component's smallest node: (node, root), one row for each node that isn't a root.

    `links` has two columns of the same sortable type. Links of a node to
    itself and nulls are ignored. Rounds alternate between the two kinds of
    star until nothing changes, which takes about the logarithm of the longest
    chain; each round is written to the shared folder, so lineage stays short.
    """
    a, b = links.columns[:2]
    edges = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    state = None
    while True:
        edges = materialize(_stars(_stars(edges, larger_only=True), larger_only=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        state = now
