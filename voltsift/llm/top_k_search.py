"""Exact nearest neighbours by inner product, from sorted lists that are only read in order.

Each dimension of a block of vectors is a list sorted by value. A query reads
every list from the end that scores highest for it. What has been read bounds
each vector's score from below and above; a query stops reading once no other
vector can reach its best k, and the few that still can get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsift.llm.vectors import as_matrix, finite_vectors
from voltsift.session import compute_partitions, materialize

BLOCK_ROWS = 2_048
QUERY_ROWS = 1_024
# Packed queries sent to every task; more of them are dealt out block by block instead.
BROADCAST_BYTES = 64_000_000
# Shares of the lists read before bounds are compared again.
DEPTHS = (0.5, 0.65, 0.8, 1.0)
LONG_MAX = 2 ** 63 - 1


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
                  least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best k rows of a block for each query that score at least `least`: query positions, row positions, scores.

    Vectors hold whole numbers. A query's own row (equal id) takes no part.
    Ties at the k-th place go to the smaller id.
    """
    n, dims = vectors.shape
    largest = max(np.abs(vectors).max(initial=0), 1) * max(np.abs(queries).max(initial=0), 1)
    if largest * max(dims, 1) >= 2 ** 52:  # doubles would round
        queries, vectors = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, vectors))
    lists = np.sort(vectors, axis=0)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    own = query_ids[:, None] == ids[None, :]
    open_queries = np.arange(len(queries))
    found = []
    for depth in DEPTHS:
        read = max(1, int(np.ceil(n * depth)))
        high, low = lists[n - read], lists[read - 1]  # the last values read from either end
        u, d, mine = up[open_queries], down[open_queries], own[open_queries]
        most = u @ np.maximum(vectors, high).T + d @ np.minimum(vectors, low).T
        if depth < 1:
            sure = (u @ np.where(vectors >= high, vectors, lists[0]).T
                    + d @ np.where(vectors <= low, vectors, lists[-1]).T)
        else:
            sure = most  # every list has been read to its end
        reach = least[open_queries]
        if n > k:
            bounds = np.where(mine, -np.inf, sure)
            reach = np.maximum(reach, np.partition(bounds, n - k, axis=1)[:, n - k])
        alive = (most >= reach[:, None]) & ~mine
        done = (alive.sum(axis=1) <= 8 * k) | (depth == 1)
        at, row = np.nonzero(alive & done[:, None])
        found.append((open_queries[at], row))
        open_queries = open_queries[~done]
        if not len(open_queries):
            break
    at, row = (np.concatenate(x) for x in zip(*found))
    score = (queries[at] * vectors[row]).sum(axis=1) if dims else np.zeros(len(at))
    if score.dtype == object:
        score = np.array([max(-LONG_MAX, min(LONG_MAX, x)) for x in score], object)
    order = np.lexsort((ids[row], -score, at))
    at, row, score = at[order], row[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return at[rank < k], row[rank < k], score[rank < k]


def _pack(rows: DataFrame, size: int, scale: int, name: str) -> DataFrame:
    """Vectors scaled to whole numbers, `size` rows to a block: block, ids, vectors (8-byte floats), dims."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def blocks(last: bool):
            nonlocal held, count
            table = pa.Table.from_batches(held).combine_chunks() if held else None
            while count >= size or (last and count):
                part, table = table.slice(0, size), table.slice(size)
                matrix = np.floor(np.clip(as_matrix(part.column("vector").combine_chunks()), -1e290, 1e290) * scale)
                count = table.num_rows
                yield pa.RecordBatch.from_pydict({
                    "block": [uuid4().hex], "ids": [part.column("vec_id").to_numpy().astype("<i8").tobytes()],
                    "vectors": [matrix.astype("<f8").tobytes()], "dims": pa.array([matrix.shape[1]], pa.int32())})
            held = table.to_batches() if count else []

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= size:
                yield from blocks(False)
        yield from blocks(True)

    packed = rows.mapInArrow(run, "block string, ids binary, vectors binary, dims int")
    return materialize(packed, name)


def _unpack(row: dict, side: str, dims: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"{side}ids"], "<i8")
    own = np.frombuffer(row[f"{side}vectors"], "<f8").reshape(len(ids), row[f"{side}dims"])
    return ids, np.pad(own, ((0, 0), (0, dims - own.shape[1])))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank, vec_id, score.

    Components count as floor(scale * x). `queries` and `vectors` share their
    id and vector columns; a query never finds rows with its own id. Ties go to
    the smaller id. Rows without an id, and vectors that are null or hold a
    null, NaN or infinity, take no part; shorter vectors count as ending in
    zeros; of queries that share an id, the first by vector counts. Scores
    beyond 64 bits count as the largest that fit. An empty side gives no rows.

    Each block of queries meets each block of vectors in one task. A task keeps
    every query's k-th best score so far, which lets later blocks stop sooner,
    and passes on at most k rows for each query and block.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, id_col, vector_col).where(F.col("vec_id").isNotNull())
    asked = (finite_vectors(queries, id_col, vector_col).where(F.col("vec_id").isNotNull())
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    blocks = _pack(rows, BLOCK_ROWS, scale, "vector-blocks")
    asked = _pack(asked, QUERY_ROWS, scale, "query-blocks")
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns))
    size = asked.agg(F.sum(F.length("q_vectors") + F.length("q_ids"))).first()[0] or 0
    pairs = blocks.repartition(compute_partitions(spark)).crossJoin(F.broadcast(asked) if size <= BROADCAST_BYTES else asked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, np.ndarray] = {}
        for pair in (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            dims = max(pair["dims"], pair["q_dims"])
            ids, matrix = _unpack(pair, "", dims)
            query_ids, asked_for = _unpack(pair, "q_", dims)
            reach = least.setdefault(pair["q_block"], np.full(len(query_ids), -np.inf))
            at, row, score = best_of_block(asked_for, query_ids, matrix, ids, k, reach)
            full = np.flatnonzero(np.bincount(at, minlength=len(query_ids)) == k)
            last = np.searchsorted(at, full, side="right") - 1
            reach[full] = np.maximum(reach[full], np.nextafter(score[last].astype(float), -np.inf))  # never rounded up
            yield pa.RecordBatch.from_pydict({
                "query_id": query_ids[at], "vec_id": ids[row], "score": score.astype("i8")})

    found = pairs.mapInArrow(run, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding (vec_id divisible by 50), searched over all of them."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0))
