"""Embedding whitening: principal components of unit variance, found by spectral divide and conquer.

The covariance is shifted by a value between its eigenvalues. The polar factor
of the shifted matrix, from the QDWH iteration (Nakatsukasa, Bai and Gygi,
2010), has eigenvalues 1 and -1, so half of (factor + identity) projects on the
subspace of the larger eigenvalues. Each subspace is split again until single
components remain (Nakatsukasa and Higham, 2013).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.llm.vectors import as_matrix, finite_vectors
from voltsift.session import materialize

ROUNDING = np.finfo(float).eps
# Components are whole numbers from here on; larger ones count as this.
LARGEST = 2 ** 40


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition, by dynamically weighted Halley steps."""
    n = len(matrix)
    x = matrix / np.abs(matrix).sum(axis=0).max()
    least = ROUNDING / n  # bounds the smallest singular value of x from below
    for _ in range(12):
        root = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        a = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + root))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(n)]))[0]
        before, x = x, b / c * x + (a - b / c) / np.sqrt(c) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        least = min(1 - ROUNDING, least * (a + b * least ** 2) / (1 + c * least ** 2))
        if np.abs(x - before).max() < 1e-14:
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces of the larger and the smaller eigenvalues; None if they are all equal."""
    n, size = len(matrix), np.abs(matrix).max()
    diagonal = np.diag(matrix)
    best = None
    for shift in (np.median(diagonal), diagonal.mean(), *np.quantile(diagonal, (0.4, 0.6, 0.25, 0.75, 0.9))):
        shifted = matrix - shift * np.eye(n)
        if np.abs(shifted).max() <= 4 * n * ROUNDING * size:
            return None
        projector = (polar_factor(shifted) + np.eye(n)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < n:
            continue
        columns = np.argsort(-np.diag(projector), kind="stable")[:rank]
        basis = np.linalg.qr(projector[:, columns], mode="complete")[0]
        basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete")[0]
        left = np.abs(basis[:, :rank].T @ matrix @ basis[:, rank:]).max()
        if best is None or left < best[0]:
            best = left, basis[:, :rank], basis[:, rank:]
        if left <= 16 * n * ROUNDING * size:  # else an eigenvalue lies at the shift
            break
    return best and best[1:]


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, todo, found = np.abs(matrix).max(initial=0), [np.eye(len(matrix))], []
    while todo and len(found) < count:
        basis = todo.pop()
        block = basis.T @ matrix @ basis
        block = (block + block.T) / 2
        if len(block) > 1 and np.abs(block - np.diag(np.diag(block))).max() > 4 * len(matrix) * ROUNDING * size:
            parts = _split(block)
            if parts:
                todo += [basis @ parts[1], basis @ parts[0]]  # the larger eigenvalues are taken up first
                continue
        found += [basis[:, i] for i in np.argsort(-np.diag(block), kind="stable")]
    vectors = np.array(found[:count]).reshape(-1, len(matrix)).T
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """What whitens vectors of whole numbers: their count and sums, and the components with their variances."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the remainder of each sum, so that n * x - sum = n * (x - whole) - rest."""
        return tuple(np.array(part, np.int64) for part in zip(*(divmod(s, self.rows) for s in self.sums)))

    def deviations(self, moved: np.ndarray, rest: np.ndarray) -> list[int]:
        """Per row the exact sum over dimensions of (n * x - sum)^2, from x less the whole mean."""
        if np.abs(moved).max(initial=0) * max(self.rows, np.abs(moved).max(initial=0)) * max(len(rest), 1) >= 2 ** 62:
            moved = moved.astype(object)
        square, cross = (moved * moved).sum(axis=1), (moved * rest).sum(axis=1)
        constant = sum(int(r) ** 2 for r in rest)
        return [self.rows ** 2 * int(a) - 2 * self.rows * int(b) + constant for a, b in zip(square, cross)]


def _whole_numbers(vectors: pa.ListArray, scale: int, offset: int) -> np.ndarray:
    return np.clip(np.floor(as_matrix(vectors) * scale) + offset, -LARGEST, LARGEST).astype(np.int64)


def _totals(rows: DataFrame, scale: int, offset: int) -> tuple[int, list[int]]:
    """How many vectors have the commonest length (the longer one, if two are equally common), and their exact sums."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes).tolist():
                held = totals.setdefault(size, [0, [0] * size])
                x = _whole_numbers(batch.column("vector").filter(pa.array(sizes == size)), scale, offset)
                held[0] += len(x)
                held[1] = [a + int(b) for a, b in zip(held[1], x.sum(axis=0))]
        for size, (n, sums) in totals.items():
            # Two halves, so that sums of any size add up exactly.
            yield pa.RecordBatch.from_pydict({
                "size": pa.array([size] * (size + 1), pa.int32()), "place": pa.array(range(-1, size), pa.int32()),
                "high": pa.array([n >> 32, *(s >> 32 for s in sums)], pa.int64()),
                "low": pa.array([n & 0xFFFFFFFF, *(s & 0xFFFFFFFF for s in sums)], pa.int64())})

    parts = rows.mapInArrow(run, "size int, place int, high long, low long").groupBy("size", "place").agg(
        F.sum("high").alias("high"), F.sum("low").alias("low")).collect()
    found: dict[int, dict[int, int]] = {}
    for r in parts:
        found.setdefault(r["size"], {})[r["place"]] = (r["high"] << 32) + r["low"]
    if not found:
        return 0, []
    size = max(found, key=lambda k: (found[k][-1], k))
    return found[size][-1], [found[size][i] for i in range(size)]


def _covariance(rows: DataFrame, fit: Whitening, scale: int, offset: int) -> np.ndarray:
    """Covariance of the vectors, divisor n, centred before values are multiplied."""
    whole, rest = fit.centre()
    mean_left = rest / fit.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(whole), len(whole)))
        for batch in batches:
            x = _whole_numbers(batch.column("vector"), scale, offset) - whole - mean_left
            total += x.T @ x
        i, j = np.triu_indices(len(whole))
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "total": total[i, j]})

    out = np.zeros((len(whole), len(whole)))
    for r in rows.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        out[r[0], r[1]] = out[r[1], r[0]] = r[2] / fit.rows
    return out


def fit_whitening(rows: DataFrame, components: int, scale: int, offset: int) -> Whitening:
    """Fit to all rows (`vec_id`, `vector`) of the commonest length.

    The driver gets one sum for each dimension and one for each pair of them, however many rows there are.
    """
    n, sums = _totals(rows, scale, offset)
    fit = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if n and sums:
        matrix = _covariance(rows.where(F.size("vector") == len(sums)), fit, scale, offset)
        fit.total_variance = float(np.trace(matrix))
        fit.variances, fit.components = principal_components(matrix, components)
    return fit


def whiten(vectors: DataFrame, components: int = 8, scale: int = 1024, offset: int = 100_000, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """Every vector on the leading principal components, each scaled to unit variance.

    Entries count as x = floor(scale * entry) + offset. One row per vector and
    component: vec_id, component (from 1), n (vectors fitted), deviation (exact
    sum of (n * x - sum of x)^2; null beyond 38 digits), whitened, explained
    (the component's share of all variance) and identity_error (the largest
    difference between the covariance of the whitened vectors and the identity).

    Vectors that are null or hold a null, NaN or infinity are left out, and so
    are those not of the table's commonest length. Repeated rows and a null id
    count like any others. A component without variance can't be scaled: its
    whitened values are null, and the error leaves it out. An empty table
    gives no rows.
    """
    spark = vectors.sparkSession
    rows = finite_vectors(vectors, id_col, vector_col)
    fit = fit_whitening(rows, components, scale, offset)
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, deviation string, whitened array<double>"
    whole, rest = fit.centre() if fit.rows and fit.sums else (np.zeros(0, np.int64),) * 2
    flat = fit.variances <= len(whole) * ROUNDING * fit.total_variance
    scaled = fit.components / np.sqrt(np.where(flat, np.nan, fit.variances))
    shared = spark.sparkContext.broadcast((fit, whole, rest, scaled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, at, left, weights = shared.value
        for batch in batches:
            moved = _whole_numbers(batch.column("vector"), scale, offset) - at
            values = ((moved - left / own.rows) @ weights).ravel()
            ends = np.arange(len(moved) + 1, dtype=np.int32) * weights.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([str(d) for d in own.deviations(moved, left)], pa.string()),
                 pa.ListArray.from_arrays(ends, pa.array(values, from_pandas=True))], ["vec_id", "deviation", "whitened"])

    fitted = rows.where((F.size("vector") == len(whole)) & (F.size("vector") > 0))
    table = materialize(fitted.mapInArrow(run, schema), "whitened")
    steep = [i for i in range(len(flat)) if not flat[i]]
    pairs = [(i, j) for i in steep for j in steep if i <= j]
    error = None
    if pairs:
        spread = table.agg(*(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs)).first()
        error = float(max(abs(c - (i == j)) for c, (i, j) in zip(spread, pairs)))
    explained = F.array(*(F.lit(float(v / fit.total_variance) if fit.total_variance else 0.0) for v in fit.variances))
    return table.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on its 8 leading components.

    `deviation` is null where it does not fit 64 bits; `deviation_digits` holds it there too.
    """
    rows = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return rows.withColumn("deviation_digits", F.col("deviation")).withColumn("deviation", F.col("deviation").try_cast("long"))
