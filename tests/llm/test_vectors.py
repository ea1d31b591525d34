"""Vector search and whitening against brute force in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltsift.llm import top_k_search, whitening

SCHEMA = "vec_id long, embedding array<float>, rank int, score double, `a.b` string"
NAN, INF, LIMIT = float("nan"), float("inf"), 2 ** 63 - 1


def embedding_rows(spark, vectors):
    """Embeddings with columns that are named like results."""
    return spark.createDataFrame([(i, v, 7, 0.5, "x") for i, v in vectors], SCHEMA)


def brute_force(vectors, k, every=50):
    whole = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in vectors
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in whole:
        if q % every == 0:
            scored = sorted((-max(-LIMIT, min(LIMIT, sum(x * y for x, y in zip(a, b)))), i) for i, b in whole if i != q)
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select("query_id", "rank", "vec_id", "score").collect())


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, spread):
    """Small blocks, so that every query meets many of them; a narrow spread gives many ties."""
    monkeypatch.setattr(top_k_search, "BLOCK_ROWS", 64)
    monkeypatch.setattr(top_k_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.standard_normal(6) * spread).tolist()) for i in range(900)]
    vectors += [(1000 + i, vectors[0][1]) for i in range(40)]
    rows = embedding_rows(spark, vectors)
    want = brute_force(vectors, 5)
    assert found(top_k_search.top_k(rows, rows.where("vec_id % 50 = 0"))) == want
    monkeypatch.setattr(top_k_search, "BROADCAST_BYTES", 0)
    assert found(top_k_search.top_k(rows, rows.where("vec_id % 50 = 0"))) == want


def test_search_of_odd_vectors(spark):
    vectors = [(0, [1.0, -0.5]), (50, None), (100, [1.0, None]), (150, [NAN, 0.0]), (200, [1.0, INF]), (250, []),
               (300, [3e30, 1.0]), (None, [9.0, 9.0]), (1, [0.25]), (2, [0.5, 0.5])]
    rows = embedding_rows(spark, vectors)
    padded = [(i, v and v + [0.0] * (2 - len(v)) if v != [] else [0.0, 0.0]) for i, v in vectors]
    assert found(top_k_search.top_k(rows, rows.where("vec_id % 50 = 0"))) == brute_force(padded, 5)
    assert found(top_k_search.top_k(rows.limit(0), rows)) == [] == found(top_k_search.top_k(rows, rows.limit(0)))


def test_repeated_rows_are_found_as_often_as_they_are_stored(spark):
    rows = embedding_rows(spark, [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [1.0])])
    assert found(top_k_search.top_k(rows, rows.where(F.col("vec_id") == 0))) == [
        (0, 1, 1, 256 * 512), (0, 2, 1, 256 * 512), (0, 3, 2, 256 * 256)]


def test_components_equal_eigenvectors():
    rng = np.random.default_rng(2)
    for values in (np.arange(1.0, 31), 10.0 ** np.arange(-9, 9), [5.0, 5.0, 5.0, 1.0, 1.0], [3.0], [0.0, 0.0], [1e6, 1, 1 - 1e-9, 0]):
        turn = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
        matrix = turn * np.array(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        size = max(np.abs(matrix).max(), 1e-300)
        found, vectors = whitening.principal_components(matrix, 8)
        assert len(found) == min(8, len(values))
        assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-13 * size, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size * len(values)


def test_polar_factor_is_the_matrix_sign():
    rng = np.random.default_rng(3)
    matrix = rng.standard_normal((12, 12))
    matrix += matrix.T
    values, turn = np.linalg.eigh(matrix)
    assert np.allclose(whitening.polar_factor(matrix), turn * np.sign(values) @ turn.T, atol=1e-12)


def test_whitening_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    data = (rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) / 9).astype(np.float32)
    odd = [(1000, None), (1001, [None] * 12), (1002, [NAN] * 12), (1003, [INF] * 12), (1004, [1.0]), (None, data[0].tolist())]
    rows = embedding_rows(spark, [(i, v) for i, v in enumerate(data.tolist())] + odd).repartition(5)
    x = np.floor(1024 * np.vstack([data, data[:1]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, turn = np.linalg.eigh(np.cov(x.T, bias=True))
    values, turn = values[::-1][:8], turn[:, ::-1][:, :8]
    got = whitening.whiten(rows).collect()
    assert len(got) == 8 * n and {r["n"] for r in got} == {n}
    assert {(r["vec_id"], r["component"]) for r in got} == {(i, c) for i in [*range(400), None] for c in range(1, 9)}
    want = (x - sums / n) @ turn / np.sqrt(values)
    sign = {r["component"]: np.sign(r["whitened"] * want[0, r["component"] - 1]) for r in got if r["vec_id"] == 0}
    for r in got:
        at, c = r["vec_id"] or 0, r["component"]
        assert int(r["deviation"]) == sum(int(n * a - s) ** 2 for a, s in zip(x[at], sums))
        assert abs(r["whitened"] * sign[c] - want[at, c - 1]) < 1e-8
        assert abs(r["explained"] - values[c - 1] / np.cov(x.T, bias=True).trace()) < 1e-12
        assert r["identity_error"] < 1e-10


def test_whitening_of_few_or_equal_vectors(spark):
    rows = embedding_rows(spark, [(1, [1.0, 2.0]), (2, [1.0, 4.0]), (3, [1.0, 4.0])])
    got = {(r["vec_id"], r["component"]): r for r in whitening.whiten(rows).collect()}
    assert len(got) == 6
    assert [got[i, 2]["whitened"] for i in (1, 2, 3)] == [None] * 3
    assert abs(abs(got[1, 1]["whitened"]) - 2 ** 0.5) < 1e-9 and got[1, 1]["explained"] == pytest.approx(1.0)
    one = whitening.whiten(embedding_rows(spark, [(1, [1.0, 2.0])])).collect()
    assert [(r["deviation"], r["whitened"], r["identity_error"]) for r in one] == [(0, None, None)] * 2
    assert whitening.whiten(rows.limit(0)).collect() == []
    huge = whitening.whiten(embedding_rows(spark, [(1, [3e30, 2.0]), (2, [-3e30, 2.5])])).where("component = 1").collect()
    assert [abs(r["whitened"]) for r in huge] == pytest.approx([1.0, 1.0])
