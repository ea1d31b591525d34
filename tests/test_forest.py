"""Isolation forest: kernel laws, grouped fits, models and thresholds."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltsift.operators import forest_kernel as K
from voltsift.operators.forest import IsolationForest, IsolationForestModel, fit_forests, fit_score_groups
from voltsift.operators.thresholds import approx_kth_smallest, group_k, kth_smallest


def test_path_constants():
    assert np.allclose(K.c_factor([3, 50, 100, 256]), [1.207392, 6.978072, 8.364671, 10.244771], atol=1e-6)
    assert K.c_factor(2) == 1.0 and K.c_factor(1) == 0.0 and K.c_factor(0) == 0.0


@pytest.mark.parametrize("n", [2, 3, 17, 50, 64, 65, 100, 128])
def test_window_kernel_equals_generic_growth(n):
    rng = np.random.default_rng(n)
    g = 12
    X = rng.random((g, n, 7))
    X[:, :, 2] = np.round(X[:, :, 2], 1)  # ties inside a feature
    X[0] = 1.0  # all rows equal
    keys = np.arange(g, dtype=np.uint64) * 11 + 5
    fast = K.fit_score_small_windows(X, keys, 42, 100, 4)
    kt = K.tree_keys(42, keys, 100).reshape(-1)
    Xt = np.broadcast_to(X[:, None], (g, 100, n, 7)).reshape(g * 100, n, 7)
    fe, sp, sz, ex = K.grow(Xt, np.ones((g * 100, n), bool), kt, 4)
    un = K.leaf_path_units(sz, ex, 4)
    for w in range(g):
        slow = K.path_sums(X[w], fe.reshape(g, 100, -1)[w], sp.reshape(g, 100, -1)[w], un.reshape(g, 100, -1)[w], 4)
        assert np.array_equal(fast[w], slow)


def test_windows_of_different_sizes_fit_together():
    X = np.round(np.random.default_rng(3).random((40, 100, 7)), 2)
    keys, counts = np.arange(40, dtype=np.uint64) * 7 + 1, np.arange(40) * 2 + 22
    together = K.fit_score_small_windows(X, keys, 42, 50, 4, counts)
    for w, n in enumerate(counts):
        assert np.array_equal(together[w, :n], K.fit_score_small_windows(X[w:w + 1, :n], keys[w:w + 1], 42, 50, 4)[0])
        assert not together[w, n:].any()


def test_forest_laws_and_planted_outlier():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(400, 7))
    X[17] = 9.0
    f = K.fit_forest_arrays(X, np.arange(400), K.text_key("m"), 42, 100, 256, 4)
    size, exists = f["size"], f["exists"]
    assert (size[:, 1] == 256).all()
    for k in range(1, 16):
        split_here = f["feature"][:, k] >= 0
        assert (size[split_here, k] == size[split_here, 2 * k] + size[split_here, 2 * k + 1]).all()
    s = K.scores_from_units(K.path_sums(X, f["feature"], f["split"], f["units"], 4), 100, f["psi"])
    assert (s > 0).all() and (s <= 1).all()
    assert int(np.argmax(s)) == 17
    again = K.fit_forest_arrays(X, np.arange(400), K.text_key("m"), 42, 100, 256, 4)
    assert np.array_equal(again["split"], f["split"])
    other = K.fit_forest_arrays(X, np.arange(400), K.text_key("m"), 7, 100, 256, 4)
    assert not np.array_equal(other["split"], f["split"])


def test_four_point_example_flags_the_origin():
    X = np.array([[0, 0], [7, 9], [9, 8], [8, 9]], dtype=float)
    f = K.fit_forest_arrays(X, np.arange(4), 1, 42, 100, 256, None)
    s = K.scores_from_units(K.path_sums(X, f["feature"], f["split"], f["units"], f["depth"]), 100, f["psi"])
    assert int(np.argmax(s)) == 0


def _rows(spark, groups):
    data = []
    i = 0
    for g, vecs in groups.items():
        for v in vecs:
            i += 1
            data.append((g, i, [float(x) for x in v]))
    return spark.createDataFrame(data, "meter_id string, ID long, features array<double>")


def test_grouped_fit_laws(spark):
    rng = np.random.default_rng(3)
    groups = {"a": rng.random((100, 7)), "b": rng.random((49, 7)), "tied": np.ones((50, 7)), "one": rng.random((1, 7))}
    df = _rows(spark, groups)
    out = fit_score_groups(df, ["meter_id"]).toPandas()
    assert set(out["meter_id"]) == set(groups)
    for g, part in out.groupby("meter_id"):
        n = len(part)
        flagged = part[part["prediction"] == 1.0]
        assert len(flagged) <= (n * 1) // 10
        if len(flagged):
            assert flagged["anomalyScore"].min() > part[part["prediction"] == 0.0]["anomalyScore"].max()
        assert ((part["anomalyScore"] > 0) & (part["anomalyScore"] <= 1)).all()
    assert (out[out.meter_id == "tied"]["anomalyScore"] == 0.5).all()
    assert (out[out.meter_id == "tied"]["prediction"] == 0.0).all()
    assert out[out.meter_id == "one"]["anomalyScore"].tolist() == [0.5]
    # Order and partitioning change nothing.
    shuffled = fit_score_groups(df.repartition(5).orderBy(F.rand(1)), ["meter_id"]).toPandas()
    a = out.sort_values("ID").reset_index(drop=True)
    b = shuffled.sort_values("ID").reset_index(drop=True)
    pd.testing.assert_frame_equal(a[["ID", "anomalyScore", "prediction"]], b[["ID", "anomalyScore", "prediction"]])


def test_large_group_fit_uses_complete_pool_and_model_roundtrip(spark, scratch_dir):
    rng = np.random.default_rng(5)
    big = rng.random((3000, 7))
    big[10] = 5.0  # a clear outlier
    df = _rows(spark, {"hot": big, "small": rng.random((40, 7)), "single": rng.random((1, 7))})
    nodes = fit_forests(df, ["meter_id"], num_trees=20, max_samples=64).toPandas()
    assert set(nodes["meter_id"]) == {"hot", "small"}
    roots = nodes[nodes["node"] == 1]
    assert roots[roots.meter_id == "hot"]["size"].eq(64).all()
    model = IsolationForest(groupCols=["meter_id"], maxDepth=4, contamination="0.1").fit(df)
    scored = model.transform(df).toPandas()
    hot = scored[scored.meter_id == "hot"]
    assert int(hot.loc[hot["anomalyScore"].idxmax(), "ID"]) == 11
    assert hot["prediction"].sum() <= 300
    path = f"{scratch_dir}/model"
    model.save(path)
    loaded = IsolationForestModel.load(path)
    assert not loaded.hasSummary and model.hasSummary
    again = loaded.transform(df).toPandas()
    m = scored.merge(again, on="ID", suffixes=("", "_loaded"))
    assert (m["anomalyScore"].fillna(-1) == m["anomalyScore_loaded"].fillna(-1)).all()
    assert (m["prediction"].fillna(-1) == m["prediction_loaded"].fillna(-1)).all()


def _scores(spark, groups):
    rows = [(g, i, float(v)) for g, vals in groups.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "meter_id string, ID long, score double")


@pytest.mark.parametrize("q,flagged", [("0.1", 10), ("0.25", 25), ("0.3", 30), ("0.45", 45)])
def test_threshold_counts(spark, q, flagged):
    df = _scores(spark, {"m": np.arange(100) / 100})
    ranks = group_k(df, ["meter_id"], q)
    thr = kth_smallest(df, ["meter_id"], "score", ranks).first()["threshold"]
    assert int((np.arange(100) / 100 > thr).sum()) == flagged


def test_exact_threshold_with_hot_group_and_ties(spark):
    rng = np.random.default_rng(9)
    hot = np.round(rng.normal(size=20000), 3)  # many repeats
    groups = {"hot": hot, "small": rng.random(49), "one": [0.3], "flat": [0.5] * 30}
    df = _scores(spark, groups)
    ranks = group_k(df, ["meter_id"], 0.1)
    exact = {r["meter_id"]: r["threshold"] for r in kth_smallest(df, ["meter_id"], "score", ranks, exact_limit=500).collect()}
    for g, vals in groups.items():
        v = np.sort(np.asarray(vals, dtype=float))
        k = len(v) - (len(v) * 1) // 10
        assert exact[g] == v[k - 1], g
    approx = {r["meter_id"]: r["threshold"] for r in approx_kth_smallest(df, ["meter_id"], "score", ranks).collect()}
    v = np.sort(hot)
    k = len(v) - len(v) // 10
    lo, hi = v[max(0, k - 1 - 200)], v[min(len(v) - 1, k - 1 + 200)]
    assert lo <= approx["hot"] <= hi


def test_chunked_scoring_equals_broadcast_scoring(spark):
    from voltsift.operators.forest import score_rows

    rng = np.random.default_rng(11)
    df = _rows(spark, {"hot": rng.random((2500, 7)), "cold": rng.random((300, 7)), "lone": rng.random((1, 7))})
    nodes = fit_forests(df, ["meter_id"], num_trees=30, max_samples=128).cache()
    wide = score_rows(df, nodes, ["meter_id"], num_trees=30)
    chunked = score_rows(df, nodes, ["meter_id"], num_trees=30, broadcast_nodes=0, chunk_rows=400)
    a = wide.select("ID", "anomalyScore").toPandas().sort_values("ID").reset_index(drop=True)
    b = chunked.select("ID", "anomalyScore").toPandas().sort_values("ID").reset_index(drop=True)
    assert len(a) == len(b) == 2801
    assert a["anomalyScore"].isna().sum() == 1
    assert np.array_equal(a["anomalyScore"].fillna(-1).to_numpy(), b["anomalyScore"].fillna(-1).to_numpy())


def test_scoring_memory_does_not_grow_with_rows():
    rng = np.random.default_rng(4)
    f = K.fit_forest_arrays(rng.random((300, 7)), np.arange(300), 1, 42, 100, 256, 4)
    X = rng.random((60_000, 7))
    tracemalloc.start()
    K.path_sums(X, f["feature"], f["split"], f["units"], 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6  # a matrix of all trees and rows takes 48 MB


def test_large_models_stay_out_of_the_driver(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    rng = np.random.default_rng(6)
    df = _rows(spark, {f"m{i}": rng.random((40, 3)) for i in range(100)})
    model = IsolationForest(groupCols=["meter_id"], maxDepth=4).fit(df)
    assert model.nodes.count() > 200_000
    for collect in ("toPandas", "toArrow", "collect"):
        monkeypatch.setattr(DataFrame, collect, lambda self: pytest.fail("trees were collected"))
    assert model.transform(df).where("anomalyScore is null").isEmpty()


def test_memory_of_window_fits_is_that_of_few_windows():
    X = np.random.default_rng(3).random((256, 50, 7))
    keys = np.arange(len(X), dtype=np.uint64)
    tracemalloc.start()
    try:
        together = K.fit_score_small_windows(X, keys, 42, 100, 4)
        # The block that is taken and given back before a fit doesn't count.
        tracemalloc.reset_peak()
        K._fit_score_windows(X[:K.TOGETHER], K.tree_keys(42, keys[:K.TOGETHER], 100), 4, np.full(K.TOGETHER, 50))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20e6
    for w in (0, K.TOGETHER - 1, K.TOGETHER, 255):  # a window's neighbours never matter
        assert (together[w] == K.fit_score_small_windows(X[w:w + 1], keys[w:w + 1], 42, 100, 4)[0]).all()
