"""What fitted models keep, explain and learn anew, on the stored test tables and on small made-up meters."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from voltsift.operators import explanations, forest, medians
from voltsift.plans import detection


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fit_scores_each_row_once(spark, monkeypatch):
    scored = []
    score_rows = forest.score_rows
    monkeypatch.setattr(forest, "score_rows", lambda *a, **k: scored.append(1) or score_rows(*a, **k))
    rows = spark.createDataFrame([(i, "ab"[i % 2], [float(i % 7), float(i % 5)]) for i in range(80)] + [(99, "c", [1.0, 1.0])],
                                 "ID long, g string, features array<double>")
    model = forest.IsolationForest(groupCols=["g"], numTrees=9, contamination="0.2").fit(rows)
    labels, summary = model.training_labels, {r["g"]: (r["num_rows"], r["num_anomalies"]) for r in model.summary.collect()}
    assert len(scored) == 1
    _same(labels, model.transform(rows))
    flagged = {r["g"]: r["n"] for r in labels.groupBy("g").agg(F.count_if(F.col("prediction") == 1).alias("n")).collect()}
    assert summary == {g: (40, flagged[g]) for g in "ab"} and flagged["a"] <= 8


def test_saved_workflow_scores_like_the_original(spark, sf_small):
    rows = detection.estimator_roundtrip(spark, sf_small)
    per = rows.groupBy("meter_id").agg(F.count("*").alias("n"), F.sum("prediction").alias("f")).collect()
    expected = detection.training_summary(spark, sf_small).collect()
    assert {r["meter_id"]: r["n"] for r in per} == {r["meter_id"]: r["num_rows"] for r in expected}
    assert all(r["f"] <= r["n"] // 4 for r in per) and any(r["f"] for r in per)
    assert rows.where("anomalyScore <> anomalyScore_loaded or prediction <> prediction_loaded or prediction_loaded is null").isEmpty()


def made_up_rows(spark, n=240):
    """Rows of three groups over several periods, with values that repeat."""
    rng = random.Random(8)
    rows = [(i, rng.choice("aab"), rng.randrange(6), [rng.choice([1.0, 2.0, rng.random() * 9]) for _ in range(3)]) for i in range(n)]
    return rows + [(n, "c", 1, [1.0, 1.0, 1.0]), (n + 1, "c", 4, [1.0, 2.0, 1.0]), (n + 2, "c", 5, [1.0, 1.0, 3.0])]


def test_middle_values_equal_sorted_ones(spark):
    rng = random.Random(2)
    groups = {g: [rng.choice([1, 2, 3, rng.randrange(99)]) for _ in range(n)] for g, n in zip("abcdef", (1, 2, 3, 8, 41, 100))}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("a", None), ("z", None)]
    found = medians.middle_values(spark.createDataFrame(rows, "g string, v long"), ["g"], "v").collect()
    assert {r["g"]: (r["low"] + r["high"]) / 2 for r in found} == {g: statistics.median(v) for g, v in groups.items()}


def test_explanations_equal_scores_of_changed_rows(spark):
    rows = made_up_rows(spark)
    df = spark.createDataFrame(rows, "ID long, g string, period int, features array<double>")
    model = forest.IsolationForest(groupCols=["g"], numTrees=20, contamination="0.1").fit(df)
    found = explanations.explain_flags(model, ["x", "y", "z"]).collect()
    flagged = {r["ID"]: r for r in model.training_labels.where("prediction = 1").collect()}
    assert flagged and sorted((r["ID"], r["channel"]) for r in found) == sorted((i, c) for i in flagged for c in "xyz")
    changed = []
    for r in found:
        at, own = "xyz".index(r["channel"]), flagged[r["ID"]]
        usual = statistics.median(x[3][at] for x in rows if x[1] == own["g"])
        assert (r["feature"], r["usual"], r["anomalyScore"]) == (own["features"][at], usual, own["anomalyScore"])
        changed.append((r["ID"] * 3 + at, own["g"], [usual if i == at else x for i, x in enumerate(own["features"])]))
    again = {r["ID"]: r["anomalyScore"] for r in model.transform(
        spark.createDataFrame(changed, "ID long, g string, features array<double>")).collect()}
    for i in flagged:
        own = sorted((r for r in found if r["ID"] == i), key=lambda r: r["cause_rank"])
        assert [r["score_without"] for r in own] == sorted(again[i * 3 + k] for k in range(3))
        assert [r["cause_rank"] for r in own] == [1, 2, 3]
        assert all(r["score_without"] == again[i * 3 + "xyz".index(r["channel"])] for r in own)


def test_explained_readings_and_weekly_models(spark, sf_small):
    causes = detection.explain_anomalies(spark, sf_small).cache()
    flagged = detection.detect_whole_table(spark, sf_small).where("prediction = 1").select("meter_id", "ID", "ts", "anomalyScore")
    _same(causes.select(*flagged.columns).distinct(), flagged)
    assert causes.count() == 7 * flagged.count()
    assert causes.where("feature = usual and score_without <> anomalyScore or not score_without between 1e-9 and 1").isEmpty()
    weekly = detection.weekly_retrain_scoring(spark, sf_small).cache()
    assert weekly.count() > 0 and weekly.where("dayofweek(week) <> 2 or datediff(ts, week) not between 0 and 6").isEmpty()
    assert weekly.groupBy("meter_id", "week").agg(F.countDistinct("trained_on", "threshold").alias("n")).where("n > 1").isEmpty()
