"""Laws of the jobs that have no SQL restating their result, checked on the sf0.001 tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from voltsift.plans import detection as D
from voltsift.plans import ingest as I
from voltsift.plans import labels as L


def test_whole_table_laws_and_rollups(spark, sf_small):
    rows = D.detect_whole_table(spark, sf_small).cache()
    per = rows.groupBy("meter_id").agg(
        F.count("*").alias("n"), F.sum("prediction").alias("f"),
        F.min(F.when(F.col("prediction") == 1.0, F.col("anomalyScore"))).alias("min_flag"),
        F.max(F.when(F.col("prediction") == 0.0, F.col("anomalyScore"))).alias("max_rest"),
        F.min("anomalyScore").alias("lo"), F.max("anomalyScore").alias("hi"))
    for r in per.collect():
        assert r["f"] <= r["n"] // 10
        assert r["min_flag"] is None or r["min_flag"] > r["max_rest"]
        assert 0 < r["lo"] and r["hi"] <= 1
    summary = {r["meter_id"]: r for r in D.training_summary(spark, sf_small).collect()}
    for r in per.where(F.col("n") >= 2).collect():
        assert summary[r["meter_id"]]["num_rows"] == r["n"]
        assert summary[r["meter_id"]]["num_anomalies"] <= r["n"] // 10
    total_n, total_f = rows.count(), rows.where("prediction = 1.0").count()
    daily = D.daily_anomaly_rate(spark, sf_small).agg(F.sum("scored"), F.sum("flagged")).first()
    assert (daily[0], daily[1]) == (total_n, total_f)
    subs = D.substation_anomaly_rollup(spark, sf_small).agg(F.sum("scored"), F.sum("meters")).first()
    assert subs[0] == total_n and subs[1] == rows.select("meter_id").distinct().count()


def test_contamination_sweep_is_monotone(spark, sf_small):
    sweep = D.contamination_sweep(spark, sf_small).collect()
    by_meter = {}
    for r in sweep:
        by_meter.setdefault(r["meter_id"], {})[r["level"]] = (r["scored"], r["flagged"])
    for levels in by_meter.values():
        n = levels["0.1"][0]
        assert levels["0.1"][1] <= levels["0.25"][1] <= levels["0.3"][1]
        for q, num, den in [("0.1", 1, 10), ("0.25", 1, 4), ("0.3", 3, 10)]:
            assert levels[q][1] <= (n * num) // den


def test_approximate_labels_stay_close_to_exact(spark, sf_small):
    exact = L.label_by_contamination(spark, sf_small)
    approx = L.approx_label_by_contamination(spark, sf_small)
    e = {r["meter_id"]: r for r in exact.groupBy("meter_id").agg(F.count("*").alias("n"), F.sum("prediction").alias("f")).collect()}
    a = {r["meter_id"]: r["f"] for r in approx.groupBy("meter_id").agg(F.sum("prediction").alias("f")).collect()}
    ties = {r["meter_id"]: r["t"] for r in exact.groupBy("meter_id", "score").count().groupBy("meter_id")
            .agg(F.max("count").alias("t")).collect()}
    for m, r in e.items():
        assert abs(a[m] - r["f"]) <= math.ceil(0.01 * r["n"]) + ties[m]


def test_loads_equal_parsing_with_unique_ids(spark, sf_small):
    parsed = I.parse_reading_lines(spark, sf_small)
    loaded = I.load_reading_files(spark, sf_small)
    replaced = I.replace_readings_table(spark, sf_small)
    cols = parsed.columns
    assert loaded.select(*cols).exceptAll(parsed).count() == 0 and parsed.exceptAll(loaded.select(*cols)).count() == 0
    assert replaced.select(*cols).exceptAll(parsed).count() == 0 and parsed.exceptAll(replaced.select(*cols)).count() == 0
    assert loaded.select("ID").distinct().count() == loaded.count()
