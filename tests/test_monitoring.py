"""Incidents, drift, fault sensitivity and the sweep of window settings, against SQL and plain Python."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same
from voltsift.operators import cleaning
from voltsift.operators.forest import map_with_forests
from voltsift.operators.monitoring import distribution_drift, join_incidents
from voltsift.plans import detection, monitoring
from voltsift.plans.readings import readings
from voltsift.schema import CHANNELS


@pytest.mark.parametrize("table", ["sf_mid", "odd_dir"])
def test_drift_equals_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    assert_same(monitoring.model_drift(spark, folder), folder, monitoring.MODEL_DRIFT_SQL)


def test_incidents_equal_plain_runs(spark, sf_small):
    labels = detection.detect_whole_table(spark, sf_small).dropDuplicates(["meter_id", "ts"]).withColumn(
        "prediction", (F.xxhash64("ID") % 3 != 0).cast("double")).cache()
    want = set()
    rows = sorted((r.meter_id, r.ts, r.prediction, r.anomalyScore) for r in labels.collect())
    for (meter, flagged), run in groupby(rows, key=lambda r: (r[0], r[2])):
        run = list(run)
        if flagged:
            want.add((meter, run[0][1], run[-1][1], len(run), max(r[3] for r in run)))
    found = join_incidents(labels).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 100
    assert any(a.date() != b.date() for _, a, b, *_ in want)


def test_incidents_of_all_sources(spark, sf_small, scratch_dir):
    found = monitoring.anomaly_incidents(spark, sf_small, f"{scratch_dir}/merged").collect()
    assert found and all(r.started_at <= r.ended_at and r.readings >= 1 and 0 < r.peak_score < 1 for r in found)
    found.sort(key=lambda r: (r.meter_id, r.started_at))
    assert all(a.meter_id != b.meter_id or a.ended_at < b.started_at for a, b in zip(found, found[1:]))


def test_faults_equal_scores_of_changed_readings(spark, sf_small):
    found = {(r.meter_id, r.channel, r.fault): r for r in monitoring.fault_sensitivity(spark, sf_small).collect()}
    summary = {r.meter_id: r for r in detection.training_summary(spark, sf_small).collect()}
    assert set(found) == {(m, c, f) for m in summary for c in CHANNELS for f in ("spike", "zero")}
    for (meter, _, _), r in found.items():
        assert r.caught <= r.flagged <= r.scored <= summary[meter].num_rows
        assert r.flagged - r.caught <= r.flagged_before <= summary[meter].num_anomalies
    assert any(r.caught for r in found.values())
    # One fault again, from stored readings that hold it.
    usable = cleaning.with_ts(readings(spark, sf_small)).withColumns({c: F.col(c).cast("double") for c in CHANNELS})
    model = detection.whole_table_estimator().fit(cleaning.usable_readings(usable))
    faulty = cleaning.usable_readings(usable.withColumn("voltage", F.col("voltage") * 10))
    again = model.transform(faulty).where("prediction is not null").groupBy("meter_id").agg(
        F.count("*").alias("scored"), F.count_if(F.col("prediction") == 1).alias("flagged"))
    for r in again.collect():
        own = found[r.meter_id, "voltage", "spike"]
        assert (own.scored, own.flagged) == (r.scored, r.flagged)


def test_faults_are_counted_the_same_in_chunks(spark, sf_small, monkeypatch):
    whole = monitoring.fault_sensitivity(spark, sf_small)
    want = set(map(tuple, whole.collect()))
    monkeypatch.setattr("voltsift.operators.monitoring.map_with_forests",
                        lambda *a: map_with_forests(*a, broadcast_nodes=0, chunk_rows=30))
    chunked = monitoring.fault_sensitivity(spark, sf_small)
    assert set(map(tuple, chunked.collect())) == want and len(want) > 100
    assert "Generate explode" not in whole._jdf.queryExecution().toString()  # no copy of a reading becomes a row


def test_drift_reads_values_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def value(i):
        seen.add(1)
        return i % 10 / 10

    rows = spark.range(100).select(F.lit("MT1").alias("meter_id"), F.when(F.col("id") >= 60, 7).alias("month"),
                                   F.udf(value, "double")("id").alias("value"))
    (found,) = distribution_drift(rows, ["meter_id"], "month", "value").collect()
    assert (found["trained_on"], found["readings"], round(found["drift"], 12)) == (60, 40, 0.0)
    assert seen.value == 100
