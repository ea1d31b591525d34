"""Labelling and report jobs compared with their SQL that restates its result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.sql_check import assert_same
from voltsift.plans import labels as L

CASES = [
    (L.label_by_contamination, L.LABEL_BY_CONTAMINATION_SQL),
    (L.anomaly_rate, L.ANOMALY_RATE_SQL),
    (L.score_histogram, L.SCORE_HISTOGRAM_SQL),
    (L.prediction_counts, L.PREDICTION_COUNTS_SQL),
    (L.anomaly_times, L.ANOMALY_TIMES_SQL),
    (L.anomaly_readings, L.ANOMALY_READINGS_SQL),
    (L.anomaly_timeline, L.ANOMALY_TIMELINE_SQL),
    (L.channel_anomaly_overlay, L.CHANNEL_ANOMALY_OVERLAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_scores_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def score(i):
        seen.add(1)
        return float(i % 17)

    rows = spark.range(200).select(F.lit("MT1").alias("meter_id"), F.col("id").alias("ID"), F.udf(score, "double")("id").alias("score"))
    labels = L.label_scores(rows)
    assert labels.where("prediction = 1.0").count() == 11  # of 20 at most, those above the 180th score of 15
    assert seen.value == 200
