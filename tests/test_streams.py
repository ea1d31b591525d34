"""Streams over many batches, and latest and tail detection, against the same work done at once."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from voltsift.operators import cleaning
from voltsift.plans import detection
from voltsift.plans.readings import readings
from voltsift.schema import READINGS_SCHEMA
from voltsift.streaming import scoring


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_in_files(spark, folder, files=6, rows=15):
    """Made-up readings of two meters, as a table of several files that come in one after another."""
    rng = random.Random(1)
    for n in range(files):
        part = [(i, rng.choice("ab"), f"{1 + i % 28}/3/2023", f"10:{i % 60:02}:00", *[None] * 4, *(rng.random() for _ in range(2)), None,
                 dt.datetime(2023, 3, 5)) for i in range(n * rows, (n + 1) * rows)]
        frame = spark.createDataFrame(part, READINGS_SCHEMA).withColumns(
            {c: (F.rand(n) * 9 + 1).cast(t) for c, t in (("global_active_power", "decimal(10,4)"), ("voltage", "decimal(10,3)"))})
        frame = frame.na.fill(1.0).withColumns({c: F.coalesce(c, F.lit(1).cast(frame.schema[c].dataType)) for c in (
            "global_reactive_power", "global_intensity", "sub_metering_3")})
        frame.coalesce(1).write.mode("append").parquet(f"{folder}/power_readings.parquet")


def test_latest_detection_as_a_stream_ends_like_the_batch_job(spark, scratch_dir):
    land_in_files(spark, scratch_dir, files=3)
    scoring.start_latest_detection(spark, f"{scratch_dir}/power_readings.parquet", f"{scratch_dir}/out", f"{scratch_dir}/state",
                                   f"{scratch_dir}/checkpoint", n=10).awaitTermination()
    last = spark.read.parquet(f"{scratch_dir}/out").where("batch_id = 0").drop("batch_id", "batch")
    _same(last, detection.detect_latest(spark, scratch_dir, n=10).select(*last.columns))


def test_tail_detection_takes_the_last_readings_by_arrival(spark, sf_small):
    found = detection.detect_tail(spark, sf_small).cache()
    by_meter = {}
    for r in cleaning.with_features(cleaning.with_ts(readings(spark, sf_small))).select("meter_id", "ID", "features").collect():
        by_meter.setdefault(r["meter_id"], {})[r["ID"]] = r["features"]
    every = {}
    for r in readings(spark, sf_small).select("meter_id", "ID").collect():
        every.setdefault(r["meter_id"], []).append(r["ID"])
    want = {(m, i) for m, ids in every.items() for i in sorted(ids)[-100:] if by_meter.get(m, {}).get(i)}
    assert {(r["meter_id"], r["ID"]) for r in found.collect()} == want
    per = found.groupBy("meter_id").agg(F.count("*").alias("n"), F.sum("prediction").alias("f")).collect()
    assert all(r["f"] <= r["n"] // 4 for r in per) and any(r["f"] for r in per)


def test_report_counts_what_latest_detection_flags(spark, sf_small, scratch_dir):
    report = {r["meter_id"]: r for r in detection.batch_anomaly_report(spark, sf_small, scratch_dir).collect()}
    found = detection.detect_latest(spark, sf_small).groupBy("meter_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == 1).alias("f")).collect()
    assert {r["meter_id"]: (r["n"], r["f"]) for r in found} == {m: (r["scored"], r["flagged"]) for m, r in report.items()}
    assert spark.read.parquet(f"{scratch_dir}/flagged").count() == sum(r["f"] for r in found)
    assert spark.read.parquet(f"{scratch_dir}/histogram").count() == 10 * len(found)


def test_embedding_outliers_are_planted_ones(spark, scratch_dir):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(200)] + [(900 + i, [9.0 + i] * 8) for i in range(4)]
    spark.createDataFrame([*rows, (999, None), (998, [None] * 8)], "vec_id long, embedding array<float>").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    found = detection.embedding_outlier_scores(spark, scratch_dir).orderBy(F.desc("anomalyScore")).collect()
    assert len(found) == 204 and {r["vec_id"] for r in found[:4]} == {900, 901, 902, 903}
    assert 0 < sum(r["prediction"] for r in found) <= 20
