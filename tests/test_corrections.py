"""Reading of odd numbers and messages, and exact thresholds over several rounds."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.operators import forest, thresholds
from voltsift.sources import messages as msg
from voltsift.sources import reading_files as rf
from voltsift.sources.versions import read_version
from voltsift.streaming import scoring
from voltsift.streaming.messages import MESSAGE_SCHEMA, ingest_batch, stored_readings


def reading(ts="2023-03-05T10:11:00", **more):
    """A made-up telemetry payload."""
    return json.dumps({"v": 1, "meter": "MT1", "ts": ts, "p": 1, "q": 1, "u": 1, "i": 1, "s1": 1, "s2": 1, "s3": 1, **more})


def message_table(spark, rows):
    return spark.createDataFrame([(i, 0, None, p, dt.datetime(2023, 3, 5)) for i, p in rows], MESSAGE_SCHEMA)


def test_number_text(spark):
    texts = ["1.5", "1.5d", "12f", "?", "", "-3e2", "0x1p3", "+.5", "7.", "1e", "-", "1 2"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in rows.select(rf.measurement(F.col("t"), "sub_metering_1")).collect()]
    assert found == [1.5, None, None, None, None, -300.0, None, 0.5, 7.0, None, None, None]


def test_messages(spark):
    good = [reading(p=" +1.5 "), reading(p=".5"), reading(p="007.5"), reading(p="1e999")]
    bad = [reading() + " trailing", reading() + "," + reading(), reading(ts="2023-03-05T10:11:60"), reading()[:-9]]
    found = msg.parse_messages(message_table(spark, enumerate(good + bad))).orderBy("message_id").collect()
    assert [r.valid for r in found] == [True] * 4 + [False] * 4
    assert [r.global_active_power for r in found[:4]] == [1.5, 0.5, 7.5, None]


def test_messages_out_of_order_and_replayed(spark, scratch_dir):
    batches = [message_table(spark, [(5, reading(p=5)), (6, "{")]),
               message_table(spark, [(3, reading(p=3)), (7, reading("2023-03-06T00:00:00"))])]
    new = []
    for n in (0, 1, 1, 0):
        rows = ingest_batch(spark, batches[n], n, f"{scratch_dir}/readings", f"{scratch_dir}/bad")
        new.append([r.message_id for r in rows.collect()])
    assert new == [[5], [7], [7], [3]]
    stored = stored_readings(spark, f"{scratch_dir}/readings").orderBy("ts").collect()
    assert [(r.message_id, r.global_active_power) for r in stored] == [(3, 3.0), (7, 1.0)]
    reasons = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("reason", T.StringType())])
    assert [r.message_id for r in read_version(spark, f"{scratch_dir}/bad", reasons).collect()] == [6]


def test_threshold_of_many_ties_over_rounds(spark):
    rng = random.Random(4)
    scores = [rng.choice([0.0001, 0.5, 0.5, rng.random() / 1000]) for _ in range(6000)]
    rows = spark.createDataFrame([("a", s) for s in scores], "g string, s double")
    for q in ("0.1", "0.7", "0.3333333"):
        ranks = thresholds.group_k(rows, ["g"], q)
        k = ranks.first()["k"]
        found = thresholds.kth_smallest(rows, ["g"], "s", ranks, exact_limit=50, max_rounds=4).first()["threshold"]
        assert found == sorted(scores)[k - 1]
    three = spark.createDataFrame([(3,)], "n long").select(thresholds.contamination_k(F.col("n"), "0.3333333")).first()[0]
    assert three == 3


def test_estimator_is_saved_alone_and_in_a_pipeline(spark, scratch_dir):
    rows = spark.createDataFrame([(i, [float(i % 7), float(i % 5)]) for i in range(60)], "ID long, features array<double>")
    one = forest.IsolationForest(numTrees=5, contamination="0.2", seed=3)
    one.write().overwrite().save(f"{scratch_dir}/one")
    Pipeline(stages=[one]).write().overwrite().save(f"{scratch_dir}/flow")
    want = one.fit(rows).transform(rows).select("ID", "anomalyScore", "prediction").orderBy("ID").collect()
    for again in (forest.IsolationForest.load(f"{scratch_dir}/one"), Pipeline.load(f"{scratch_dir}/flow")):
        assert again.fit(rows).transform(rows).select("ID", "anomalyScore", "prediction").orderBy("ID").collect() == want
    Pipeline(stages=[one]).fit(rows).write().overwrite().save(f"{scratch_dir}/fitted")
    fitted = PipelineModel.load(f"{scratch_dir}/fitted")
    assert fitted.transform(rows).select("ID", "anomalyScore", "prediction").orderBy("ID").collect() == want


def test_daily_counts_add_up_over_batches(spark, scratch_dir):
    for n in (0, 1):
        spark.createDataFrame([("m", dt.date(2023, 7, 1), 2, n)], "meter_id string, day date, scored long, flagged long") \
            .write.parquet(f"{scratch_dir}/counts/batch={n}")
    assert [tuple(r) for r in scoring.daily_counts(spark, f"{scratch_dir}/counts").collect()] == [
        ("m", dt.date(2023, 7, 1), 4, 1)]
