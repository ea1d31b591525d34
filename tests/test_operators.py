"""Row-level operators on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voltsift.functions.features import normalized_features
from voltsift.functions.timestamps import reading_timestamp
from voltsift.operators import reports
from voltsift.operators.selection import number_within


@pytest.mark.parametrize(
    "date,time,expected",
    [
        ("5/3/2023", "10:11:00", dt.datetime(2023, 3, 5, 10, 11)),
        ("05/03/2023", "10:11:00", dt.datetime(2023, 3, 5, 10, 11)),
        (" 05/03/2023 ", " 10:11:00", dt.datetime(2023, 3, 5, 10, 11)),
        ("31/12/2023", "23:59:59", dt.datetime(2023, 12, 31, 23, 59, 59)),
        ("2023-03-05", "10:11:00", None),
        ("31/4/2023", "10:11:00", None),
        ("29/02/2023", "10:11:00", None),
        ("29/02/2024", "10:11:00", dt.datetime(2024, 2, 29, 10, 11)),
        ("05/03/2023", "24:00:00", None),
        ("05/03/2023", "12:61:00", None),
        ("", "10:11:00", None),
        ("05/03/2023", "", None),
        ("05/03/2023", "1:02:03", None),
    ],
)
def test_reading_timestamp(spark, date, time, expected):
    df = spark.createDataFrame([(date, time)], "Date string, Time string")
    assert df.select(reading_timestamp("Date", "Time").alias("ts")).first()["ts"] == expected


def test_signed_row_sum_features(spark):
    df = spark.createDataFrame([(3.0, -1.0), (0.0, 0.0), (1.0, None), (2.0, float("nan"))], "a double, b double")
    got = [r["f"] for r in df.select(normalized_features(["a", "b"]).alias("f")).collect()]
    assert got == [[1.5, -0.5], None, None, None]


def test_histogram_edges(spark):
    df = spark.createDataFrame([("m", 0.0), ("m", 0.55), ("m", 1.0), ("c", 2.0), ("c", 2.0), ("c", None)],
                               "meter_id string, score double")
    h = {(r["meter_id"], r["bin"]): r["count"] for r in reports.score_histogram(df).collect()}
    assert h[("m", 0)] == 1 and h[("m", 5)] == 1 and h[("m", 9)] == 1
    assert sum(v for (g, _), v in h.items() if g == "m") == 3
    assert sum(v for (g, _), v in h.items() if g == "c") == 2 and len([k for k in h if k[0] == "c"]) == 10


def test_numbering_hot_key_spans_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [("hot", int(i)) for i in rng.permutation(5000)] + [(f"k{j}", j) for j in range(300)]
    df = spark.createDataFrame(rows, "meter_id string, ID long")
    got = number_within(df, ["meter_id"], ["ID"], out="seq", partitions=7)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("meter_id").orderBy("ID")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
