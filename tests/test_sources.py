"""CSV readings files and text conforming, on small files written by the test."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from voltsift.functions.features import as_ml_vector, normalized_features
from voltsift.functions.timestamps import reading_timestamp, time_of_day
from voltsift.session import spread
from voltsift.sources.reading_files import read_readings_csv

# Made-up readings: leading spaces, a '?' row, a year boundary, a zero-sum row and an impossible date.
LINES = """Date,Time,global_active_power,global_reactive_power,voltage,global_intensity,sub_metering_1,sub_metering_2,sub_metering_3
31/12/2006,23:58:00,1.5000,0.5000,240.000,6.000,0.000,1.000,1.000
31/12/2006, 23:59:00, 4.0000,0.0000,230.000,16.000,0.000,0.000,0.000
1/1/2007,00:00:00,?,?,?,?,?,?,
01/01/2007,00:01:00,0,0,0,0,0,0,0
31/2/2007,00:02:00,1.0000,0.0000,245.000,4.000,0.000,0.000,0.000
"""


def test_read_readings_csv(spark, scratch_dir):
    path = os.path.join(scratch_dir, "upload.csv")
    with open(path, "w") as fh:
        fh.write(LINES)
    df = read_readings_csv(spark, path)
    rows = df.withColumn("ts", reading_timestamp("Date", "Time")).withColumn("f", normalized_features()).collect()
    assert len(rows) == 5
    assert rows[0]["global_active_power"] == decimal.Decimal("1.5000")
    assert [round(x, 6) for x in rows[0]["f"]] == [0.006, 0.002, 0.96, 0.024, 0.0, 0.004, 0.004]
    assert rows[1]["ts"] == dt.datetime(2006, 12, 31, 23, 59) and [round(x, 6) for x in rows[1]["f"]] == [0.016, 0, 0.92, 0.064, 0, 0, 0]
    assert rows[2]["ts"] == dt.datetime(2007, 1, 1) and rows[2]["voltage"] is None and rows[2]["f"] is None
    assert rows[3]["f"] is None  # zero sum
    assert rows[4]["ts"] is None  # 31 February


def test_time_of_day_and_vectors(spark):
    df = spark.createDataFrame([(" 12:30:05", dt.datetime(1970, 1, 1, 7, 5, 9))], "t string, tt timestamp")
    r = df.select(time_of_day("t").alias("a"), time_of_day("tt").alias("b")).first()
    assert r["a"] == "12:30:05" and r["b"] == "07:05:09"
    v = spark.createDataFrame([([1.0, 2.0],)], "f array<double>").select(as_ml_vector("f").alias("v")).first()["v"]
    assert list(v) == [1.0, 2.0]


def test_spread_rows_make_more_parts_of_more_splits(spark):
    parts = [spread(spark.range(0, 100, 1, n)).rdd.getNumPartitions() for n in (1, 3, 7, 20)]
    assert parts == [16, 24, 56, 20]
