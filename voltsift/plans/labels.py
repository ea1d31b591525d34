"""Labelling and report jobs over a score column.

These jobs run on the whole readings table with the stand-in score (first
feature), so that the labelling operators and the reports built on them can
be run and checked at any scale without fitting forests. The same operators
take forest scores unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.features import as_double
from voltsift.operators import cleaning, reports
from voltsift.operators.joins import join_small
from voltsift.operators.thresholds import approx_kth_smallest, group_k, kth_smallest, label_above
from voltsift.plans.readings import readings, stand_in_scores
from voltsift.plans.sql_fragments import (
    CHANNEL_ROWS, CHANNEL_VALUE, COMPLETE, LABELED, TYPED_READINGS, USABLE, rate_sql,
)
from voltsift.schema import CHANNELS
from voltsift.session import materialize

LABEL_COLUMNS = ("meter_id", "ID", "score", "threshold", "prediction")

# SQL restating what each job returns, over the tables registered as views.
_LABELED = f"WITH {TYPED_READINGS}, {COMPLETE}, {USABLE}, {LABELED}"
LABEL_BY_CONTAMINATION_SQL = f"{_LABELED} SELECT meter_id, ID, score, threshold, prediction FROM labeled"
ANOMALY_RATE_SQL = f"""{_LABELED},
c AS (SELECT meter_id, count(*) AS scored, count(*) FILTER (WHERE prediction = 1.0) AS flagged
      FROM labeled GROUP BY meter_id)
SELECT meter_id, scored, flagged, {rate_sql("flagged", "scored")} AS anomaly_rate FROM c"""
SCORE_HISTOGRAM_SQL = f"""WITH {TYPED_READINGS}, {COMPLETE}, {USABLE},
r AS (SELECT meter_id, min(score) AS lo0, max(score) AS hi0 FROM usable GROUP BY meter_id),
g AS (SELECT meter_id, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
b AS (SELECT u.meter_id, CAST(least(floor((u.score - g.lo) / (g.hi - g.lo) * 10), 9) AS INTEGER) AS bin
      FROM usable u JOIN g USING (meter_id)),
c AS (SELECT meter_id, bin, count(*) AS count FROM b GROUP BY meter_id, bin),
frame AS (SELECT g.meter_id, g.lo, g.hi, CAST(i.range AS INTEGER) AS bin FROM g, range(10) i)
SELECT f.meter_id, f.bin, f.lo + f.bin * (f.hi - f.lo) / 10 AS bin_lo, f.lo + (f.bin + 1) * (f.hi - f.lo) / 10 AS bin_hi,
       coalesce(c.count, 0) AS count
FROM frame f LEFT JOIN c USING (meter_id, bin)"""
PREDICTION_COUNTS_SQL = f"{_LABELED} SELECT meter_id, prediction, count(*) AS count FROM labeled GROUP BY meter_id, prediction"
ANOMALY_TIMES_SQL = f"{_LABELED} SELECT meter_id, ID, ts, score FROM labeled WHERE prediction = 1.0"
ANOMALY_READINGS_SQL = f"""{_LABELED}
SELECT a.ID AS anomaly_ID, r.ID, r.meter_id, r.ts, a.score, r.global_active_power, r.sub_metering_1,
       r.sub_metering_2, r.sub_metering_3
FROM labeled a JOIN typed r ON r.meter_id = a.meter_id AND r.ts = a.ts WHERE a.prediction = 1.0"""
ANOMALY_TIMELINE_SQL = f"""{_LABELED}
SELECT meter_id, ID, ts, score, CASE WHEN prediction = 1.0 THEN score END AS marker FROM labeled"""
CHANNEL_ANOMALY_OVERLAY_SQL = f"""{_LABELED}, {CHANNEL_ROWS}
SELECT l.meter_id, l.ID, l.ts, c.channel, c.label, {CHANNEL_VALUE} AS value,
       CASE WHEN l.prediction = 1.0 THEN {CHANNEL_VALUE} END AS marker
FROM labeled l JOIN typed t USING (ID), channels c"""


def label_scores(scored: DataFrame, contamination=0.1, exact: bool = True) -> DataFrame:
    """Flag each meter's highest-scoring share of rows; adds threshold and prediction.

    Scores are read several times, so they are written to a table first.
    """
    scored = materialize(scored, "scores")
    ranks = group_k(scored, ["meter_id"], contamination)
    if exact:
        thresholds = kth_smallest(scored, ["meter_id"], "score", ranks)
    else:
        thresholds = approx_kth_smallest(scored, ["meter_id"], "score", ranks)
    return label_above(scored, thresholds, ["meter_id"], "score")


def label_by_contamination(spark: SparkSession, tables_dir: str, contamination=0.1) -> DataFrame:
    """Exact per-meter labels: flagged when the score is above the k-th smallest, k = n - floor(n*q)."""
    return label_scores(stand_in_scores(spark, tables_dir), contamination).select(*LABEL_COLUMNS)


def approx_label_by_contamination(spark: SparkSession, tables_dir: str, contamination=0.1) -> DataFrame:
    """Per-meter labels from an approximate threshold (rank within about 1% of k), in one sketch pass."""
    return label_scores(stand_in_scores(spark, tables_dir), contamination, exact=False).select(*LABEL_COLUMNS)


def _labeled(spark, tables_dir) -> DataFrame:
    return label_scores(stand_in_scores(spark, tables_dir))


def anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter: scored rows, flagged rows and the flagged share in percent to two decimals."""
    return reports.flag_counts(_labeled(spark, tables_dir), ["meter_id"])


def score_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Per meter, an equal-width histogram of scores with empty bins included."""
    return reports.score_histogram(stand_in_scores(spark, tables_dir), ["meter_id"], "score", bins)


def prediction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter, rows per prediction value."""
    return reports.prediction_counts(_labeled(spark, tables_dir))


def anomaly_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged readings with their reading time and score (matched by ID, so shared times never multiply)."""
    return _labeled(spark, tables_dir).where(F.col("prediction") == 1.0).select("meter_id", "ID", "ts", "score")


def anomaly_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each flagged reading, every reading of its meter at the same time, with four key channels.

    An equi-join on (meter_id, ts); readings sharing a flagged reading's time
    each give a row, the flagged reading itself included.
    """
    flagged = _labeled(spark, tables_dir).where(F.col("prediction") == 1.0).select(
        F.col("meter_id"), F.col("ts"), F.col("ID").alias("anomaly_ID"), "score"
    )
    base = cleaning.with_ts(readings(spark, tables_dir)).where(F.col("ts").isNotNull())
    side = base.select(
        "meter_id", "ts", "ID",
        *[as_double(c).alias(c) for c in ("global_active_power", "sub_metering_1", "sub_metering_2", "sub_metering_3")],
    )
    return side.join(flagged, ["meter_id", "ts"]).select(
        "anomaly_ID", "ID", "meter_id", "ts", "score",
        "global_active_power", "sub_metering_1", "sub_metering_2", "sub_metering_3",
    )


def anomaly_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored reading's score, with `marker` set to the score only where flagged."""
    return reports.timeline(_labeled(spark, tables_dir)).select("meter_id", "ID", "ts", "score", "marker")


def channel_anomaly_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's value for every scored reading, with `marker` on values of flagged readings."""
    usable = cleaning.usable_readings(readings(spark, tables_dir), keep=CHANNELS)
    scored = usable.withColumn("score", F.col("features")[0])
    return reports.channel_overlay(label_scores(scored))
