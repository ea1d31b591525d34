"""Jobs for those who run detectors: incidents to review, drift since training, and the faults a model can see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.features import as_double
from voltsift.operators import cleaning
from voltsift.operators.monitoring import distribution_drift, fault_counts, join_incidents
from voltsift.plans.detection import SPLIT_INSTANT, whole_table_estimator
from voltsift.plans.ingest import merge_reading_sources
from voltsift.plans.readings import readings
from voltsift.plans.sql_fragments import CHANNEL_ROWS, CHANNEL_VALUE, COMPLETE, TYPED_READINGS
from voltsift.schema import CHANNELS
from voltsift.session import materialize

# SQL restating what the job returns, over the tables registered as views.
MODEL_DRIFT_SQL = f"""WITH {TYPED_READINGS}, {COMPLETE}, {CHANNEL_ROWS},
f AS (SELECT meter_id, channel, ({CHANNEL_VALUE}) / s AS value,
  CASE WHEN ts >= TIMESTAMP '2023-07-01' THEN CAST(date_trunc('month', ts) AS DATE) END AS month
  FROM complete, channels WHERE s <> 0),
months AS (SELECT DISTINCT meter_id, month FROM f WHERE month IS NOT NULL),
both_sides AS (SELECT f.meter_id, channel, m.month, value, f.month IS NULL AS old
  FROM f JOIN months m ON m.meter_id = f.meter_id AND (f.month IS NULL OR f.month = m.month)),
ranked AS (SELECT *, count(*) FILTER (old) OVER upto AS o, count(*) FILTER (NOT old) OVER upto AS n,
    count(*) FILTER (old) OVER every AS trained_on, count(*) FILTER (NOT old) OVER every AS readings
  FROM both_sides WINDOW upto AS (PARTITION BY meter_id, channel, month ORDER BY value), every AS (PARTITION BY meter_id, channel, month))
SELECT meter_id, month, channel, trained_on, readings, max(abs(o / trained_on - n / readings)) AS drift
FROM ranked WHERE trained_on >= 2 GROUP BY ALL"""


def anomaly_incidents(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Incidents: successive flagged readings of a meter, detected over all three reading sources together.

    The merged readings are kept at `target`, and what could not be used at `<target>_quarantine`.
    """
    merged = merge_reading_sources(spark, tables_dir, target)
    place = F.when(F.col("source") == "stored", 0).when(F.col("source") == "upload", 1).otherwise(2)
    usable = materialize(cleaning.usable_readings(merged.withColumn("ID", F.col("source_id") * 3 + place)), "usable-merged")
    return join_incidents(whole_table_estimator().fit(usable).training_labels)


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's readings have drifted from those that each meter's fixed model was trained on."""
    usable = cleaning.usable_readings(readings(spark, tables_dir))
    month = F.when(F.col("ts") >= F.lit(SPLIT_INSTANT), F.to_date(F.date_trunc("month", "ts")))
    values = usable.select("meter_id", month.alias("month"), F.posexplode("features").alias("place", "value"))
    drift = distribution_drift(materialize(values, "shares"), ["meter_id", "place"], "month", "value").where("trained_on >= 2")
    return drift.select("meter_id", "month", F.get(F.array(*map(F.lit, CHANNELS)), F.col("place")).alias("channel"),
                        "trained_on", "readings", "drift")


def fault_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensor faults each meter's model flags: every fault is put into a copy of every usable reading."""
    typed = cleaning.with_ts(readings(spark, tables_dir)).withColumns({c: as_double(c) for c in CHANNELS})
    usable = materialize(cleaning.usable_readings(typed, keep=CHANNELS), "usable-measurements")
    return fault_counts(whole_table_estimator().fit(usable), CHANNELS)
