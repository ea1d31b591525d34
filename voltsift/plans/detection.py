"""Anomaly detection jobs: fit isolation forests per meter and flag readings.

* latest and tail detection fit one forest per meter on a bounded selection
  (the latest 100 readings by time, or the last 100 by arrival);
* whole-table detection fits one forest per meter on all its usable readings
  through the estimator (sampled pools, node-table models, broadcast or
  chunked scoring, exact thresholds);
* model jobs train on the first half of the year and score later readings,
  save and reload models, and report training summaries.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsift.functions.rates import percent_two_decimals
from voltsift.operators import cleaning, reports, selection
from voltsift.operators.explanations import explain_flags
from voltsift.operators.forest import IsolationForest, IsolationForestModel, fit_forests, fit_score_groups
from voltsift.operators.preparation import UsableReadings
from voltsift.operators.retraining import fit_by_period
from voltsift.operators.thresholds import contamination_k
from voltsift.plans.readings import readings
from voltsift.schema import CHANNELS
from voltsift.session import materialize, read_table, scratch_path

DETECT_COLUMNS = ("meter_id", "ID", "ts", "features", "anomalyScore", "prediction")
# Start of the second half of 2023: models train on readings before it and score the rest.
SPLIT_INSTANT = dt.datetime(2023, 7, 1)


def detect_bounded(selected: DataFrame, contamination=0.1, max_depth: int | None = 4, seed: int = 42) -> DataFrame:
    """Fit and flag per meter on an already bounded selection of readings (with ts)."""
    usable = cleaning.with_features(selected).where(F.col("features").isNotNull())
    return fit_score_groups(usable, ["meter_id"], keep=("ts", "features"), contamination=contamination,
                            max_depth=max_depth, seed=seed).select(*DETECT_COLUMNS)


def detect_latest(spark: SparkSession, tables_dir: str, n: int | None = 100, contamination=0.1,
                  max_depth: int | None = 4, seed: int = 42) -> DataFrame:
    """Per meter, fit on the latest n usable readings (by ts, then ID) and flag the top share.

    The n latest rows with a valid time are chosen first, then unusable ones
    are dropped, so a meter may have fewer than n rows. With n unset, the
    whole table is used (see `detect_whole_table`).
    """
    if n is None:
        return _whole_table(readings(spark, tables_dir), contamination, max_depth, seed, keep_features=True)
    df = cleaning.with_ts(readings(spark, tables_dir))
    picked = selection.latest_n(df, n).drop("rank")
    return detect_bounded(picked, contamination, max_depth, seed)


def detect_tail(spark: SparkSession, tables_dir: str, n: int = 100, contamination=0.25,
                max_depth: int | None = 4, seed: int = 42) -> DataFrame:
    """Per meter, fit on the last n readings by arrival (ID), keeping the usable ones, at contamination 0.25."""
    df = cleaning.with_ts(readings(spark, tables_dir))
    picked = selection.tail_n(df, n).drop("rank")
    return detect_bounded(picked, contamination, max_depth, seed)


def whole_table_estimator(contamination=0.1, max_depth: int | None = 4, seed: int = 42) -> IsolationForest:
    """The per-meter estimator used by the whole-table and model jobs."""
    return IsolationForest(groupCols=["meter_id"], featuresCol="features", idCol="ID", numTrees=100,
                           maxSamples=256, maxDepth=-1 if max_depth is None else max_depth,
                           contamination=contamination, seed=seed)


def usable_table(df: DataFrame) -> DataFrame:
    """Usable readings (meter, ID, ts, features), written once for the several passes of a fit."""
    return materialize(cleaning.usable_readings(df), "usable")


def _whole_table(df: DataFrame, contamination, max_depth, seed, keep_features=False) -> DataFrame:
    scored = whole_table_estimator(contamination, max_depth, seed).fit(usable_table(df)).training_labels
    out = scored.select(
        "meter_id", "ID", "ts", *(["features"] if keep_features else []),
        F.coalesce(F.col("anomalyScore"), F.lit(0.5)).alias("anomalyScore"),
        F.coalesce(F.col("prediction"), F.lit(0.0)).alias("prediction"),
    )
    return out


def detect_whole_table(spark: SparkSession, tables_dir: str, contamination=0.1, max_depth: int | None = 4,
                       seed: int = 42) -> DataFrame:
    """Per meter, fit one forest on all usable readings and score and flag every one of them.

    Meters with a single usable reading score 0.5 and are not flagged.
    """
    return _whole_table(readings(spark, tables_dir), contamination, max_depth, seed)


def fit_forest(spark: SparkSession, tables_dir: str, max_depth: int | None = 4, seed: int = 42) -> DataFrame:
    """The trees of each meter's forest as a node table (meters with fewer than two usable readings give none)."""
    usable = cleaning.usable_readings(readings(spark, tables_dir))
    return fit_forests(usable, ["meter_id"], max_depth=max_depth, seed=seed)


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fitted meter model: rows trained on and rows it flagged."""
    usable = usable_table(readings(spark, tables_dir))
    model = whole_table_estimator().fit(usable)
    return model.summary.select("meter_id", F.col("num_rows").cast("long"), F.col("num_anomalies").cast("long"))


def _model_path(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, "models", f"{name}-{uuid.uuid4().hex}")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit per-meter models, save them, load them back, and score with both copies side by side."""
    usable = usable_table(readings(spark, tables_dir))
    model = whole_table_estimator().fit(usable)
    path = _model_path(spark, "roundtrip")
    model.save(path)
    loaded = IsolationForestModel.load(path)
    first = model.transform(usable).where(F.col("prediction").isNotNull()).select(
        "meter_id", "ID", "anomalyScore", "prediction")
    again = loaded.transform(usable).where(F.col("prediction").isNotNull()).select(
        "meter_id", "ID", F.col("anomalyScore").alias("anomalyScore_loaded"),
        F.col("prediction").alias("prediction_loaded"))
    return first.join(again, ["meter_id", "ID"])


def estimator_roundtrip(spark: SparkSession, tables_dir: str, contamination=0.25) -> DataFrame:
    """Fit and score with the detector as it is, and with a workflow that was saved and loaded before and after its fit.

    The workflow prepares the stored readings and fits a detector that was
    itself saved alone and loaded. Both scores and predictions of every usable
    reading come side by side; meters with one usable reading have no model.
    """
    df = readings(spark, tables_dir)
    detector = whole_table_estimator(contamination)
    direct = detector.fit(usable_table(df)).training_labels.where(F.col("prediction").isNotNull())

    paths = [_model_path(spark, name) for name in ("detector", "workflow", "fitted-workflow")]
    detector.save(paths[0])
    Pipeline(stages=[UsableReadings(), IsolationForest.load(paths[0])]).save(paths[1])
    Pipeline.load(paths[1]).fit(df).save(paths[2])
    again = PipelineModel.load(paths[2]).transform(df)
    return direct.select("meter_id", "ID", "anomalyScore", "prediction").join(again.select(
        "meter_id", "ID", F.col("anomalyScore").alias("anomalyScore_loaded"),
        F.col("prediction").alias("prediction_loaded")), ["meter_id", "ID"])


def explain_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each reading that whole-table detection flags, how far each measurement channel accounts for its score.

    Each channel's share of the reading is replaced by the meter's median share
    and the reading is scored again; the channel whose replacement lowers the
    score most is the main cause (cause_rank 1).
    """
    model = whole_table_estimator().fit(usable_table(readings(spark, tables_dir)))
    return explain_flags(model, CHANNELS).select("meter_id", "ID", "ts", "channel", "feature", "usual", "anomalyScore",
                                                 "score_without", "cause_rank")


def weekly_retrain_scoring(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Score each week's readings (Monday to Sunday) with a model of their meter fitted to all its readings before that week.

    All weekly models and their thresholds are stored at `path` and loaded from
    there for scoring. Readings of weeks with fewer than two earlier ones are left out.
    """
    usable = materialize(cleaning.usable_readings(readings(spark, tables_dir)).withColumn(
        "week", F.to_date(F.date_trunc("week", "ts"))), "usable-weeks")
    path = path or _model_path(spark, "weekly")
    fit_by_period(usable, whole_table_estimator(), "week").save(path)
    scored = IsolationForestModel.load(path).transform(usable).where(F.col("threshold").isNotNull())
    return scored.select("meter_id", "ID", "week", "ts", "trained_on", "anomalyScore", "threshold", "prediction")


def train_first_half(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Fit each meter's model on its usable readings before 2023-07-01 and store it; returns the path."""
    usable = usable_table(readings(spark, tables_dir))
    train = usable.where(F.col("ts") < F.lit(SPLIT_INSTANT))
    model = whole_table_estimator().fit(train)
    path = path or _model_path(spark, "first-half")
    model.save(path)
    return path


def score_later(model: IsolationForestModel, usable: DataFrame) -> DataFrame:
    """Score usable readings on or after 2023-07-01 with a stored model; meters without a model are left out."""
    later = usable.where(F.col("ts") >= F.lit(SPLIT_INSTANT))
    scored = model.transform(later).where(F.col("threshold").isNotNull())
    return scored.select("meter_id", "ID", "ts", "anomalyScore", "threshold", "prediction")


def score_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train per meter on the first half of 2023, store the models, and score later readings with them."""
    path = train_first_half(spark, tables_dir)
    model = IsolationForestModel.load(path)
    return score_later(model, cleaning.usable_readings(readings(spark, tables_dir)))


def contamination_sweep(spark: SparkSession, tables_dir: str, levels=("0.1", "0.25", "0.3", "auto")) -> DataFrame:
    """From one latest-100 fit per meter, how many readings each contamination level flags.

    Levels are numeric shares or 'auto' (fixed threshold 0.5). A meter's
    scores are at most 100, so their sorted list is a bounded aggregate.
    """
    scored = detect_latest(spark, tables_dir)
    per_meter = scored.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("scored"), F.sort_array(F.collect_list("anomalyScore")).alias("_s")
    )
    rows = []
    for level in levels:
        if level == "auto":
            thr = F.lit(0.5)
        else:
            k = contamination_k(F.col("scored"), level)
            thr = F.element_at("_s", k.cast("int"))
        flagged = F.size(F.filter("_s", lambda x: x > thr))
        rows.append(F.struct(F.lit(level).alias("level"), flagged.cast("long").alias("flagged")))
    return per_meter.select("meter_id", "scored", F.explode(F.array(*rows)).alias("_l")).select(
        "meter_id", "_l.level", "scored", "_l.flagged")


def batch_anomaly_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-meter summary of latest-100 detection, writing its companion report tables.

    Writes flagged readings (ID, ts, score), a ten-bin score histogram per
    meter and row counts per prediction under `out_dir`, then returns the
    per-meter counts and anomaly rate.
    """
    scored = detect_latest(spark, tables_dir).cache()
    out_dir = out_dir or scratch_path(spark, "reports", f"batch-{uuid.uuid4().hex}")
    scored.where(F.col("prediction") == 1.0).select("meter_id", "ID", "ts", F.col("anomalyScore").alias("score")) \
        .write.mode("overwrite").parquet(f"{out_dir}/flagged")
    reports.score_histogram(scored, ["meter_id"], "anomalyScore").write.mode("overwrite").parquet(f"{out_dir}/histogram")
    reports.prediction_counts(scored).write.mode("overwrite").parquet(f"{out_dir}/prediction_counts")
    summary = reports.flag_counts(scored, ["meter_id"])
    summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return spark.read.parquet(f"{out_dir}/summary")


def embedding_outlier_scores(spark: SparkSession, tables_dir: str, contamination=0.1, seed: int = 42) -> DataFrame:
    """One forest over all complete embedding vectors (not normalised), depth limit ceil(log2 psi)."""
    emb = read_table(spark, tables_dir, "embeddings")
    vec = F.col("embedding").cast("array<double>")
    complete = emb.where(vec.isNotNull() & (F.size(F.filter(vec, lambda x: x.isNull())) == 0))
    data = complete.select("vec_id", vec.alias("features"))
    est = IsolationForest(groupCols=[], featuresCol="features", idCol="vec_id", maxDepth=-1,
                          contamination=contamination, seed=seed)
    model = est.fit(data)
    return model.transform(data).select("vec_id", "anomalyScore", "prediction")


def daily_anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day: readings scored and flagged by whole-table detection, and the rate."""
    rows = detect_whole_table(spark, tables_dir).withColumn("day", F.to_date("ts"))
    return reports.flag_counts(rows, ["meter_id", "day"])


def substation_anomaly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table detection rolled up to substations through the meter registry.

    Rows are first counted per meter (one row per meter), and only that small
    table is joined to the registry; readings of unregistered meters form one
    row with a null substation.
    """
    per_meter = detect_whole_table(spark, tables_dir).groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("scored"), F.count_if(F.col("prediction") == 1.0).alias("flagged")
    )
    meters = read_table(spark, tables_dir, "meters").select("meter_id", "substation_id")
    subs = read_table(spark, tables_dir, "substations").select("substation_id", "substation_name")
    placed = per_meter.join(meters, "meter_id", "left").join(subs, "substation_id", "left")
    out = placed.groupBy("substation_id", "substation_name").agg(
        F.countDistinct("meter_id").alias("meters"),
        F.sum("scored").cast("long").alias("scored"),
        F.sum("flagged").cast("long").alias("flagged"),
    )
    return out.withColumn("anomaly_rate", percent_two_decimals("flagged", "scored")).select(
        F.col("substation_id").cast("int"), "substation_name", "meters", "scored", "flagged", "anomaly_rate")
