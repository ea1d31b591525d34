"""Why a row was flagged: its score with one feature at a time set to what is usual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsift.operators.forest import IsolationForestModel
from voltsift.operators.joins import join_small
from voltsift.operators.medians import middle_values


def usual_features(rows: DataFrame, by: Sequence[str], features: str = "features") -> DataFrame:
    """Per group `usual`: the exact median of each feature over all its rows."""
    single = rows.select(*by, F.posexplode(features).alias("place", "value"))
    middle = middle_values(single, [*by, "place"], "value")
    pairs = F.sort_array(F.collect_list(F.struct("place", ((F.col("low") + F.col("high")) / 2).alias("value"))))
    return middle.groupBy(*by).agg(F.transform(pairs, lambda p: p["value"]).alias("usual"))


def explain_flags(model: IsolationForestModel, names: Sequence[str]) -> DataFrame:
    """For each row that the model flagged in its training, one row per feature.

    channel is the feature's name, feature its value, usual the group's median,
    and score_without the score that the row has with the usual value in its
    place. cause_rank orders a row's features by score_without: 1 explains the
    flag best; ties follow `names`. Other training columns stay.
    """
    by, features, score, prediction = (model.getOrDefault(p) for p in (
        model.groupCols, model.featuresCol, model.scoreCol, model.predictionCol))
    id_col = model.getOrDefault(model.idCol)
    labels = model.training_labels
    flagged = labels.where(F.col(prediction) == 1.0).drop("threshold", prediction)
    others = [c for c in flagged.columns if c not in (features, score)]
    wide = join_small(flagged, usual_features(labels, by, features).withColumnRenamed("usual", "_usual"), by)
    place = F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1)))
    single = wide.withColumn("place", place).select(
        *others, "place", F.col(score).alias("given"), F.get(features, F.col("place")).alias("feature"),
        F.get("_usual", F.col("place")).alias("usual"),
        F.transform(features, lambda x, i: F.when(i == F.col("place"), F.get("_usual", i)).otherwise(x)).alias(features))
    best = Window.partitionBy(*by, id_col).orderBy("score_without", "place")
    return model.transform(single).withColumnRenamed(score, "score_without").select(
        *others, F.get(F.array(*map(F.lit, names)), F.col("place")).alias("channel"), "feature", "usual",
        F.col("given").alias(score), "score_without", F.row_number().over(best).alias("cause_rank"))
