"""What to watch while detectors are in use: incidents, drift of the readings, and faults a model can see."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.operators.forest import IsolationForestModel, forest_scores, map_with_forests
from voltsift.operators.joins import join_small
from voltsift.operators.running import running_total
from voltsift.session import materialize

# Values are dealt into parts of this width before they are ranked; it affects speed alone.
PARTS_OF_ONE = 4096


def join_incidents(labels: DataFrame) -> DataFrame:
    """Runs of successive flagged readings: meter_id, started_at, ended_at, readings, peak_score.

    `labels` holds meter_id, ts (one row each), anomalyScore and prediction.
    Flagged readings with equally many calm ones before them belong together.
    """
    days = labels.select("meter_id", "ts", "anomalyScore", F.to_date("ts").alias("day"), (F.col("prediction") == 1.0).alias("flagged"))
    days = days.withColumn("_calm", F.when(F.col("flagged"), 0).otherwise(1))
    flagged = running_total(days, ["meter_id"], "day", "ts", "_calm", "_before_it").where("flagged")
    return flagged.groupBy("meter_id", "_before_it").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count(F.lit(1)).alias("readings"),
        F.max("anomalyScore").alias("peak_score")).drop("_before_it")


def distribution_drift(values: DataFrame, by: Sequence[str], period: str, value: str) -> DataFrame:
    """How far each period's values lie from the reference values of their group, which have no period.

    by, period, trained_on, readings, and drift: the greatest difference between
    the shares of reference and period values at or below any number (the
    two-sample Kolmogorov-Smirnov statistic). Groups without reference values give no rows.
    Equal values are counted before anything is ranked. Counts and ranks are read several times, so both are written to tables.
    """
    by = list(by)
    counts = values.groupBy(*by, period, (F.col(value) + F.lit(0.0)).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumns({"_part": F.floor(F.col("_value") * PARTS_OF_ONE),
                                 "_reference": F.when(F.col(period).isNull(), F.col("_n")).otherwise(0)})
    counts = materialize(counts, "value-counts")
    ranked = running_total(counts, by, "_part", "_value", "_reference", "_upto")
    # The difference is greatest at a value of the period, or just below one.
    at_value = counts.where(F.col(period).isNull()).select(*by, "_value", F.col("_n").alias("_here"))
    of_period = ranked.where(F.col(period).isNotNull()).join(at_value, [*by, "_value"], "left")
    of_period = materialize(of_period, "value-ranks")
    of_period = running_total(of_period, [*by, period], "_part", "_value", "_n", "_own_upto")
    sizes = counts.groupBy(*by).agg(F.sum("_reference").alias("trained_on")).where("trained_on > 0")
    own_sizes = counts.where(F.col(period).isNotNull()).groupBy(*by, period).agg(F.sum("_n").alias("readings"))
    all_sizes = own_sizes.join(sizes, by)
    rows = join_small(of_period, all_sizes, [*by, period])
    here = F.coalesce("_here", F.lit(0))
    at = F.abs(F.col("_upto") / F.col("trained_on") - F.col("_own_upto") / F.col("readings"))
    below = F.abs((F.col("_upto") - here) / F.col("trained_on") - (F.col("_own_upto") - F.col("_n")) / F.col("readings"))
    return rows.groupBy(*by, period, "trained_on", "readings").agg(F.max(F.greatest(at, below)).alias("drift"))


# What each fault multiplies a measurement by.
FAULTS = {"spike": 10.0, "zero": 0.0}


def fault_counts(model: IsolationForestModel, channels: Sequence[str]) -> DataFrame:
    """How many readings the model flags once a sensor fault is put into them, for each measurement and fault.

    A spike multiplies the measurement by 10, a zero replaces it by 0. The
    model's training rows must hold the `channels`; its groups, threshold and trees
    stay as they are. Copies that sum to 0 are not scored. Columns: the groups,
    channel, fault, scored, flagged_before, flagged, and caught (not flagged before).

    Copies are made, scored and counted where a reading meets its trees, so none is ever stored or moved.
    """
    by, prediction = model.getOrDefault(model.groupCols), model.getOrDefault(model.predictionCol)
    num_trees = model.getOrDefault(model.numTrees)
    rows = model.training_labels.where(F.col(prediction).isNotNull()).select(
        *by, model.getOrDefault(model.idCol), (F.col(prediction) == 1.0).alias("_before"), "threshold", *channels)
    counted = ["scored", "flagged_before", "flagged", "caught"]
    schema = T.StructType([*[rows.schema[c] for c in by], T.StructField("channel", T.StringType()), T.StructField("fault", T.StringType()),
                           *[T.StructField(c, T.LongType()) for c in counted]])

    def count(rows: pa.Table, forest: dict | None) -> pa.Table:
        before, threshold = (rows[c].to_numpy() for c in ("_before", "threshold"))
        values = np.column_stack([rows[c].to_numpy() for c in channels])
        out = []
        for place, channel in enumerate(channels) if rows.num_rows else ():
            for fault, factor in FAULTS.items():
                copies = values.copy()
                copies[:, place] *= factor
                total = np.add.accumulate(copies, axis=1)[:, -1]  # left to right, as features are made
                kept = total != 0
                flagged = forest_scores(copies[kept] / total[kept, None], forest, num_trees) > threshold[kept]
                out.append((channel, fault, kept.sum(), before[kept].sum(), flagged.sum(), (flagged & ~before[kept]).sum()))
        columns = list(zip(*out)) or [[]] * 6
        group = rows.select(by).take(pa.array([0] * len(out), pa.int64()))
        return pa.table([*group.columns, *[pa.array(c, pa.string()) for c in columns[:2]],
                         *[pa.array(c, pa.int64()) for c in columns[2:]]], names=schema.names)

    found = map_with_forests(rows, model.nodes, by, count, schema, num_trees)
    return found.groupBy(*by, "channel", "fault").agg(*[F.sum(c).alias(c) for c in counted])
