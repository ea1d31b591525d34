"""Report operators over readings and scored readings: counts, rates, histograms,
channel series, envelopes and the joins that place anomalies on timelines.

Aggregations are declared so that Spark combines them map-side; a meter with a
third of all rows still sends one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.functions.features import all_present, as_double
from voltsift.functions.rates import percent_two_decimals
from voltsift.operators.joins import join_small
from voltsift.schema import CHANNEL_LABELS, CHANNELS


def label_map():
    """Map column of channel name to display label."""
    pairs = []
    for c in CHANNELS:
        pairs += [F.lit(c), F.lit(CHANNEL_LABELS[c])]
    return F.create_map(*pairs)


def channel_series(df: DataFrame, keys: Sequence[str] = ("meter_id", "ID", "ts")) -> DataFrame:
    """One row per reading and channel: channel name, display label and value as double."""
    wide = df.select(*keys, *[as_double(c).alias(c) for c in CHANNELS])
    long = wide.unpivot(list(keys), list(CHANNELS), "channel", "value")
    return long.select(*keys, "channel", label_map()[F.col("channel")].alias("label"), "value")


def reading_counts(with_ts: DataFrame) -> DataFrame:
    """Rows and complete rows per meter and day (day null where ts is null)."""
    complete = F.col("ts").isNotNull() & all_present()
    return with_ts.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows")
    )


def envelope(df: DataFrame, by: Sequence[str], channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per group and channel: values counted, min - stddev_pop and max + stddev_pop.

    Aggregated wide (one partial row per group and task), then turned into one
    row per channel, instead of multiplying every reading by seven first.
    """
    aggs = []
    for c in channels:
        v = as_double(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.stddev_pop(v).alias(f"{c}__sd"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    per_channel = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("channel"),
                    F.col(f"{c}__n").alias("rows"),
                    (F.col(f"{c}__min") - F.col(f"{c}__sd")).alias("lo"),
                    (F.col(f"{c}__max") + F.col(f"{c}__sd")).alias("hi"),
                )
                for c in channels
            ]
        )
    ).alias("_e")
    return wide.select(*by, per_channel).select(*by, "_e.channel", "_e.rows", "_e.lo", "_e.hi")


def flag_counts(scored: DataFrame, by: Sequence[str], prediction: str = "prediction") -> DataFrame:
    """Per group: scored rows, flagged rows and the anomaly rate in percent (two decimals)."""
    return (
        scored.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col(prediction) == 1.0).alias("flagged"))
        .withColumn("anomaly_rate", percent_two_decimals("flagged", "scored"))
    )


def prediction_counts(scored: DataFrame, by: Sequence[str] = ("meter_id",), prediction: str = "prediction") -> DataFrame:
    """Rows per group and prediction value that occurs."""
    return scored.groupBy(*by, prediction).agg(F.count(F.lit(1)).alias("count"))


def score_histogram(
    scored: DataFrame, by: Sequence[str] = ("meter_id",), score: str = "score", bins: int = 10
) -> DataFrame:
    """Equal-width histogram of scores per group, empty bins included.

    lo and hi are the group's min and max (widened by 0.5 each way when
    equal); bin = min(floor((x - lo) / (hi - lo) * bins), bins - 1), so the
    maximum lands in the last bin. The per-group range is a small aggregate
    joined back on the group key; bin counts are a second map-side aggregate.
    """
    s = F.col(score)
    valid = scored.where(s.isNotNull())
    rng = valid.groupBy(*by).agg(F.min(s).alias("_lo0"), F.max(s).alias("_hi0"))
    rng = rng.select(
        *by,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    width = F.col("_hi") - F.col("_lo")
    binned = join_small(valid, rng, list(by)).select(
        *by,
        F.least(F.floor((s - F.col("_lo")) / width * bins), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    frame = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return frame.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("_lo") + F.col("bin") * (F.col("_hi") - F.col("_lo")) / bins).alias("bin_lo"),
        (F.col("_lo") + (F.col("bin") + 1) * (F.col("_hi") - F.col("_lo")) / bins).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def timeline(scored: DataFrame, score: str = "score", prediction: str = "prediction") -> DataFrame:
    """Every scored row with `marker` = score where flagged, else null."""
    return scored.withColumn("marker", F.when(F.col(prediction) == 1.0, F.col(score)))


def channel_overlay(scored_readings: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Each channel's value per scored reading, with `marker` = value where the reading is flagged."""
    series = channel_series(scored_readings, keys=("meter_id", "ID", "ts", prediction))
    return series.select(
        "meter_id", "ID", "ts", "channel", "label", "value",
        F.when(F.col(prediction) == 1.0, F.col("value")).alias("marker"),
    )
