"""Mixing sources of documents to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltsift.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are dealt by hash into this many parts, and one of these once more.
PARTS = 4096


def word_count(text_col: str = "text") -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def _part(id_col: str, level: int, seed: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(F.lit(seed), F.col(id_col)), 12 * level), F.lit(PARTS)).cast("int")


def source_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add `target` to rows of (source, source_size, weight) so that targets sum to `total`.

    Water-filling: shares follow the weights, a source whose share exceeds
    `max_epochs` times its size is held there, and what it can't take goes to
    the others by weight, until none is above. Each round reads two sums. If all
    sources together can't hold `total`, each gives its most.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    level, before = 0.0, -1.0
    while level != before:
        full = weight * F.lit(level) >= cap
        held, free = sources.agg(F.sum(F.when(full & (level > 0), cap).otherwise(0.0)),
                                 F.sum(F.when(full & (level > 0), 0.0).otherwise(weight.cast("double")))).first()
        before, level = level, max(level, (total - (held or 0.0)) / free if free else level)
    return sources.withColumn("target", F.when(weight > 0, F.least(cap, weight * F.lit(level))).otherwise(0.0))


def plan_mix(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0,
             seed: int = 17) -> DataFrame:
    """How often each source's documents are taken.

    `sizes` has doc_id, source and size; `weights` has source and weight (a
    source without one isn't taken). The mix holds `share` times all sizes. A
    source's documents are all taken `whole` times, and once more those whose
    hash lies below a cut that fills the rest of the target: the cut is found by
    summing sizes over 4,096 hash parts, then over 4,096 parts of the part that
    crosses the target, so no source is sorted or gathered, however large.

    Returns source, source_size, target, whole, cut, fine_cut. Nulls are a source of their own.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("named"), "weight")
    per_source = materialize(
        per_source.join(named, F.col("source").eqNullSafe(F.col("named")), "left")
        .select("source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")), "source-sizes")
    total = share * (per_source.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(per_source, total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("whole", F.floor(epochs + 1e-9).cast("int"))
               .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size"))))

    first = _crossing(sizes.withColumn("part", _part("doc_id", 0, seed)), targets.select("source", "rest"))
    plan = _null_safe(targets, first.select("source", F.col("part").alias("cut"), F.col("left").alias("remaining")))
    inner = _null_safe(sizes.withColumn("outer", _part("doc_id", 0, seed)), plan.select("source", "cut"))
    inner = inner.where("outer = cut").withColumn("part", _part("doc_id", 1, seed))
    second = _crossing(inner, plan.select("source", F.col("remaining").alias("rest")))
    # The part that crosses the target is taken if that leaves the sum nearer to it.
    fine = second.select("source", (F.col("part") + (F.col("left") * 2 >= F.col("size")).cast("int")).alias("fine_cut"))
    return materialize(_null_safe(plan, fine).select(
        "source", "source_size", "target", "whole", F.coalesce("cut", F.lit(PARTS)).alias("cut"),
        F.coalesce("fine_cut", F.lit(0)).alias("fine_cut")), "mix-plan")


def _null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on source, in which null matches null."""
    right = right.withColumnRenamed("source", "joined_source")
    return left.join(right, left["source"].eqNullSafe(right["joined_source"]), "left").drop("joined_source")


def _crossing(rows: DataFrame, rests: DataFrame) -> DataFrame:
    """For each source the hash part in which the running size passes `rest`, its size, and what is left before it."""
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("part"))
    ranked = _null_safe(parts.withColumn("until", running), rests)
    return (ranked.where((F.col("until") > F.col("rest")) & (F.col("until") - F.col("size") <= F.col("rest")))
            .select("source", "part", "size", (F.col("rest") - F.col("until") + F.col("size")).alias("left")))


def with_copies(rows: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                seed: int = 17) -> DataFrame:
    """Add to each row its source's plan under `mix` and how often the mix takes it under `mix_copies`."""
    outer, inner = _part(id_col, 0, seed), _part(id_col, 1, seed)
    mix = plan.select(F.struct(*plan.columns).alias("mix"))
    more = (outer < F.col("mix.cut")) | ((outer == F.col("mix.cut")) & (inner < F.col("mix.fine_cut")))
    rest = F.col("mix.target") > F.col("mix.whole") * F.col("mix.source_size")
    return (rows.join(mix, F.col(source_col).eqNullSafe(F.col("mix.source")), "left")
            .withColumn("mix_copies", F.coalesce(F.col("mix.whole") + (more & rest).cast("int"), F.lit(0))))


def cycled_weights(sources: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights that repeat over the distinct sources in the order of their code points, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(w) for w in cycle])
    return sources.select("source").distinct().select(
        "source", F.element_at(weights, (F.pmod(place, F.lit(len(cycle))) + 1).cast("int")).alias("weight"))


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """doc_id, source and word count of every document, written once for the passes that follow."""
    return materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                                   word_count(text_col).alias("size")), "document-sizes")


def mix_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The mixed documents with all their columns: each row as often as the mix takes it.

    Texts are not shuffled; only one row for each source is joined to them. An
    empty table stays empty, and documents without a word follow their source.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, cycled_weights(sizes), share, max_epochs)
    # The columns travel as one, so that none can clash.
    rows = docs.select("doc_id", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    taken = with_copies(rows, plan).where("mix_copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "mix_copies"))).select("row.*")


def source_mix(spark, tables_dir: str) -> DataFrame:
    """What a mix of 150% of all words takes of every document: doc_id, size, source_size, target, taken."""
    sizes = document_sizes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    plan = plan_mix(sizes, cycled_weights(sizes))
    return with_copies(sizes, plan).select(
        "doc_id", "size", F.col("mix.source_size").alias("source_size"), F.col("mix.target").alias("target"),
        (F.col("mix_copies") * F.col("size")).alias("taken"))
