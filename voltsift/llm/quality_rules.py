"""Quality rules whose thresholds adapt to each language and source.

Every document gets counts of symbols, repeated lines and repeated phrases. Of
their shares, mergeable quantile sketches are kept per language and source; a
document fails if one of its shares lies far outside the middle half of its own group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, id_type, map_texts
from voltsift.session import materialize

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_WORDS = 50
# How many times the width of the middle half a share may lie beyond it.
REACH = 6.0
# Documents a group needs for thresholds of its own; smaller groups use those of their language, then of all.
GROUP_ROWS = 200
# Each measure and the least width its middle half counts as having.
MEASURES = {"symbol_share": 0.01, "dup_line_share": 0.05, "repeat_share": 0.05, "word_length": 0.5}


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text, the first occurrence included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    hit = np.zeros(len(ids), bool)
    for k in range(3):
        hit[k:len(ids) - 2 + k] |= count[window] > 1
    return int(hit.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and lines with a word."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines))


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """The counts of every document with its language and source; zeros for null texts."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

    def start():
        def work(rows: pa.RecordBatch) -> dict:
            counts = np.array([text_counts(t) for t in rows.column("text").to_pylist()], np.int64).T
            return {**{c: rows.column(c) for c in ("doc_id", "lang", "source")}, **dict(zip(names, counts))}
        return work

    rows = documents(docs, id_col, text_col, F.col(lang_col).cast("string").alias("lang"),
                     F.col(source_col).cast("string").alias("source"))
    return map_texts(rows, start, f"doc_id {id_type(docs, id_col)}, lang string, source string, "
                     + ", ".join(f"{n} long" for n in names))


def _bounds(groups: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """For each group of sketches its size and, for each measure, the fence beyond its middle half."""
    fences = []
    for name, least in MEASURES.items():
        low, high = (F.expr(f"kll_sketch_get_quantile_double({name}, {q}D)") for q in (0.25, 0.75))
        width = F.greatest(high - low, F.lit(least))
        fences += [(low - reach * width).alias(f"{name}_low"), (high + reach * width).alias(f"{name}_high")]
    return groups.select(*keys, F.expr("kll_sketch_get_n_double(word_length)").alias("rows"), F.struct(*fences).alias("fence"))


def apply_rules(counts: DataFrame, reach: float = REACH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Add base_failed and kept to documents with counts.

    The base rules are fixed: fewer than 50 words, or over half of the words in
    repeated windows. The others compare a document with its language and
    source. Sketches of small groups are merged upwards: to their language, and
    to all documents. Nulls in language or source are groups of their own.
    """
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    rows = counts.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"), "word_length": share("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))})
    groups = rows.groupBy("lang", "source").agg(*[F.expr(f"kll_sketch_agg_double({m})").alias(m) for m in MEASURES])
    groups = materialize(groups, "quality-sketches")
    merged = [F.expr(f"kll_merge_agg_double({m})").alias(m) for m in MEASURES]
    own = _bounds(groups, ["lang", "source"], reach)
    of_lang = _bounds(groups.groupBy("lang").agg(*merged), ["lang"], reach).select(
        F.col("lang").alias("of"), F.col("rows").alias("lang_rows"), F.col("fence").alias("lang_fence"))
    of_all = _bounds(groups.agg(*merged), [], reach).select(F.col("fence").alias("all_fence"))
    bounds = own.join(of_lang, F.col("lang").eqNullSafe(F.col("of")), "left").join(F.broadcast(of_all)).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        F.when(F.col("rows") >= group_rows, F.col("fence")).when(F.col("lang_rows") >= group_rows, F.col("lang_fence"))
        .otherwise(F.col("all_fence")).alias("fence"))
    within = F.lit(True)
    for m in MEASURES:
        within = within & F.col(m).between(F.col(f"fence.{m}_low"), F.col(f"fence.{m}_high"))
    return (rows.join(bounds, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
                      "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
            .drop("of_lang", "of_source"))


def quality_verdicts(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = materialize(document_counts(spark.read.parquet(f"{tables_dir}/documents.parquet")), "quality-counts")
    return apply_rules(counts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")
