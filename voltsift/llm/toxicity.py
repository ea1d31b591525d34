"""Toxicity scores from a weighted lexicon, matched in one pass over folded text.

Folding undoes disguises (letters of other alphabets that look Latin, digits
and signs that stand for letters, wide and ornamental letters, stacked accents,
invisible characters, letters set apart by signs). Accents that belong to a
letter of some language stay: without them, harmless words would fall together. The lexicon holds word beginnings and whole
words that mark toxic documents, each weighted by its log odds; phrases in which
such a word is harmless are exceptions. All are matched by one Aho-Corasick
automaton. The summed weight and the same sum over the text's length give the score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, map_texts, slices, unwrap_rows, wrap_rows
from voltsift.llm.labelled import fitting_sample, is_held_out
from voltsift.llm.logistic import fit_logistic

# Letters that look like a Latin letter, and digits and signs that replace one.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d",
    "α": "a", "ε": "e", "ι": "i", "ο": "o", "ρ": "p", "υ": "u", "ν": "v", "κ": "k", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
FOLD = str.maketrans(LOOKALIKES)
# Accents that form no letter with the one before, and characters without width.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
# Single letters with one sign between each and the next, as in "w.o.r.d".
APART = re.compile(r"[.*_-][^\W_][.*_-]")
SET_APART = re.compile(r"(?<![^\W_])[^\W_](?:[.*_-][^\W_]){2,}(?![^\W_])")
WORD = re.compile(r"[^\W_]+")
SHORTEST, LONGEST = 4, 8
ROWS_PER_CLASS = 10_000
TERMS_KEPT = 5_000
# Natural log of how many times likelier a term must be in toxic documents.
LEAST_ODDS = 2.5


def folded_words(text: str | None) -> list[str]:
    """Lower-case words of a text with its disguises undone."""
    text = text or ""
    if not text.isascii():
        text = UNSEEN.sub("", unicodedata.normalize("NFKC", text))
    if APART.search(text):
        text = SET_APART.sub(lambda m: m[0][::2], text)
    return WORD.findall(text.lower().translate(FOLD))


def terms(word: str) -> list[str]:
    """The lexicon entries that could stand for a word: its beginnings, and the whole word closed by a space."""
    return [" " + word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [f" {word} "]


@dataclass
class ToxicityModel:
    """Lexicon weights, exception phrases (pairs of folded words) and the weights of the final score."""

    lexicon: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    weights: tuple[float, ...] = (1.0, 1.0, -2.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(term, weight)
        for phrase in self.exceptions:
            found.add_word("".join(f" {w} " for w in phrase.split(" ")), 0.0)
        if not len(found):
            found.add_word("\0", 0.0)
        found.make_automaton()
        return found

    def features(self, automaton, text: str | None) -> tuple[float, float]:
        """Total weight found, and the same for each hundred words, both on a log scale."""
        words = folded_words(text)
        # Every word stands between spaces of its own, so that neighbouring entries don't share one.
        total = sum(w for _, w in automaton.iter_long(" " + "  ".join(words) + " ")) if words else 0.0
        return math.log1p(total), math.log1p(100 * total / max(len(words), 20))

    def score(self, features: np.ndarray) -> np.ndarray:
        z = features @ np.array(self.weights[:-1]) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _term_counts(sample: DataFrame, only: list[str] | None = None) -> DataFrame:
    """In how many toxic and harmless documents each term occurs (`only`: count no others)."""
    wanted = None if only is None else frozenset(only)

    def start():
        def work(rows: pa.RecordBatch) -> dict:
            counts: dict[str, list[int]] = {}
            for text, label in zip(rows.column("text").to_pylist(), rows.column("label").to_pylist()):
                for t in {t for w in set(folded_words(text)) for t in terms(w)}:
                    if wanted is None or t in wanted:
                        counts.setdefault(t, [0, 0])[label] += 1
            return {"term": list(counts), "harmless": [c[0] for c in counts.values()],
                    "toxic": [c[1] for c in counts.values()]}
        return work

    parts = map_texts(sample.select("text", "label"), start, "term string, harmless long, toxic long")
    return parts.groupBy("term").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))


def _in_varied_places(sample: DataFrame, odds: dict[str, float], enough: int) -> dict[str, float]:
    """The terms that stand between `enough` different pairs of words, counting one place in each toxic document."""
    def start():
        def work(rows: pa.RecordBatch) -> dict:
            places = set()
            for text in rows.column("text").to_pylist():
                words, seen = folded_words(text), set()
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    if word not in seen:
                        seen.add(word)
                        new = {t for t in terms(word) if t in odds and t not in seen}
                        seen |= new
                        places |= {(t, f"{before} {after}") for t in new}
            return {"term": [t for t, _ in places], "place": [x for _, x in places]}
        return work

    places = map_texts(sample.where("label = 1").select("text"), start, "term string, place string")
    varied = places.groupBy("term").agg(F.countDistinct("place").alias("n")).where(F.col("n") >= enough).collect()
    return {r["term"]: odds[r["term"]] for r in varied}


def _lexicon(odds: dict[str, float]) -> dict[str, float]:
    """Of a word's beginnings the shortest that says as much as the longer ones."""
    kept: dict[str, float] = {}
    for term in sorted(odds, key=lambda t: (len(t), t)):
        if not any(kept.get(term[:n], 0) >= odds[term] - 1 for n in range(SHORTEST + 1, len(term))):
            kept[term] = odds[term]
    return kept


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rows_per_class: int = ROWS_PER_CLASS, terms_kept: int = TERMS_KEPT) -> ToxicityModel:
    """Learn lexicon, exceptions and score weights from labelled documents that are not held out.

    Fits on at most `rows_per_class` documents of each class, and keeps the `terms_kept` strongest entries of the lexicon
    and as many of the commonest exceptions. A term needs to
    occur in 0.5% of the toxic ones, each time between other words, so a group
    of near copies can't coin one. Without labelled documents of both classes the lexicon is empty and every score is low.
    """
    sample = fitting_sample(docs, labels, "toxic", rows_per_class, id_col, text_col)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    harmless, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not harmless or not toxic:
        return ToxicityModel({})
    enough = max(6, math.ceil(0.005 * toxic))
    common = _term_counts(sample.where("label = 1")).where(F.col("toxic") >= enough).select("term").collect()
    counted = _term_counts(sample, [r["term"] for r in common]).collect()
    odds = {r["term"]: math.log((r["toxic"] + 0.5) / (toxic + 1)) - math.log((r["harmless"] + 0.5) / (harmless + 1))
            for r in counted}
    lexicon = _lexicon(_in_varied_places(sample, {t: w for t, w in odds.items() if w >= LEAST_ODDS}, enough))
    lexicon = dict(sorted(lexicon.items(), key=lambda x: (-x[1], x[0]))[:terms_kept])
    model = ToxicityModel(lexicon)
    if not lexicon:  # nothing to tell the classes apart: every score is low
        return model
    model.exceptions = _exceptions(sample, model, terms_kept)
    points = _features(sample, model, "label").select("label", "total", "density").toPandas()
    x, y = points[["total", "density"]].to_numpy(float), points["label"].to_numpy(float)
    model.weights = tuple(fit_logistic(x, y))
    return model


def _exceptions(sample: DataFrame, model: ToxicityModel, kept: int) -> list[str]:
    """Pairs of neighbouring words that hold a lexicon entry and occur mainly in harmless documents."""
    def start():
        automaton = model.automaton()

        def work(rows: pa.RecordBatch) -> dict:
            counts: dict[str, list[int]] = {}
            for text, label in zip(rows.column("text").to_pylist(), rows.column("label").to_pylist()):
                words = folded_words(text)
                marks = {w: any(True for _ in automaton.iter_long(f" {w} ")) for w in set(words)}
                for pair in {f"{a} {b}" for a, b in zip(words, words[1:]) if marks[a] or marks[b]}:
                    counts.setdefault(pair, [0, 0])[label] += 1
            return {"pair": list(counts), "harmless": [c[0] for c in counts.values()],
                    "toxic": [c[1] for c in counts.values()]}
        return work

    pairs = map_texts(sample.select("text", "label"), start, "pair string, harmless long, toxic long")
    mild = (pairs.groupBy("pair").agg(F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic"))
            .where((F.col("harmless") >= 5) & (F.col("harmless") > 4 * F.col("toxic")))
            .orderBy(F.desc("harmless"), "pair").limit(kept))
    return [r["pair"] for r in mild.collect()]


def _features(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)

    def start():
        own = shared.value
        automaton = own.automaton()

        def work(rows: pa.RecordBatch) -> dict:
            found = np.array([own.features(automaton, t) for t in rows.column("text").to_pylist()], float)
            return {**{c: rows.column(c) for c in keep}, "total": found[:, 0], "density": found[:, 1],
                    "score": own.score(found)}
        return work

    return map_texts(docs.select("text", *keep), start, f"{kinds}, total double, density double, score double")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, predicted (1 from a score of 0.5).

    A null or empty text gets the score of a text without any lexicon entry;
    repeated rows and null ids each keep their row.
    """
    rows = _features(documents(docs, id_col, text_col), model, "doc_id")
    return rows.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that the model doesn't call toxic; texts are scored where they lie.

    Null and empty texts hold nothing toxic and stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        own = shared.value
        automaton = own.automaton()
        for batch in batches:
            for part in slices(batch):
                found = [own.features(automaton, t) for t in part.column("text").to_pylist()]
                yield part.filter(pa.array(own.score(np.array(found, float).reshape(-1, 2)) < 0.5))
            pa.default_memory_pool().release_unused()  # workers outlive their tasks

    rows = wrap_rows(docs, text_col)
    return unwrap_rows(rows.mapInArrow(keep, rows.schema), docs.columns, text_col)


def toxicity_scores(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out.

    doc_id, held_out, score, predicted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
