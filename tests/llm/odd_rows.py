"""Small document tables with awkward rows, made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score double"
LONG = "the quick brown fox jumps over the lazy dog and runs away from here " * 3000


def odd_documents(spark):
    """Nulls in every column, empty and very long texts, repeated rows, and a column named like a result."""
    return spark.createDataFrame([
        (1, "the quick brown fox jumps over the lazy dog", "en", "b", 43, 0.5),
        (1, "the quick brown fox jumps over the lazy dog", "en", "b", 43, 0.5),
        (2, "the quick brown fox jumps over the lazy dog", "en", "a", 43, None),
        (3, None, None, None, None, None),
        (4, "", "en", "a", 0, 1.0),
        (5, " \t\n ", "en", None, 4, 1.0),
        (6, LONG, "en", "a", len(LONG), 1.0),
        (7, "çà et là — déjà vu 漢字 🙂", "fr", "b", 24, 1.0),
        (None, "a row without an id", "en", "c", 19, 1.0),
        (9, "x" * 50_000, "en", "c", 50_000, 1.0),
    ], COLUMNS)


def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def clashing_documents(spark):
    """The odd documents with columns named like those that operators work with, and one with a dot in its name."""
    docs = odd_documents(spark)
    names = ("mix", "mix_copies", "key", "row", "copy", "__id", "label", "total", "a.b")
    return docs.select("*", *(F.concat(F.lit(n), F.coalesce("source", F.lit(""))).alias(n) for n in names))
