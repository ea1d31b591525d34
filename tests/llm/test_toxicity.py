"""Toxicity scores: held-out accuracy, disguised words, exceptions."""

from __future__ import annotations

import os

import pytest

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import toxicity as t


def test_held_out_accuracy(spark, sf_mid):
    tables = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    scores = t.toxicity_scores(spark, tables).where("held_out")
    rows = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    found, real = rows.predicted == 1, rows.toxic == 1
    assert real.sum() > 50
    assert (found & real).sum() >= 0.9 * real.sum() and (found & ~real).sum() <= 0.01 * (~real).sum()


def made_up_model():
    """A lexicon with two made-up insults, and one phrase in which one of them is harmless."""
    return t.ToxicityModel({" grumb": 4.0, " snoot ": 3.0}, ["snoot valley"], (2.0, 0.5, -1.5))


def test_disguises_and_exceptions():
    model = made_up_model()
    automaton = model.automaton()
    hit = lambda text: model.features(automaton, text)[0] > 0
    assert hit("you GRUMBler") and hit("you grumbling") and hit("a sn00t") and hit("а ѕnооt") and hit("snoot snoot")
    assert not hit("snooty") and not hit("the Snoot valley") and not hit("") and not hit(None)
    assert hit("a snoot, not snoot valley")


def test_odd_rows(spark):
    docs, model = odd_documents(spark), made_up_model()
    scores = t.score_toxicity(docs, model)
    assert scores.count() == docs.count() and scores.where("score between 0 and 1 and predicted = 0").count() == docs.count()
    assert t.remove_toxic(docs, model).exceptAll(docs).count() == 0 and t.remove_toxic(docs, model).count() == docs.count()
    assert t.score_toxicity(no_documents(spark), model).count() == 0
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert t.fit_toxicity(docs, labels).lexicon == {}


@pytest.mark.parametrize("disguise", ["nasty", "ｎａｓｔｙ", "𝐧𝐚𝐬𝐭𝐲", "n̶a̷s̶t̷y̶", "na​s­ty", "n.a.s.t.y", "N-4-5-7-Y", "nаstу"])
def test_disguised_words_are_folded(disguise):
    assert t.folded_words(f"so {disguise}, e.g. this") == ["so", "nasty", "e", "g", "this"]
