"""Targets and samples of the source mix."""

from __future__ import annotations

import pytest

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import mixing


def plain_targets(sizes, weights, total, cap=2.0):
    """Clamp what exceeds its cap and reshare the rest, source by source."""
    held = set()
    while True:
        rest = total - sum(cap * sizes[s] for s in held)
        free = sum(weights[s] for s in sizes if s not in held)
        over = {s for s in sizes if s not in held and rest * weights[s] / free > cap * sizes[s]} if free else set()
        if not over:
            return {s: cap * sizes[s] if s in held else rest * weights[s] / free for s in sizes}
        held |= over


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 1000, "c": 50, "d": 7},
                                   {"a": 0, "b": 5, "c": 500}])
def test_targets_equal_plain_rounds(spark, sizes):
    weights = dict(zip(sizes, (3, 1, 2, 3)))
    total = 1.5 * sum(sizes.values())
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight int")
    found = {r.source: r.target for r in mixing.source_targets(rows, total, 2.0).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights, total))
    assert sum(found.values()) == pytest.approx(total)


def test_taken_words_come_near_their_target(spark, sf_mid):
    rows = mixing.source_mix(spark, sf_mid).toPandas()
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").toPandas()
    assert sorted(rows.doc_id) == sorted(docs.doc_id)
    sizes = {i: len((t or "").split()) for i, t in zip(docs.doc_id, docs.text)}
    assert {i: sizes[i] for i in rows.doc_id} == dict(zip(rows.doc_id, rows["size"]))
    rows["source"] = rows.doc_id.map(dict(zip(docs.doc_id, docs.source)))
    names = sorted(docs.source.unique())
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    per = rows.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"),
                                     largest=("size", "max"))
    want = plain_targets(per["size"].to_dict(), weights, 1.5 * sum(per["size"]))
    assert per.target.to_dict() == pytest.approx(want)
    assert ((per.taken - per.target).abs() <= per.largest).all()
    assert (rows.taken <= 2 * rows["size"]).all()
    again = mixing.source_mix(spark, sf_mid).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(rows.doc_id, rows.taken))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_documents(no_documents(spark)).count() == 0
    assert mixing.mix_documents(docs.where("doc_id in (3, 4, 5)")).count() == 0  # no words, nothing to take
