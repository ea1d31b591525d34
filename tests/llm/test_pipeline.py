"""The whole corpus pipeline, and its stages on documents with clashing column names."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.odd_rows import clashing_documents, no_documents


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_documents_as_they_are(spark, sf_small, name, stage):
    docs = clashing_documents(spark)
    kept = stage(spark, docs, sf_small)
    assert kept.columns == docs.columns
    rows, every = [tuple(r) for r in kept.collect()], {tuple(r) for r in docs.collect()}
    assert rows and set(rows) <= every
    assert stage(spark, no_documents(spark), sf_small).collect() == []


def test_one_of_each_group_stays(spark, sf_small):
    kept = corpus_pipeline.drop_near_duplicates(spark, clashing_documents(spark), sf_small).collect()
    assert max(Counter(r["text"] for r in kept).values()) == 1
    assert {1, 6, 7, 9} <= {r["doc_id"] for r in kept} and 2 not in {r["doc_id"] for r in kept}


def test_run_writes_the_mix_of_what_is_kept(spark, sf_small):
    rows = corpus_pipeline.run(spark, sf_small).orderBy("start").collect()
    assert rows and [r["start"] for r in rows[1:]] == [r["start"] + r["n_tokens"] for r in rows[:-1]]
