"""Quality rules, the quality classifier and token counts."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import quality_classifier as c
from voltsift.llm import quality_rules as r
from voltsift.llm import token_counts as t

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


def plain_counts(text):
    for x in "\t\x0b\x0c\r":
        text = (text or "").replace(x, " ")
    lines = [x for x in text.split("\n") if x.strip(" ")]
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, hit = {}, set()
    for i, w in enumerate(windows):
        seen.setdefault(w, []).append(i)
    for places in seen.values():
        if len(places) > 1:
            hit.update(i + k for i in places for k in range(3))
    return (len(words), sum(map(len, words)), sum(x in "#*$%&|<>" for x in text),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(hit))


def test_counts_equal_plain_ones(spark, sf_small):
    texts = [x.text for x in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    for text in [*texts, None, "", "a b c", "a b c a b c", "a a a a", "x\n\nx\n x\nx #<|>"]:
        assert r.text_counts(text)[:5] == plain_counts(text)


def test_thresholds_follow_their_group(spark):
    # Source a never has symbols, source b always has some; source c is too small for thresholds of its own.
    rows = [(i, "en", "ab"[i % 2], 100, 500, i % 2 * 50 + i % 3, 0, i % 5, 10) for i in range(1000)]
    rows += [(2000, "en", "a", 100, 500, 50, 0, 0, 10), (2001, "en", "b", 100, 500, 50, 0, 0, 10),
             (2002, "en", "c", 100, 500, 50, 0, 0, 10), (2003, None, None, 100, 500, 450, 0, 0, 10),
             (2004, "en", "b", 49, 245, 25, 0, 0, 5), (2005, "en", "b", 100, 500, 50, 0, 51, 10)]
    names = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, " \
            "n_repeat_words long, n_lines long"
    found = {x.doc_id: x for x in r.apply_rules(spark.createDataFrame(rows, names)).collect()}
    assert all(found[i].kept for i in range(1000)) and len(found) == len(rows)
    assert [found[i].kept for i in range(2000, 2006)] == [False, True, True, False, False, False]
    assert [found[i].base_failed for i in range(2000, 2006)] == [False, False, False, False, True, True]


def test_rules_on_tables_and_odd_rows(spark, sf_mid):
    verdicts = r.quality_verdicts(spark, sf_mid)
    rows = verdicts.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id").where("not base_failed")
    share = {x.quality: x.kept for x in rows.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.5
    assert r.apply_rules(r.document_counts(odd_documents(spark))).count() == odd_documents(spark).count()
    assert r.apply_rules(r.document_counts(no_documents(spark))).count() == 0


def test_gradients_of_the_attention_network():
    rng = np.random.default_rng(0)
    bags, y = [rng.random((n, c.FEATURES)) for n in (1, 3, 2)], np.array([0.0, 1, 1])
    model = c.train([b.astype(np.float32) for b in bags], y, epochs=1)
    model.weights = {k: np.array(v, float) for k, v in model.weights.items()}
    x, counts, one = np.concatenate(bags), np.array([1, 3, 2]), np.ones(3)

    def loss():
        p = model.forward(x, counts)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    found = model.gradients(x, counts, y, one)
    for name in ("encode", "content", "gate", "attend", "score"):
        w, at = model.weights[name], np.unravel_index(np.abs(found[name]).argmax(), found[name].shape)
        w[at] += 1e-4
        above = loss()
        w[at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(found[name][at], rel=1e-3)
        w[at] += 1e-4


def test_classifier_on_held_out_documents(spark, sf_mid):
    tables = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    rows = c.quality_scores(spark, tables).where("held_out").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert (rows.predicted == 0)[rows.quality == 0].mean() > 0.85
    assert c.score_quality(odd_documents(spark), None).where("score = 0.5").count() == odd_documents(spark).count()
    assert c.score_quality(no_documents(spark), None).count() == 0


def test_odd_texts_are_encoded():
    x, counts = c.encode_passages([None, "", "a", "word " * 1000, "漢" * 700])
    assert counts.tolist() == [1, 1, 1, 9, 4] and np.isfinite(x).all()
    assert not x[:2, :-1].any()


def test_sections_add_up_to_the_document(spark, sf_small):
    ranks = t._encoding(RANKS)[0]
    for docs in (odd_documents(spark), spark.read.parquet(f"{sf_small}/documents.parquet")):
        found = t.count_tokens(docs, ["source", "text"], RANKS).collect()
        assert len(found) == docs.count()
        want = sorted(len(ranks.encode_ordinary(f"{x.source or ''}\n{x.text or ''}")) for x in docs.collect())
        assert sorted(x.n_tokens for x in found) == want
        for x in found:
            assert sum(x.field_tokens) == sum(x.section_tokens) == x.n_tokens and len(x.field_tokens) == 2
    assert t.count_tokens(no_documents(spark), ["text"], RANKS).count() == 0


def test_tokens_over_a_boundary_follow_the_rule():
    ends, sections = np.array([2, 7, 8, 12]), np.array([0, 4, 10])  # the second and the last lie in two sections
    assert t.attribute(ends, sections, "first").tolist() == [2, 2, 0]
    assert t.attribute(ends, sections, "last").tolist() == [1, 2, 1]
    assert t.attribute(ends, sections, "most").tolist() == [1, 3, 0]
    assert isinstance(t._encoding(RANKS)[0], tiktoken.Encoding)
    assert len(t._encode(t._encoding(RANKS)[0], "a" + "\n" * 1_000_000 + "b")) > 1


def test_passages_of_a_text_do_not_depend_on_the_text_before():
    texts = ["", "One short line.", "x" * 1500 + "\nAnother, longer text! " * 40, None, "abc", "aaaaaaaa 12, 3.4"]
    alone = [c.encode_passages([t])[0] for t in texts]
    for order in (range(6), (5, 2, 4, 1, 0, 3)):
        together, counts = c.encode_passages([texts[i] for i in order])
        assert np.array_equal(together, np.concatenate([alone[i] for i in order]))
        assert counts.tolist() == [len(alone[i]) for i in order]
