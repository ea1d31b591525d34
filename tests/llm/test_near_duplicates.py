"""SimHash groups against comparing every two fingerprints."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import simhash
from voltsift.llm.components import connected_components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), 42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, distance):
    """Smallest position reachable over links, by comparing all pairs."""
    root = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= distance:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_fingerprint_follows_its_definition():
    for text in ["", None, "One", "one Two", "a b c", "a b c a b c d É É x y z", "Word " * 50]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_close_pair_shares_a_masked_key():
    rng = random.Random(5)
    both = np.full((64, 64), 250.0) + 250 * np.eye(64)
    for n in (1_000, 10 ** 7, 10 ** 11):  # more fingerprints call for longer keys
        masks = simhash.plan_masks(n, both * n / 1000, 3)
        for _ in range(500):
            x = rng.getrandbits(64)
            y = x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            assert any(x & m == y & m for m in masks)


@pytest.mark.parametrize("block", [20_000, 10])
def test_groups_equal_all_pairs(spark, block):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(140):  # chains and dense groups around earlier values
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    links = simhash.link_fingerprints(frame, 3, block=block)
    found = {r.node: r.root for r in connected_components(links).collect()}
    unsigned = [v & (2 ** 64 - 1) for v in values]
    assert [found.get(v, v) for v in values] == [values[i] for i in plain_groups(unsigned, 3)]


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(5, i) for i in range(200, 260)] + [(7, 7), (None, 9)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(chain + hub, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(101, 141)}, **{i: 5 for i in range(200, 260)}}


def test_tables_equal_all_pairs(spark, sf_small):
    rows = simhash.near_duplicate_groups(spark, sf_small).orderBy("doc_id").collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    values = [int(r.fingerprint, 16) for r in rows]
    assert values == [simhash.fingerprint(texts[r.doc_id]) for r in rows]
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in plain_groups(values, 3)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    empty = found.where("doc_id in (3, 4, 5)").select("fp", "first_id").distinct().collect()
    assert [tuple(r) for r in empty] == [(0, 3)]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 6, 7, 9]
    assert simhash.keep_one_of_each(no_documents(spark)).count() == 0
    assert simhash.near_duplicates(docs.where(F.col("doc_id") == 6)).count() == 1
