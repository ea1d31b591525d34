"""Benchmark windows against a search by lists of words."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import decontamination as d


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_report(docs, items, size=13):
    out = set()
    for doc_id, text in docs:
        own = plain_words(text)
        hit, found = set(), set()
        for item, item_text in items:
            words = plain_words(item_text)
            width = min(size, len(words))
            windows = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else ()
            for i in range(len(own) - width + 1) if width else ():
                if tuple(own[i:i + width]) in windows:
                    hit.update(range(i, i + width)), found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.add((doc_id, len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)))
    return out


ITEMS = [(1, "The quick brown fox jumps over the lazy dog and runs away from here quickly"), (2, "Déjà vu!"),
         (2, "Déjà vu!"), (30, "quick"), (4, None), (5, "  "), (None, "over the lazy dog")]


def test_tables_equal_plain_search(spark, sf_small):
    read = {t: [(r[0], r["text"]) for r in spark.read.parquet(f"{sf_small}/{t}.parquet").collect()]
            for t in ("documents", "benchmark")}
    found = d.benchmark_contamination(spark, sf_small).drop("items").collect()
    assert len(found) == len(read["documents"])
    assert {tuple(r) for r in found} == plain_report(read["documents"], read["benchmark"])
    assert any(r.contaminated for r in found)


def test_odd_rows_and_a_benchmark_in_parts(spark):
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS, "item_id long, text string")
    want = plain_report([(r.doc_id, r.text) for r in docs.collect()], [i for i in ITEMS if i[0] is not None])
    for part_bytes in (10 ** 6, 40):
        found = d.contamination(docs, items, part_bytes=part_bytes).drop("items")
        assert found.count() == docs.count()
        assert {tuple(r) for r in found.collect()} == want
    assert d.contamination(no_documents(spark), items).count() == 0
    assert not d.contamination(docs, items.limit(0)).where("contaminated").count()


def test_removing_documents_or_spans(spark):
    docs, items = odd_documents(spark), spark.createDataFrame(ITEMS[:3], "item_id long, text string")
    kept = d.decontaminate(docs, items)
    assert kept.schema.names == docs.schema.names
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 1, 2, 3, 4, 5, 9]
    texts = {r.doc_id: r.text for r in docs.collect()}
    cut = {r.doc_id: r.text for r in d.decontaminate(docs, items, spans=True).collect()}
    assert cut[7] == texts[7].replace("déjà vu", "") and cut[3] is None and cut[1] == texts[1]


def test_windows_take_little_memory():
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"w{i:05d}" for i in range(50_000)])
    items = [(str(i), " ".join(vocabulary[rng.integers(0, 50_000, 500)])) for i in range(600)]
    size = sum(len(t) for _, t in items)
    tracemalloc.start()
    windows = d.WindowSet(items + items[:50])
    held, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 8 * size and peak < 16 * size  # a tenth of that for the words, which do not grow with the text
    own = np.array([windows.numbers[w] for w in d.words(items[7][1])], np.int32)
    assert windows.find(own) == [(i, 13, ["7"]) for i in range(488)]
