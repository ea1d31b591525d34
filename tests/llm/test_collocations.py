"""Phrase mining against a direct count in Python, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import collocations
from voltsift.llm.phrase_trie import PhraseTrie, pack


def direct(rows, least, top, share=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        own = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in own.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        found = []
        for p, a in own.items():
            if 100 * inside[p] < share * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def texts(seed=3, n=300):
    rng = random.Random(seed)
    vocabulary = ["New", "york", "city", "the", "of", "École", "a", "b", "x_1", "漢字"] + [f"w{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    join = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r\n", "\xa0", "\x0b"]
    return [(rng.choice(["en", "de", None]), "".join(w + rng.choice(join) for w in rng.choices(vocabulary, weights, k=rng.randrange(120))))
            for _ in range(n)]


@pytest.mark.parametrize("at_once", [2_000_000, 40])
def test_phrases_equal_a_direct_count(spark, monkeypatch, at_once):
    """Also with words and phrases sent to tasks in many parts."""
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", at_once // 4 * 3)
    monkeypatch.setattr(collocations, "PHRASES_AT_ONCE", at_once * 10)
    rows = texts()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, count int").repartition(3)
    got = sorted(tuple(r) for r in collocations.mine_phrases(docs, least=12, top=60).collect())
    assert got == direct(rows, 12, 60) and len(got) > 100


def test_phrases_of_odd_documents(spark):
    docs = odd_documents(spark)
    got = sorted(tuple(r) for r in collocations.mine_phrases(docs, least=2).collect())
    assert got == direct([(r["lang"], r["text"]) for r in docs.collect()], 2, 2000) and got
    assert collocations.mine_phrases(no_documents(spark)).collect() == []


def test_trie_steps_to_the_phrases_it_holds():
    """Many phrases begin with the same word."""
    rng = np.random.default_rng(1)
    pairs = {(1, int(w)) for w in rng.integers(1, 3000, 2500)} | {tuple(map(int, p)) for p in rng.integers(1, 3000, (5000, 2))}
    triples = {(*p, int(w)) for p, w in zip(sorted(pairs)[::3], rng.integers(1, 3000, len(pairs)))}
    phrases = np.array([(*p, *[0] * (4 - len(p))) for p in sorted(pairs | triples)])
    trie = PhraseTrie(*pack(phrases), 3000)
    first, second, third = rng.integers(0, 3001, (3, 20_000))
    first[:9000] = 1
    one = trie.start(first)
    two = trie.step(one, second)
    three = trie.step(two, third)
    assert [(a, b) in pairs for a, b in zip(first, second)] == (two > 0).tolist()
    assert [t in triples for t in zip(first, second, third)] == (three > 0).tolist()
    held = trie.start(phrases[:, 0])
    for k in (1, 2):
        on = phrases[:, k] > 0
        held = np.where(on, trie.step(held, phrases[:, k]), held)
    assert (trie.head[held] == pack(phrases)[0]).all() and (trie.tail[held] == pack(phrases)[1]).all()
