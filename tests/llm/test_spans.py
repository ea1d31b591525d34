"""Secrets and personal data: exact spans against plain regular expressions, the automaton against `re`."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest

from tests.conftest import data_root
from tests.llm.odd_rows import no_documents, odd_documents
from voltsift.llm import personal_data as p
from voltsift.llm import secret_scan as s
from voltsift.llm import sequence_tagger
from voltsift.llm.automata import compile_rules

# Credentials and contacts made up for the tests.
TEXTS = [
    "PassWord = 'abc12345' token:short1 api-key api_key=\"AAAA/bbbb+c.d\" secret=token=abcdefgh",
    "AKIAABCDEFGHIJKL AKIA12 0123456789abcdef0123456789abcdefff 0123456789abcdef-0123456789abcdef",
    "mail a.b+c@host-1.example.org, @no.local x@y z@q.de@r.fr 1.2.3.4.5.6.7.8 300.1.1.1 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 +1 (555) 010-9999 +49 30 1 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7",
    "é漢🙂 password=ÄÖÜ12345678 password: 12345678 x@y.z.", "", None, "1" * 5000 + " " + "a" * 5000 + "@", "\0AKIA\0",
]


def joined(spans):
    return ",".join(":".join(map(str, x)) for x in spans)


def plain_secrets(text):
    patterns = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                ("access", "(AKIA)([A-Z0-9]+)"), ("hex", "()([0-9a-f]+)")]
    least = {"assign": lambda m: len(m[2]) >= 8, "access": lambda m: len(m[0]) >= 16, "hex": lambda m: len(m[0]) >= 32}
    found = [(m.start(), k, name, m.end()) for k, (name, pattern) in enumerate(patterns)
             for m in re.finditer(pattern, text or "", re.A) if least[name](m)]
    return [(name, a, b) for a, _, name, b in sorted(found)]


def plain_personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(n):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(n[::-1])) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(len(x) < 9 and int(x) < 256 for x in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)]
    return [(name, *m.span()) for name, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m)]


@pytest.mark.parametrize("table", ["made up", "small"])
def test_exact_spans_equal_plain_patterns(spark, sf_small, table):
    docs = (spark.read.parquet(f"{sf_small}/documents.parquet") if table == "small" else
            spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    secrets = s.span_digest(s.find_secrets(docs), ["assign", "access", "hex"]).collect()
    personal = p.span_digest(p.find_personal_data(docs, None), p.KINDS).collect()
    assert len(secrets) == len(personal) == len(texts)
    for rows, plain in ((secrets, plain_secrets), (personal, plain_personal)):
        for r in rows:
            want = plain(texts[r.doc_id])
            assert r.base_sha256 == hashlib.sha256(joined(want).encode()).hexdigest(), (texts[r.doc_id], r.spans)
            assert all(r[f"n_{k}"] == sum(w[0] == k for w in want) for k in {w[0] for w in want})
            assert set(joined(want).split(",")) <= set(r.spans.split(","))


def test_keys_of_known_services_are_added():
    # The key is made up.
    spark_free = compile_rules([(r.mark, r.ignore_case) for r in s.RULES])
    key = "ghp_" + "a1B2" * 9
    hits = int(spark_free.find([f"x {key} y".encode()])[0])
    found = [r.name for i, r in enumerate(s.RULES) if hits >> i & 1 and re.search(r.pattern, f"x {key} y")]
    assert found == ["github"]


def test_web_tokens_are_found_in_linear_time():
    rule = next(r for r in s.RULES if r.name == "jwt")
    plain = r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"
    rng, found = random.Random(3), 0
    for _ in range(20_000):  # made up
        text = "".join(rng.choice(["eyJ", "eyJabcdefghij.", ".", ".eyJ", "abcdefghij", "a-_", " "]) for _ in range(rng.randint(3, 14)))
        want = [m.span() for m in re.finditer(plain, text)]
        assert [m.span(rule.part) for m in re.finditer(rule.pattern, text)] == want, text
        found += len(want)
    assert found > 500
    for text in ("eyJ" * 1_000_000, "eyJ" * 500_000 + ".eyJ" + "eyJ" * 500_000):
        begin = time.process_time()
        assert not re.search(rule.pattern, text) and time.process_time() - begin < 5


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    patterns = [r"ab+c", r"(a|bc){2,3}d", r"x[^ab\x00]?y*z", r"(ab|c)*d{2}", r"a{0,2}b{3,}"]
    rules = compile_rules([(x, i == 1) for i, x in enumerate(patterns)])
    texts = ["".join(rng.choice("abcdxyzABCD") for _ in range(rng.randint(0, 60))).encode() for _ in range(2000)]
    for text, found in zip(texts, rules.find(texts, lane=16)):
        assert found == sum(1 << i for i, x in enumerate(patterns) if re.search(x.encode(), text, re.I if i == 1 else 0))
    with pytest.raises(ValueError):
        compile_rules([("a.b", False)])


def test_tagger_learns_the_patterns_and_finds_more(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    tagger = p.fit_tagger(docs)
    texts = [r.text for r in docs.where("text rlike '[0-9@]'").collect()]
    exact = [set(p.exact_spans(t)) for t in texts]
    tagged = [set(x) for x in p.tagged_spans(tagger, texts)]
    both = sum(len(a & b) for a, b in zip(exact, tagged))
    assert both >= 0.9 * sum(map(len, exact)) > 20 and both >= 0.8 * sum(map(len, tagged))
    found = p.find_personal_data(odd_documents(spark), tagger)
    assert found.count() == odd_documents(spark).count() and p.find_personal_data(no_documents(spark), tagger).count() == 0
    assert p.fit_tagger(no_documents(spark)) is None


def test_tagger_finds_other_spellings_in_unseen_texts(spark):
    docs = spark.read.parquet(f"{data_root()}/sf0.1/documents.parquet").where("text is not null")
    tagger = p.fit_tagger(docs.where("xxhash64(text) % 2 = 0"))
    texts = [r.text for r in docs.where("xxhash64(text) % 2 <> 0").select("text").distinct().collect()]
    altered = [(t, [x for x in spans if p.plausible(x[0], t[x[1]:x[2]])]) for t, spans in map(p.altered_copy, texts)]
    # Contacts and numbers made up for the test.
    altered.append(("Write to jo.doe (at) mail.example.org, or from 10[.]20[.]30[.]40 any day.", [(0, 9, 37), (1, 47, 64)]))
    found = p.tagged_spans(tagger, [t for t, _ in altered])
    right = sum(len(set(spans) & set(own)) for (_, spans), own in zip(altered, found))
    assert not any(set(spans) & set(p.exact_spans(t)) for t, spans in altered)
    assert right >= 0.9 * sum(len(spans) for _, spans in altered) > 90 and right >= 0.9 * sum(map(len, found))
    assert not p.plausible(2, "4111.1111.1111.1112") and p.plausible(2, "4111.1111.1111.1111")


def test_best_tags_and_gradients_equal_plain_ones():
    rng = np.random.default_rng(4)
    draw = lambda *shape: 0.4 * rng.standard_normal(shape)
    tagger = sequence_tagger.Tagger({
        "inputs": draw(sequence_tagger.KINDS, 8), "recur": draw(2, 8), "inputs_back": draw(sequence_tagger.KINDS, 8),
        "recur_back": draw(2, 8), "output": draw(4, 3), "bias": draw(3), "links": draw(3, 3)})
    kinds, tags = rng.integers(0, sequence_tagger.KINDS, (5, 6)), rng.integers(0, 3, (5, 6))
    paths = np.array(list(itertools.product(range(3), repeat=5)))

    def totals():
        """The score of every row of tags, for each text."""
        scores, links = tagger.scores(kinds), tagger.weights["links"]
        return np.stack([sum(scores[t, paths[:, t], r] for t in range(5)) + links[paths[:, :-1], paths[:, 1:]].sum(axis=1)
                         for r in range(6)])

    def loss():
        own = [int(np.flatnonzero((paths == tags[:, r]).all(axis=1))[0]) for r in range(6)]
        return np.mean([np.log(np.exp(x).sum()) - x[i] for x, i in zip(totals(), own)])

    assert (tagger.decode(kinds) == paths[totals().argmax(axis=1)].T).all()
    for name, gradient in tagger.gradients(kinds, tags).items():
        weight = tagger.weights[name]
        for at in [np.unravel_index(i, weight.shape) for i in np.argsort(-np.abs(gradient), axis=None)[:4]]:
            kept, sides = weight[at], []
            for step in (1e-4, -1e-4):
                weight[at] = kept + step
                sides.append(loss())
            weight[at] = kept
            assert abs((sides[0] - sides[1]) / 2e-4 - gradient[at]) < 1e-3, name


def test_windows_of_a_long_text_agree_with_short_ones():
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.standard_normal(shape).astype(np.float32)
    tagger = sequence_tagger.Tagger({
        "inputs": draw(sequence_tagger.KINDS, 32), "recur": 0.1 * draw(8, 32), "inputs_back": draw(sequence_tagger.KINDS, 32),
        "recur_back": 0.1 * draw(8, 32), "output": draw(16, 5), "bias": np.zeros(5, np.float32), "links": 0.1 * draw(5, 5)})
    text = "".join(rng.choice(list("ab1@. +"), 3000))
    tags, begins = tagger.tag_texts(["", text, "ab", text])
    assert begins.tolist() == [0, 0, 3000, 3002] and (tags[:3000] == tags[3002:]).all()
    whole = tagger.decode(sequence_tagger.character_kinds(text)[:, None])[:, 0]
    assert (whole == tags[:3000]).mean() > 0.99
