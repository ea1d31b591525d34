"""Finding personal data in texts: exact patterns, and a character tagger for what they miss."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, id_type, map_texts
from voltsift.llm.sequence_tagger import LINE_END, Tagger, character_kinds, train
from voltsift.llm.spans import SPANS, span_digest

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only a number's first digit can begin a match, as a later one would be followed by the same characters.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Texts that may hold a span, for the training sample.
LIKELY = r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{8}|[0-9]\.[0-9]+\.[0-9]"
SAMPLE_DOCUMENTS, SAMPLE_WINDOWS, SAMPLE_WIDTH = 4_000, 3_000, 128


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from their @, so that a long run of letters is read once."""
    out, until, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > until and text[begin - 1] in LOCAL:
            begin -= 1
        if begin < at and (m := DOMAIN.match(text, at)):
            out.append((begin, m.end()))
            until = m.end()
        at = text.find("@", max(at + 1, until))
    return out


def exact_spans(text: str | None, check_digits: bool = True) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all pattern matches, by kind and start; also cards with a wrong check digit if told so."""
    text = text or ""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and (not check_digits or luhn(digits)):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def altered_copy(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with each span written in a way that the exact patterns miss, and where the spans then are.

    These are ways in which people write such data: spelled-out or bracketed
    signs, spaces around signs, other separators. Each span's hash picks one.
    """
    out, spans, until, size = [], [], 0, 0
    for kind, a, b in sorted(exact_spans(text, check_digits=False), key=lambda x: x[1:]):
        if a < until:
            continue
        own = text[a:b]
        pick = zlib.crc32(own.encode()) >> 8
        if kind == 0:
            name, host = own.rsplit("@", 1)
            own = (name + [" @ ", " (at) ", "(at)", " [at] "][pick % 4]
                   + (host.replace(".", " [dot] ") if pick % 4 == 3 else host))
        elif kind == 1:
            own = own.replace(".", ["[.]", " . ", "(.)"][pick % 3])
        elif kind == 2:
            digits = re.sub("[^0-9]", "", own)
            own = [".", "/", "  ", "_"][pick % 4].join(digits[i:i + 4] for i in range(0, len(digits), 4))
        else:
            own = ["00", "+ ", "00 "][pick % 3] + own[1:]
        out += [text[until:a], own]
        size += a - until
        spans.append((kind, size, size + len(own)))
        size, until = size + len(own), b
    return "".join([*out, text[until:]]), spans


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged text can be data of its kind, however it is written."""
    if kind == 0:
        return bool(re.search(r"[A-Za-z0-9]\s*(?:@|[(\[{]\s?at\s?[)\]}])\s*[A-Za-z0-9-]+\s*(?:\.|[(\[{]\s?dot\s?[)\]}])\s*[A-Za-z0-9]", text, re.I))
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return text.startswith(("+", "00")) and 8 <= len(digits.removeprefix("00")) <= 15


def labelled_windows(text: str, spans: list[tuple[int, int, int]], width: int = SAMPLE_WIDTH) -> list[tuple[bytes, bytes]]:
    """Kinds and tags (0, or 1 and the kind of data) of windows around each span and each other number of a text."""
    kinds, tags = character_kinds(text), np.zeros(len(text), np.uint8)
    for kind, a, b in reversed(spans):
        tags[a:b] = kind + 1
    out, until = [], 0
    for at in sorted({m.start() for m in re.finditer(r"[0-9@]", text)} | {a for _, a, _ in spans}):
        if at >= until:
            begin = max(0, at - 16 - at * 37 % (width - 64))  # spans stand anywhere in their window
            until = begin + width
            pad = max(0, until - len(text))
            out.append((np.pad(kinds[begin:until], (0, pad), constant_values=LINE_END).tobytes(),
                        np.pad(tags[begin:until], (0, pad)).tobytes()))
    return out


def fit_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", windows_of_text: int = 8) -> Tagger | None:
    """Train on windows of texts as they are and of their altered copies, so that the tagger also knows other spellings.

    The exact patterns give the labels, whatever a card's check digit, which is
    left to the check of what is found. The sample holds at most 4,000 different
    texts and 3,000 windows; a text and its altered copy give at most
    `windows_of_text` windows each, chosen by hash from all of it. None if no document holds a number or an @.
    """
    def start():
        def work(rows: pa.RecordBatch) -> dict:
            texts = rows.column("text").to_pylist()
            windows = [w for t, spans in [*((t, exact_spans(t, check_digits=False)) for t in texts), *map(altered_copy, texts)]
                       for w in sorted(labelled_windows(t, spans), key=lambda w: zlib.crc32(w[0]))[:windows_of_text]]
            return {"kinds": [w[0] for w in windows], "tags": [w[1] for w in windows]}
        return work

    likely = documents(docs, id_col, text_col).where(F.col("text").rlike(LIKELY)).withColumn("place", F.xxhash64("text"))
    # The sample is the texts with the lowest hashes: only hashes are sorted, and texts stay where they are read.
    last = likely.select("place").distinct().orderBy("place").limit(SAMPLE_DOCUMENTS).agg(F.max("place")).first()[0]
    if last is None:
        return None
    rows = (map_texts(likely.where(F.col("place") <= last).select("text"), start, "kinds binary, tags binary").distinct()
            .orderBy(F.xxhash64("kinds"), "kinds", "tags").limit(SAMPLE_WINDOWS).collect())
    if not rows:
        return None
    stack = lambda column: np.stack([np.frombuffer(r[column], np.uint8) for r in rows])
    return train(stack("kinds"), stack("tags"), len(KINDS) + 1)


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of the runs of equal tags in each text.

    A run must be plausible for its kind, and no part of a longer word or number.
    """
    tags, begins = tagger.tag_texts(texts)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    change = np.flatnonzero(np.diff(tags, prepend=0, append=0) if len(tags) else tags)
    edges = np.unique(np.concatenate([change, begins, [len(tags)]]))
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            row = int(np.searchsorted(begins, a, "right")) - 1
            start, end = int(a - begins[row]), int(b - begins[row])
            whole, text = texts[row], texts[row][start:end]
            start, end = start + len(text) - len(text.lstrip()), end - len(text) + len(text.rstrip())
            text, kind = text.strip(), int(tags[a]) - 1
            if whole[max(0, start - 1):start].isalnum() or whole[end:end + 1].isalnum():
                continue
            if plausible(kind, text):
                out[row].append((kind, start, end))
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """doc_id and spans of every document, by kind and start.

    Pattern matches always stay; the tagger adds spans that touch none of them.
    Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def start():
        own = shared.value

        def work(rows: pa.RecordBatch) -> dict:
            texts = [t or "" for t in rows.column("text").to_pylist()]
            more = tagged_spans(own, texts) if own else [[] for _ in texts]
            spans = []
            for text, tagged in zip(texts, more):
                exact = exact_spans(text)
                added = [s for s in tagged if all(s[2] <= a or s[1] >= b for _, a, b in exact)]
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "exact": e} for k, a, b, e in sorted(
                    [(*s, True) for s in exact] + [(*s, False) for s in added])])
            return {"doc_id": rows.column("doc_id"), "spans": spans}
        return work

    return map_texts(documents(docs, id_col, text_col), start, f"doc_id {id_type(docs, id_col)}, spans {SPANS}")


def personal_data_spans(spark, tables_dir: str) -> DataFrame:
    """Personal data in every document of the tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return span_digest(find_personal_data(docs, fit_tagger(docs)), KINDS)
