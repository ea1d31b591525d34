"""Finding benchmark passages in training documents by shared windows of words."""

from __future__ import annotations

import hashlib
import re
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, id_type, map_texts, unwrap_rows, wrap_rows

WINDOW_WORDS = 13
# ASCII letters and digits, and every character beyond ASCII (its UTF-8 bytes).
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Benchmark text in one broadcast; a larger benchmark is searched for in several parts.
PART_BYTES = 64_000_000
# Share of a document's words in benchmark windows from which it counts as contaminated: 1 in 20.
SHARE = 20


def words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, as UTF-8."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class WindowSet:
    """Every window of the benchmark items, as numbers of the words that occur in them.

    All is held in arrays, about 20 bytes for each word of the benchmark: its
    words as numbers (`coded`), and for each width of window the sorted hashes,
    a place where the window stands, and the range of `owners` (items) it has.
    """

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        self.names = sorted({item for item, _ in items})
        place = {name: i for i, name in enumerate(self.names)}
        texts = [np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.int32)
                 for _, text in items]
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = np.cumsum(lengths) - lengths
        self.coded = np.concatenate([*texts, np.zeros(0, np.int32)])
        owner = np.array([place[item] for item, _ in items], np.int32)
        widths = np.minimum(lengths, size)
        self.tables = {int(w): self._table(begins[widths == w], lengths[widths == w] - w + 1, owner[widths == w], int(w))
                       for w in np.unique(widths[widths > 0])}

    def _table(self, begins: np.ndarray, counts: np.ndarray, owner: np.ndarray, width: int) -> tuple:
        """Seed, hashes, places, ranges of owners and owners of all windows of one width."""
        starts = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner = np.repeat(owner, counts)
        for seed in range(1, 100):
            hashes = self._hashes(self.coded, starts, width, seed)
            order = np.lexsort([owner, hashes])
            hashes, places, owners = hashes[order], starts[order], owner[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            again = np.flatnonzero(~new)
            if self._equal(self.coded, places[again], places[again - 1], width).all():
                break  # no two different windows share a hash
        other = new | np.concatenate([[True], owners[1:] != owners[:-1]])
        first = np.flatnonzero(new[other])
        return seed, hashes[new], places[new], np.append(first, other.sum()), owners[other]

    def _equal(self, coded: np.ndarray, starts: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Whether the windows of `coded` at `starts` are those of the benchmark at `places`."""
        same = np.ones(len(starts), bool)
        for i in range(width):
            same &= coded[starts + i] == self.coded[places + i]
        return same

    @staticmethod
    def _hashes(coded: np.ndarray, starts: np.ndarray, width: int, seed: int) -> np.ndarray:
        """A 64-bit hash of each window of `width` numbers that begins at `starts`."""
        out = np.full(len(starts), seed, np.uint64)
        for i in range(width):
            out = out * np.uint64(0x9E3779B97F4A7C15) + coded[starts + i].astype(np.uint64)
            out ^= out >> np.uint64(29)
        return out

    def find(self, coded: np.ndarray) -> list[tuple[int, int, list[str]]]:
        """Start, width and sorted items of every benchmark window in a row of word numbers (0: no benchmark word)."""
        found = []
        unknown = np.concatenate([[0], np.cumsum(coded == 0)])
        for width, (seed, hashes, places, ranges, owners) in self.tables.items():
            if len(coded) < width:
                continue
            starts = np.flatnonzero(unknown[width:] == unknown[:-width])  # windows of benchmark words only
            own = self._hashes(coded, starts, width, seed)
            at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
            starts, at = starts[hashes[at] == own], at[hashes[at] == own]
            same = self._equal(coded, starts, places[at], width)  # equal hashes are no proof
            starts, at = starts[same], at[same]
            items = {k: [self.names[i] for i in owners[ranges[k]:ranges[k + 1]]] for k in np.unique(at).tolist()}
            found += [(i, width, items[k]) for i, k in zip(starts.tolist(), at.tolist())]
        return found


def _benchmark_parts(benchmark: DataFrame, id_col: str, text_col: str, part_bytes: int) -> list[DataFrame]:
    """The benchmark in parts of about `part_bytes` of text each."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == k) for k in range(parts)]


FOUND = "array<struct<start:int,width:int,items:array<string>>>"


def find_benchmark_windows(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text", size: int = WINDOW_WORDS,
                           part_bytes: int = PART_BYTES) -> DataFrame:
    """Benchmark windows in every document: doc_id, text, n_words, found (start and width in words, items).

    A window is `size` words in a row, or all words of a shorter item. The
    windows are broadcast as sorted hashes, part by part if the benchmark is large;
    each part is one pass over rows that stay where they are. Null texts have no
    words, and null item ids or texts no windows.
    """
    found = documents(docs, id_col, text_col).withColumns({
        "n_words": F.lit(0).cast("long"), "found": F.array().cast(FOUND)})
    kind = id_type(docs, id_col)
    for part in _benchmark_parts(benchmark, item_col, item_text_col, part_bytes):
        windows = docs.sparkSession.sparkContext.broadcast(WindowSet([tuple(r) for r in part.collect()], size))

        def start(windows=windows):
            own = windows.value

            def work(rows: pa.RecordBatch) -> dict:
                texts = [words(t) for t in rows.column("text").to_pylist()]
                counts = np.fromiter(map(len, texts), np.int64, len(texts))
                # One row of numbers for the slice; a 0 after each text keeps windows within it.
                coded = np.zeros(int(counts.sum()) + len(texts), np.int32)
                begins = np.cumsum(counts + 1) - counts - 1
                for at, text in zip(begins.tolist(), texts):
                    coded[at:at + len(text)] = np.fromiter(map(own.numbers.get, text, repeat(0)), np.int32, len(text))
                found = rows.column("found").to_pylist()
                for i, width, items in own.find(coded):
                    row = int(np.searchsorted(begins, i, "right")) - 1
                    found[row].append({"start": i - int(begins[row]), "width": width, "items": items})
                return {"doc_id": rows.column("doc_id"), "text": rows.column("text"), "n_words": counts, "found": found}
            return work

        found = map_texts(found, start, f"doc_id {kind}, text string, n_words long, found {FOUND}")
    return found


def _hit_words(found: list[dict]) -> int:
    """Words inside any of the windows."""
    hit, until = 0, 0
    for start, width in sorted((f["start"], f["width"]) for f in found):
        hit += max(0, start + width - max(start, until))
        until = max(until, start + width)
    return hit


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **settings) -> DataFrame:
    """How much of every document is benchmark text.

    doc_id, n_words, n_hit (words inside benchmark windows), n_items,
    items_sha256 (of the sorted item ids, comma-joined), contaminated (at
    least 1 word in 20 hit), items.
    """
    rows = find_benchmark_windows(docs, benchmark, id_col, text_col, **settings).select("doc_id", "n_words", "found")

    def digest(batches):
        for b in batches:
            found = b.column("found").to_pylist()
            items = [sorted({i for f in x for i in f["items"]}) for x in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "n_words": b.column("n_words"),
                "n_hit": pa.array([_hit_words(x) for x in found], pa.int64()),
                "items": pa.array(items, pa.list_(pa.string())),
                "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]})

    rows = rows.mapInArrow(digest, f"doc_id {id_type(docs, id_col)}, n_words long, n_hit long, "
                                   "items array<string>, items_sha256 string")
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256",
                       ((F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words"))).alias("contaminated"),
                       "items")


def remove_spans(text: str, found: list[dict]) -> str:
    """A text without the benchmark windows found in it."""
    data = text.encode("utf-8", "replace")
    at = [m.span() for m in WORD.finditer(data.lower())]
    out, until = [], 0
    for start, width in sorted((f["start"], f["width"]) for f in found):
        begin, end = at[start][0], at[start + width - 1][1]
        if begin > until:
            out.append(data[until:begin])
        until = max(until, end)
    return b"".join([*out, data[until:]]).decode("utf-8")


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", spans: bool = False,
                  part_bytes: int = PART_BYTES, size: int = WINDOW_WORDS) -> DataFrame:
    """The documents, with all their columns, without contaminated ones.

    With `spans`, contaminated documents stay and lose the benchmark windows instead. Null and empty texts hold none.
    """
    wrapped = wrap_rows(docs, text_col)  # rows stay beside their texts, so nothing is joined back
    found = find_benchmark_windows(wrapped, benchmark, "row", "text", size=size, part_bytes=part_bytes)

    ends = F.transform(F.array_sort("found"), lambda x: F.struct(x["start"].alias("start"), (x["start"] + x["width"]).alias("end")))
    hit = F.aggregate(  # words inside any window, as _hit_words counts them
        ends, F.struct(F.lit(0).alias("until"), F.lit(0).alias("hit")),
        lambda a, x: F.struct(F.greatest(a["until"], x["end"]).alias("until"),
                              (a["hit"] + F.greatest(F.lit(0), x["end"] - F.greatest(a["until"], x["start"]))).alias("hit")),
        lambda a: a["hit"])
    bad = (F.size("found") > 0) & (hit * SHARE >= F.col("n_words"))
    found = found.withColumnRenamed("doc_id", "row")
    if not spans:
        return unwrap_rows(found.where(~bad), docs.columns, text_col)

    def cut(batches):
        for b in batches:
            texts = [remove_spans(t, x) if k else t for t, x, k in zip(*(b.column(c).to_pylist() for c in ("text", "found", "bad")))]
            yield pa.record_batch([b.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return unwrap_rows(found.withColumn("bad", bad).mapInArrow(cut, wrapped.schema), docs.columns, text_col)


def benchmark_contamination(spark, tables_dir: str) -> DataFrame:
    """Benchmark contamination of every document of the tables."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
