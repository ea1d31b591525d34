"""Phrases of 2 to 4 words that occur together more often than their parts suggest, for each language.

Only phrases whose first words are frequent as a phrase can be frequent
themselves, so candidates grow word by word. They are held in double-array
tries that every task gets; a task steps all positions of its texts through a
trie at once and counts the states they reach.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsift.llm.batches import slices
from voltsift.llm.phrase_trie import PhraseTrie, pack
from voltsift.session import materialize, spread

LONGEST = 4
# Most frequent words, and most phrases, sent to tasks at once; more of them take more passes over the texts.
WORDS_AT_ONCE = 2_000_000
PHRASES_AT_ONCE = 2_000_000
# Occurrences that a task counts together before it passes them on.
COUNTED_AT_ONCE = 2_000_000
# Bytes that part words (1) and those that end a piece as well (2).
BYTE_KINDS = np.zeros(256, np.uint8)
BYTE_KINDS[list(b" \t")] = 1
BYTE_KINDS[list(b".,;:!?\n\v\f\r")] = 2
SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """All words of the texts with small letters a-z, which text each is in, and whether it begins a piece."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]] if len(texts) else np.zeros(0, np.uint8)
    inside, kinds = edges[:-1] - edges[0], BYTE_KINDS[data]
    inside = inside[inside < len(data)]
    letter = kinds == 0
    begins, ends = letter.copy(), letter.copy()
    begins[1:] &= ~letter[:-1]
    ends[:-1] &= ~letter[1:]
    begins[inside] = letter[inside]
    last = inside[inside > 0] - 1
    ends[last] = letter[last]
    begin = np.flatnonzero(begins)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(ends) + 1 - begin)])
    words = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(SMALL[data[letter]]))
    text = np.searchsorted(edges - edges[0], begin, side="right") - 1 if len(texts) else begin
    piece = np.cumsum(kinds == 2)[begin] if len(data) else begin
    fresh = np.ones(len(begin), bool)
    fresh[1:] = (np.diff(piece) > 0) | (np.diff(text) > 0)
    return words, text, fresh


def _count_words(docs: DataFrame) -> DataFrame:
    """How often each language (lang) has each word; the row without a word counts all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            words, text, _ = split_words(part.column("text"))
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text].astype(np.int64)
            found = words.dictionary_encode()
            key, count = np.unique(lang * len(found.dictionary) + found.indices.to_numpy(), return_counts=True)
            every = np.bincount(lang, minlength=len(langs.dictionary))
            width = max(len(found.dictionary), 1)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.concat_arrays([langs.dictionary.take(pa.array(key // width)), langs.dictionary]),
                "word": pa.concat_arrays([found.dictionary.take(pa.array(key % width)).cast(pa.string()),
                                          pa.nulls(len(every), pa.string())]),
                "count": np.concatenate([count, every])})

    return docs.mapInArrow(run, "lang string, word string, count long").groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _number(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write the rows with an `id` from 1 without gaps; also returns how many there are.

    Ids follow the written partitions, over one count for each of them.
    """
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    stored = materialize(rows.withColumn("part", F.spark_partition_id()).withColumn("row", row), name)
    sizes = sorted(tuple(r) for r in stored.groupBy("part").count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).astype(int).tolist()
    if not sizes:
        return stored.select(*rows.columns, F.lit(0).cast("long").alias("id")), 0
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "part int, start long")
    return stored.join(F.broadcast(starts), "part").select(*rows.columns, (F.col("start") + F.col("row") + 1).alias("id")), before[-1]


def _encode(docs: DataFrame, words: DataFrame, count: int) -> DataFrame:
    """Every text as the numbers of its frequent words (`ids`, 4-byte integers); 0 stands for other words and between pieces."""
    spark = docs.sparkSession
    coded = docs.select("lang", "text", F.lit(None).cast("binary").alias("ids"))
    parts = max(1, math.ceil(count / WORDS_AT_ONCE))
    for number in range(parts):
        low = number * WORDS_AT_ONCE
        table = words.where((F.col("id") > low) & (F.col("id") <= low + WORDS_AT_ONCE)).select("lang", "word", "id").toArrow()
        known = {lang: table.filter(pc.equal(table["lang"], lang)) for lang in table["lang"].unique().to_pylist()}
        shared = spark.sparkContext.broadcast({
            lang: (t["word"].combine_chunks().cast(pa.large_string()), np.append(t["id"].to_numpy(), 0).astype("<i4"))
            for lang, t in known.items()})
        last = number == parts - 1

        def run(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in slices(batch)):
                found, text, fresh = split_words(part.column("text"))
                langs = part.column("lang").dictionary_encode()
                lang = langs.indices.to_numpy()[text]
                ids = np.zeros(len(found), "<i4")
                for i, name in enumerate(langs.dictionary.to_pylist()):
                    if name in shared.value:
                        dictionary, numbers = shared.value[name]
                        own = np.flatnonzero(lang == i)
                        ids[own] = numbers[pc.fill_null(pc.index_in(found.take(pa.array(own)), dictionary), -1).to_numpy()]
                place = np.arange(len(ids)) + np.cumsum(fresh)  # one 0 before each piece
                flat = np.zeros(len(ids) + int(fresh.sum()), "<i4")
                flat[place] = ids
                edges = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=part.num_rows)
                                                       + np.bincount(text[fresh], minlength=part.num_rows))])
                if part.column("ids").null_count < part.num_rows:  # each word was found in one pass at most
                    flat += np.frombuffer(b"".join(part.column("ids").to_pylist()), "<i4")
                coded_ids = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                    None, pa.py_buffer((edges * 4).astype("<i4")), pa.py_buffer(flat)])
                rest = [] if last else [part.column("lang"), part.column("text")]
                yield pa.RecordBatch.from_arrays([*rest, coded_ids], ([] if last else ["lang", "text"]) + ["ids"])
            pa.default_memory_pool().release_unused()

        coded = materialize(coded.mapInArrow(run, "ids binary" if last else "lang string, text string, ids binary"), "word-ids")
        shared.destroy()
    return coded


def _positions(batch: pa.RecordBatch) -> np.ndarray:
    """The word numbers of all texts one after another, with room for a longest phrase at the end."""
    ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<i4")
    return np.concatenate([ids, np.zeros(LONGEST, np.int32)]).astype(np.int64)


def _through_tries(coded: DataFrame, phrases: DataFrame | None, count: int, vocabulary: int, least: int,
                   work: Callable[[PhraseTrie, Iterator[np.ndarray]], Iterator[tuple]], name: str) -> DataFrame:
    """Run `work` on all texts with every part of the trie of `phrases`, and add up the counts of each phrase it yields.

    Returns the phrases (head, tail, count) that occur at least `least` times. Parts share no phrase.
    """
    spark = coded.sparkSession
    parts = max(1, math.ceil((count + vocabulary) / PHRASES_AT_ONCE))
    results = []
    for part in range(parts):
        keys = [np.zeros(0, np.int64)] * 2
        if phrases is not None:
            own = phrases.where(F.shiftright("head", 32) % parts == part).select("head", "tail").toArrow()
            keys = [own[c].to_numpy() for c in ("head", "tail")]
        shared = spark.sparkContext.broadcast(PhraseTrie(*keys, vocabulary, part, parts))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            texts = (_positions(part) for batch in batches for part in slices(batch, "ids"))
            for head, tail, found in work(shared.value, texts):
                yield pa.RecordBatch.from_pydict({"head": head, "tail": tail, "count": found.astype(np.int64)})
                pa.default_memory_pool().release_unused()  # workers outlive their tasks

        sums = coded.mapInArrow(run, "head long, tail long, count long").groupBy("head", "tail").agg(F.sum("count").alias("count"))
        results.append(materialize(sums.where(F.col("count") >= least), name))
        shared.destroy()  # else every Python worker would keep it
    return reduce(DataFrame.unionByName, results)


def _candidates(length: int) -> Callable:
    """Yields every phrase of `length` frequent words that occurs and whose first words are a phrase of the trie."""

    def phrases(trie: PhraseTrie, keys: list[np.ndarray]) -> tuple:
        key, found = np.unique(np.concatenate(keys), return_counts=True)
        states, last = key >> 32, key & 0xFFFFFFFF
        head, tail = trie.head[states], trie.tail[states]
        if length == 2:
            return head | last, tail, found
        return head, tail | (last << 32 if length == 3 else last), found

    def work(trie: PhraseTrie, texts: Iterator[np.ndarray]) -> Iterator[tuple]:
        keys = []
        for words in texts:
            n = len(words) - LONGEST
            states = trie.start(words[:n])
            for k in range(1, length - 1):
                states = trie.step(states, words[k:k + n])
            last = words[length - 1:length - 1 + n]
            both = (states > 0) & (last > 0)
            keys.append(states[both] << 32 | last[both])
            if sum(map(len, keys)) >= COUNTED_AT_ONCE:
                yield phrases(trie, keys)
                keys = []
        if keys:
            yield phrases(trie, keys)

    return work


def _occurrences(trie: PhraseTrie, texts: Iterator[np.ndarray]) -> Iterator[tuple]:
    """Counts how often each word and phrase of the trie occurs in all texts of a task."""
    total = np.zeros(len(trie.head), np.int64)
    for words in texts:
        n = len(words) - LONGEST
        states = trie.start(words[:n])
        for k in range(1, LONGEST + 1):
            total += np.bincount(states, minlength=len(total))
            if k < LONGEST:
                states = trie.step(states, words[k:k + n])
    total[0] = 0
    seen = np.flatnonzero(total)
    yield trie.head[seen], trie.tail[seen], total[seen]


def _words_of(head: str = "head", tail: str = "tail") -> Column:
    """The word numbers of a phrase."""
    low = 0xFFFFFFFF
    return F.filter(F.array(F.shiftright(head, 32), F.col(head).bitwiseAND(low), F.shiftright(tail, 32), F.col(tail).bitwiseAND(low)),
                    lambda x: x > 0)


def _keys_of(words: Column, side: str) -> list[Column]:
    """The two keys of a phrase given as word numbers."""
    at = lambda i: F.coalesce(F.get(words, F.lit(i)), F.lit(0).cast("long"))
    return [F.shiftleft(at(0), 32).bitwiseOR(at(1)).alias(f"{side}head"), F.shiftleft(at(2), 32).bitwiseOR(at(3)).alias(f"{side}tail")]


def _score(counts: DataFrame) -> DataFrame:
    """Each phrase with the counts `l` and `r` of its parts at the cut where its score is lowest."""
    phrases = counts.where(F.col("head").bitwiseAND(0xFFFFFFFF) > 0).withColumn("words", _words_of())
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("head", "tail", F.col("count").alias("a"), "cut", *_keys_of(F.slice("words", F.lit(1), F.col("cut")), "l_"),
                       *_keys_of(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), "r_"))
    for side in "lr":
        cuts = cuts.join(counts.select(F.col("head").alias(f"{side}_head"), F.col("tail").alias(f"{side}_tail"),
                                       F.col("count").alias(side)), [f"{side}_head", f"{side}_tail"])
    score = F.expr("(2000000 * cast(a as decimal(28, 0))) div (cast(l as decimal(28, 0)) + r)")
    return cuts.groupBy("head", "tail", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")).select(
        "head", "tail", "a", "low.l", "low.r", "low.score")


def _largest_container(counts: DataFrame) -> DataFrame:
    """For each phrase of two words or more inside longer ones, the highest count among those."""
    longer = counts.where(F.col("tail") > 0).withColumn("words", _words_of())
    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.slice("words", at, size))))
    inner = longer.select("count", F.explode(spans).alias("inner")).select("count", *_keys_of(F.col("inner"), ""))
    return inner.groupBy("head", "tail").agg(F.max("count").alias("longer"))


def mine_phrases(docs: DataFrame, least: int = 30, top: int = 2_000, share: int = 80, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The `top` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are runs between blanks, in small letters a-z, and phrases do not
    cross `.,;:!?` or line ends. A phrase counts from `least` occurrences
    (a, overlaps included). Its score is floor(2,000,000 * a / (l + r)), with l
    and r the occurrences of its two parts, at the cut where that is lowest (the
    first such). Phrases within a longer one that has at least `share` percent
    of their occurrences are dropped. n counts all words of the language. Ties
    go to the more frequent phrase, then by text.

    A null text has no words; a null language is `und`. Repeated rows count each
    time. An empty table gives no rows.
    """
    rows = spread(docs.select(F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("und")).alias("lang"),
                              F.col(f"`{text_col}`").cast("string").alias("text")))
    frequent = materialize(_count_words(rows).where((F.col("count") >= least) | F.col("word").isNull()), "words")
    words, vocabulary = _number(frequent.where(F.col("word").isNotNull()).select("lang", "word"), "numbered-words")
    coded = _encode(rows, words, vocabulary)

    phrases, count = None, 0
    for length in range(2, LONGEST + 1):
        more = _through_tries(coded, phrases, count, vocabulary, least, _candidates(length), f"phrases-{length}")
        phrases, count = more if phrases is None else phrases.unionByName(more), count + more.count()
    counts = _through_tries(coded, phrases, count, vocabulary, least, _occurrences, "phrase-counts")

    kept = _score(counts).join(_largest_container(counts), ["head", "tail"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(28,0)") * 100 < F.col("a").cast("decimal(28,0)") * share))
    first = words.select(F.col("id").alias("first"), "lang")
    kept = kept.withColumn("first", F.shiftright("head", 32)).join(first, "first")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = kept.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)  # the texts only decide ties
    spelled = near.select("lang", "head", "tail", "a", "l", "r", "score", F.posexplode(_words_of()).alias("at", "id"))
    spelled = spelled.join(words.select("id", "word"), "id").groupBy("lang", "head", "tail", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    totals = frequent.where(F.col("word").isNull()).select("lang", F.col("count").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents table."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
