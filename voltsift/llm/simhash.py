"""Near-duplicate documents by SimHash fingerprints, linked at a small bit distance.

Fingerprints that differ in few bits are found with the general pigeonhole
principle: the 64 bits are split into groups, correlated bits together, and
each group gets its own distance threshold. Two fingerprints within the total
distance are within the threshold of at least one group. The thresholds come
from a dynamic program over the number of comparisons expected of each, which
is estimated from bit statistics of all fingerprints.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, id_type, map_texts
from voltsift.llm.components import connected_components
from voltsift.session import materialize

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints compared with one another in one step of one task; larger buckets are split into blocks.
BLOCK = 20_000
# What a shuffled probe costs, in comparisons of two fingerprints.
PROBE_COST = 300


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer; 0 without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = [xxh64_intdigest(b" ".join(words), 42)]
    else:
        hashes = [xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle_words)))]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65_536):
        some = np.array(hashes[i:i + 65_536], "<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash (XXH64 of the text) and fp (the fingerprint as a signed long) of every document."""
    def start():
        def work(rows: pa.RecordBatch) -> dict:
            found = [fingerprint(t, shingle_words) for t in rows.column("text").to_pylist()]
            return {"doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"),
                    "fp": np.array(found, np.uint64).view(np.int64)}
        return work

    rows = documents(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    return map_texts(rows, start, f"doc_id {id_type(docs, id_col)}, text_hash long, fp long")


def bit_statistics(values: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each two bits how many have both set (the diagonal: that bit)."""
    def count(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = np.unpackbits(np.ascontiguousarray(batch.column("fp").to_numpy()).view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            for i in range(0, len(bits), 65_536):
                total += bits[i:i + 65_536].T @ bits[i:i + 65_536]
            n += len(bits)
        yield pa.RecordBatch.from_pydict({
            "bit": pa.array(range(BITS + 1), pa.int32()),
            "both": pa.array([*total.tolist(), [float(n)] * BITS], pa.list_(pa.float64()))})

    parts = values.select("fp").mapInArrow(count, "bit int, both array<double>")
    sums = (parts.select("bit", F.posexplode("both")).groupBy("bit", "pos").agg(F.sum("col").alias("n")).collect())
    table = np.zeros((BITS + 1, BITS))
    for r in sums:
        table[r["bit"], r["pos"]] = r["n"]
    return int(table[BITS, 0]), table[:BITS]


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into groups of about equal size, each grown from the strongest remaining correlation."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    tie = np.abs((both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for g in range(groups):
        size = len(free) // (groups - g)
        inner = tie[np.ix_(free, free)] - 2 * np.eye(len(free))
        group = [free[int(inner.max(axis=1).argmax())]]
        while len(group) < size:
            rest = [b for b in free if b not in group]
            group.append(rest[int(tie[np.ix_(rest, group)].sum(axis=1).argmax())])
        free = [b for b in free if b not in group]
        out.append(sorted(group))
    return out


def _expected_pairs(n: int, both: np.ndarray, bits: list[int], threshold: int) -> float:
    """Pairs of fingerprints expected to share a key of the group with `threshold` of its bits masked."""
    p = np.diag(both)[bits] / max(n, 1)
    agree = p ** 2 + (1 - p) ** 2
    masked = np.zeros(threshold + 1)
    masked[0] = 1
    for a in agree:  # elementary symmetric sums of 1 / a: the ways to leave out that many bits
        masked[1:] += masked[:-1] / a
    tied = 1.0
    for i, j in combinations(range(len(bits)), 2):
        p11 = both[bits[i], bits[j]] / max(n, 1)
        cells = np.array([p11, p[i] - p11, p[j] - p11, 1 - p[i] - p[j] + p11])
        tied *= float((cells ** 2).sum()) / (agree[i] * agree[j])
    return min(n * n / 2 * math.comb(len(bits), threshold),
               n * n / 2 * float(np.prod(agree)) * masked[threshold] * tied)


def plan_masks(n: int, both: np.ndarray, distance: int = MAX_DISTANCE) -> list[int]:
    """The bit masks whose keys catch every two fingerprints within `distance`, at the least expected work.

    For each number of groups m the thresholds sum to distance - m + 1, with -1
    for a group that isn't probed. A group with threshold t is probed once for
    each way to mask t of its bits: keys that differ in t bits or fewer agree under one of them.
    """
    best: tuple[float, list[int]] = (math.inf, [])
    for m in range(1, distance + 2):
        # After each group, the least cost for each sum of thresholds so far.
        state: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in group_bits(n, both, m):
            options = [(-1, 0.0)] + [
                (t, PROBE_COST * n * math.comb(len(bits), t) + _expected_pairs(n, both, bits, t))
                for t in range(distance - m + 2) if math.comb(len(bits), t) <= 3000]
            after: dict[int, tuple[float, list]] = {}
            for total, (cost, chosen) in state.items():
                for t, more in options:
                    if cost + more < after.get(total + t, (math.inf,))[0]:
                        after[total + t] = (cost + more, [*chosen, (bits, t)])
            state = after
        cost, chosen = state.get(distance - m + 1, (math.inf, []))
        if cost < best[0]:
            best = (cost, [sum(1 << b for b in bits) & ~sum(1 << b for b in out)
                           for bits, t in chosen if t >= 0 for out in combinations(bits, t)])
    return best[1]


def link_block(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within `distance`, directly or over others: at most one less than values.

    Values are taken up from a queue and compared with those not reached yet, so
    a dense group costs one comparison for each member, not for each pair.
    """
    rest, a, b = np.unique(values), [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                a.append(np.full(len(found), root)), b.append(found)
                queue.extend(found)
    return (np.concatenate(a), np.concatenate(b)) if a else (rest[:0], rest[:0])


def _link_sorted(batches, distance: int):
    """Links within each run of equal (mask, key, block), from rows sorted by those."""
    def compare(keys: np.ndarray, values: np.ndarray):
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        sizes = np.diff(np.r_[first, len(keys)])
        run = np.repeat(np.arange(len(first)), sizes)
        small = np.repeat(sizes <= 8, sizes)
        a, b = [], []
        for step in range(1, 8):  # small runs: neighbours at every step, for all runs at once
            same = np.flatnonzero((run[step:] == run[:-step]) & small[step:])
            close = same[np.bitwise_count(values[same] ^ values[same + step]) <= distance]
            a.append(values[close]), b.append(values[close + step])
        for i in np.flatnonzero(sizes > 8):
            x, y = link_block(values[first[i]:first[i] + sizes[i]], distance)
            a.append(x), b.append(y)
        return pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    keys, values = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.column_stack([batch.column(c).to_numpy().astype(np.int64)
                                                      for c in ("mask", "key", "block")])])
        values = np.concatenate([values, batch.column("fp").to_numpy().view(np.uint64)])
        whole = len(keys) - int((keys == keys[-1]).all(axis=1).sum()) if len(keys) else 0
        if whole:  # the last run may go on in the next batch
            yield compare(keys[:whole], values[:whole])
            keys, values = keys[whole:], values[whole:]
    if len(keys):
        yield compare(keys, values)


def link_fingerprints(distinct: DataFrame, distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect every two fingerprints within `distance`, directly or over others.

    `distinct` has each fingerprint once, as the signed long `fp`. A bucket of
    more than `block` fingerprints is dealt into blocks, and every two of its
    blocks are compared in a task of their own: no bucket is cut short, and none fills a task.
    """
    n, both = bit_statistics(distinct)
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in plan_masks(n, both, distance)]
    probes = distinct.select("fp", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask", "bits"))
    probes = probes.select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    large = (probes.groupBy("mask", "key").count().where(F.col("count") > block)
             .select("mask", "key", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (probes.join(large, ["mask", "key"], "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("mask", "key", "fp",
                     (F.least(own, "other") * F.col("blocks") + F.greatest(own, "other")).alias("block")))
    sorted_rows = dealt.repartition("mask", "key", "block").sortWithinPartitions("mask", "key", "block")
    return sorted_rows.mapInArrow(lambda batches: _link_sorted(batches, distance), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and group: doc_id, text_hash, fp, first_id, first_hash.

    Documents belong together if a chain of fingerprints, each within `distance`
    bits of the next, connects them; `first_id` is the smallest id of the group
    (nulls last) and `first_hash` that row's text hash. Equal fingerprints are
    merged before any comparison, so exact copies cost nothing further. A null
    or empty text has fingerprint 0. An empty table gives no rows.
    """
    rows = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_hash")).alias("first")
    distinct = materialize(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    links = materialize(link_fingerprints(distinct.select("fp"), distance), "fingerprint-links")
    roots = connected_components(links)
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    group = rooted.groupBy("root").agg(F.min("first").alias("first"))
    named = rooted.select("fp", "root").join(group, "root").select(
        "fp", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    return rows.join(named, "fp").select("doc_id", "text_hash", "fp", "first_id", "first_hash")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents, with all their columns, without near duplicates: of each group the one with the smallest id.

    Rows repeated as a whole count as copies, so one of them stays.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    # One type on both sides, so that the join's shuffle also serves the window.
    key = lambda i, h: F.struct(F.col(i).alias("id"), h.alias("hash")).cast(f"struct<id:{id_type(docs, id_col)},hash:bigint>").alias("key")
    first = groups.select(key("first_id", F.col("first_hash"))).distinct()
    # The columns travel as one, so that none can clash; equal keys include null ids.
    rows = documents(docs, id_col, text_col, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")).select(
        key("doc_id", F.xxhash64("text")), "row")
    one = Window.partitionBy("key").orderBy("key")
    return rows.join(first, "key").withColumn("copy", F.row_number().over(one)).where("copy = 1").select("row.*")


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: doc_id, fingerprint, component_id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first_id").alias("component_id"))
