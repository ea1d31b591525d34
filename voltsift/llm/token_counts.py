"""Token counts of a document's fields and sections from one encoding of the whole document."""

from __future__ import annotations

import base64
import os
import posixpath
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import id_type, map_texts

# How the tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Which section gets a token that lies in two: that of its first byte, its last, or the one with most of it.
RULES = ("first", "last", "most")


@lru_cache(maxsize=1)
def _encoding(path: str):
    """The tokenizer of a rank file, and the byte length of every token."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def _encode(tokenizer, text: str) -> np.ndarray:
    """Token ids of a text; white space that runs on for over 100,000 characters is encoded in pieces of that length."""
    try:
        return np.asarray(tokenizer.encode_to_numpy(text, disallowed_special=()), np.int64)
    except ValueError:  # the splitting pattern has run out of stack
        cuts = [0, *(m.end() for m in re.finditer(r"\s{100000}", text)), len(text)]
        if len(cuts) == 2:
            raise
        return np.concatenate([_encode(tokenizer, text[a:b]) for a, b in zip(cuts, cuts[1:])])


def attribute(ends: np.ndarray, sections: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens in each section.

    `ends` are the byte offsets at which tokens end, `sections` those at which
    sections begin (the first at 0). Both are sorted, so one merge joins the
    intervals. A token over several sections goes to one of them by `rule`;
    "most" compares the first section it touches with the last, and a tie goes to the first.
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(sections, starts, "right") - 1
    if rule != "first":
        last = np.searchsorted(sections, ends - 1, "right") - 1
        if rule == "last":
            first = last
        else:
            edge = np.append(sections, ends[-1:] if len(ends) else 0)
            first = np.where((last > first) & (ends - sections[last] > edge[first + 1] - starts), last, first)
    return np.bincount(first, minlength=len(sections))


def count_tokens(docs: DataFrame, fields: list[str], ranks_path: str, id_col: str = "doc_id",
                 rule: str = "first") -> DataFrame:
    """Tokens of every field and of every line of it: doc_id, n_tokens, field_tokens, section_tokens.

    The fields of a document are joined by line ends and encoded once, as one
    text; a section is a line with its line end. A null field is empty and still
    a section, so every field has at least one, and the sections add up to the document.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {', '.join(RULES)}")
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("")) for f in fields]
    lines = F.array(*[F.length(p) - F.length(F.replace(p, F.lit("\n"), F.lit(""))) + 1 for p in parts])
    rows = docs.select(F.col(id_col).alias("doc_id"), F.concat_ws("\n", *parts).alias("text"), lines.alias("lines"))

    def start():
        tokenizer, lengths = _encoding(ranks_path)

        def work(rows: pa.RecordBatch) -> dict:
            totals, by_field, by_section = [], [], []
            for text, lines in zip(rows.column("text").to_pylist(), rows.column("lines").to_pylist()):
                ids = _encode(tokenizer, text)
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                sections = np.concatenate([[0], np.flatnonzero(data == 10) + 1])
                counts = attribute(np.cumsum(lengths[ids]), sections, rule) if len(ids) else np.zeros(len(sections), int)
                totals.append(len(ids)), by_section.append(counts)
                by_field.append(np.add.reduceat(counts, np.cumsum([0, *lines[:-1]])))
            return {"doc_id": rows.column("doc_id"), "n_tokens": totals, "field_tokens": by_field,
                    "section_tokens": by_section}
        return work

    return map_texts(rows, start, f"doc_id {id_type(docs, id_col)}, n_tokens long, field_tokens array<long>, "
                                  "section_tokens array<long>")


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Tokens of the language, source and text of every document, and of each line.

    The rank file is byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names.
    """
    path = posixpath.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["lang", "source", "text"], path)
