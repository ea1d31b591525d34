"""Spans found in texts, and a digest of them for each document."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from voltsift.llm.batches import id_type

# Character offsets, end exclusive; `exact` marks spans of fixed patterns.
SPANS = "array<struct<kind:string,start:int,end:int,exact:boolean>>"


def span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """How many exact spans of each kind a document has, the SHA-256 of those spans as text, and all spans as text."""
    def join(spans: list[dict]) -> str:
        return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)

    def work(batches):
        for b in batches:
            spans = b.column("spans").to_pylist()
            exact = [[x for x in s if x["exact"]] for s in spans]
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"),
                **{f"n_{k}": pa.array([sum(x["kind"] == k for x in s) for s in exact], pa.int64()) for k in kinds},
                "base_sha256": pa.array([hashlib.sha256(join(s).encode()).hexdigest() for s in exact], pa.string()),
                "spans": pa.array([join(s) for s in spans], pa.string())})

    counts = ", ".join(f"n_{k} long" for k in kinds)
    return found.mapInArrow(work, f"doc_id {id_type(found, 'doc_id')}, {counts}, base_sha256 string, spans string")
