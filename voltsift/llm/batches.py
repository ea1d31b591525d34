"""Running vectorised Python over whole texts, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text handed to one call of a worker function; a longer document is a slice of its own.
SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive runs of rows holding about `size` bytes of text each."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(lengths, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def map_texts(df: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str,
              size: int = SLICE_BYTES) -> DataFrame:
    """Map rows holding a `text` column through Python.

    `start` runs once per task and returns a function that turns a slice of
    rows into columns of `schema`, one output row for each input row or not.
    """
    arrow = to_arrow_schema(T._parse_datatype_string(schema))

    def run(batches):
        work = start()
        for batch in batches:
            for part in slices(batch, size=size):
                yield pa.RecordBatch.from_pydict(work(part), schema=arrow)
            pa.default_memory_pool().release_unused()  # workers outlive their tasks

    return df.mapInArrow(run, schema)


def documents(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """The id and text under fixed names, so that other columns of `df` cannot clash with results."""
    return df.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"), *more)


def id_type(df: DataFrame, id_col: str) -> str:
    """The id column's type as schema text."""
    return df.schema[id_col].dataType.simpleString()


def wrap_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """Each row's text beside its other columns as one value, `row`, so that none can clash in Python code."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != text_col]
    return docs.select(F.struct(*others).alias("row"), F.col(f"`{text_col}`").cast("string").alias("text"))


def unwrap_rows(rows: DataFrame, columns: list[str], text_col: str) -> DataFrame:
    """The documents that `wrap_rows` wrapped, with their `columns`."""
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.c{i}").alias(c) for i, c in enumerate(columns)])
