"""Flat token-id files with 64-bit document offsets, for training jobs that memory-map them.

A written folder holds, for each partition, `<name>.ids` (unsigned 16- or
32-bit little-endian token ids, documents one after another) and
`<name>.offsets` (one more 64-bit integer than documents: where each document
starts in the file), and a `parts` table that names the files in document
order with the global position of each file's first token.
"""

from __future__ import annotations

import os
import posixpath
import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, id_type, slices
from voltsift.llm.token_encoding import word_encoder
from voltsift.session import scratch_path


def _filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder URI or path, and the path within it."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
        fs.LocalFileSystem(), folder)


def read_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """A flat file as an array: memory-mapped on a mounted folder, fetched from a remote store."""
    store, path = _filesystem(folder)
    path = posixpath.join(path, name)
    if store.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read_buffer(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, append `end_id`, and write flat files under `folder` in ascending id order.

    Documents are range-partitioned by id (equal ids by text), so files follow
    one another in id order. A task streams its documents into files whose
    names are its own, and only the files of tasks that succeeded enter the
    `parts` table: a task that runs again after a lost executor leaves an
    unlisted file and no wrong result. A partition's base is the prefix sum of
    the token counts before it, over one row per partition.

    Returns the `parts` table: part, name, dtype, docs, tokens, base. A null
    text is an empty document (its end id alone); a null id comes first; an
    empty table gives no parts.
    """
    from tokenizers import Tokenizer

    width = "<u2" if max(end_id, Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1) < 2 ** 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        store, root = _filesystem(folder)
        part = TaskContext.get().partitionId()
        name, docs_seen, position = f"part-{part:06d}-{uuid4().hex}", 0, 0
        ids_file = offsets_file = id_file = None
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for piece in slices(batch, size=2_000_000):
                ids, counts = encoder.encode(piece.column("text"))
                if ids_file is None:
                    store.create_dir(root, recursive=True)
                    ids_file, offsets_file = (store.open_output_stream(posixpath.join(root, f"{name}.{kind}"))
                                              for kind in ("ids", "offsets"))
                    id_file = pa.ipc.new_stream(store.open_output_stream(posixpath.join(root, f"{name}.docs")),
                                                pa.schema([piece.schema.field("doc_id")]))
                    offsets_file.write(np.zeros(1, "<i8").tobytes())
                ends = np.cumsum(counts)
                ids_file.write(np.insert(ids, ends, end_id).astype(width).tobytes())
                offsets_file.write((position + ends + np.arange(1, len(ends) + 1)).astype("<i8").tobytes())
                id_file.write_batch(pa.record_batch([piece.column("doc_id")], ["doc_id"]))
                position, docs_seen = position + len(ids) + len(ends), docs_seen + len(ends)
            pa.default_memory_pool().release_unused()
        if docs_seen:
            ids_file.close(), offsets_file.close(), id_file.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [name], "dtype": [width],
                                              "docs": [docs_seen], "tokens": [position]})

    ordered = (documents(docs, id_col, text_col)
               .repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    written = ordered.mapInArrow(write, "part int, name string, dtype string, docs long, tokens long")
    listed = f"{folder.rstrip('/')}/written"
    written.write.parquet(listed)
    parts = docs.sparkSession.read.parquet(listed)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    parts.write.parquet(f"{folder.rstrip('/')}/parts")
    return docs.sparkSession.read.parquet(f"{folder.rstrip('/')}/parts")


def read_documents(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """One row per document of written token files: doc_id, start, n_tokens, ids_crc32.

    `start` counts the ids of all documents before it, `n_tokens` includes the
    end id, and the checksum is over the ids as little-endian 32-bit integers.
    """
    parts = spark.read.parquet(f"{folder.rstrip('/')}/parts")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _filesystem(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            ids = read_array(folder, f"{row['name']}.ids", row["dtype"])
            offsets = read_array(folder, f"{row['name']}.offsets", "<i8")
            at = 0
            with store.open_input_stream(posixpath.join(root, f"{row['name']}.docs")) as f:
                for docs in pa.ipc.open_stream(f):
                    edges = offsets[at:at + docs.num_rows + 1]
                    at += docs.num_rows
                    yield pa.record_batch(
                        [docs.column(0), pa.array(row["base"] + edges[:-1], pa.int64()),
                         pa.array(np.diff(edges), pa.int64()),
                         pa.array([zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(edges, edges[1:])], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = parts.repartition(max(spark.sparkContext.defaultParallelism * 2,
                                   int(spark.conf.get("spark.sql.shuffle.partitions"))), "part")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")



def encode_to_files(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 1) -> DataFrame:
    """Write token files under the shared folder and return what they hold for every document.

    The tokenizer defaults to word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    path = tokenizer_path or posixpath.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_path(spark, "token-files", uuid4().hex)
    write_token_files(docs, folder, path, end_id)
    return read_documents(spark, folder, id_type(docs, "doc_id"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written from the documents table."""
    return encode_to_files(spark.read.parquet(f"{tables_dir}/documents.parquet"))
