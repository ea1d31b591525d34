"""Labelled documents for the classifiers: a bounded sample for fitting, and the rows held out from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents
from voltsift.session import materialize


def is_held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: every fifth by the CRC-32 of its id as text (false for a null id)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitting_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts and labels (0 or 1) of at most `rows_per_class` documents of each class that are not held out.

    The sample is chosen by a hash of the id, so reruns agree. Only ids and
    labels of the bounded sample are broadcast; texts stay where they are read.
    """
    usable = (labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label_id").isNotNull() & F.col("label").isin(0, 1) & ~is_held_out("label_id"))
              .groupBy("label_id").agg(F.max("label").alias("label")))
    order = [F.xxhash64(F.lit(label_col), "label_id"), F.col("label_id")]
    chosen = [usable.where(F.col("label") == k).orderBy(*order).limit(rows_per_class) for k in (0, 1)]
    texts = documents(docs, id_col, text_col)
    joined = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("label_id"))
    return materialize(joined.select("doc_id", "text", "label"), f"sample-{label_col}")
