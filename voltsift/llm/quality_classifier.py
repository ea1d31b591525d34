"""Document quality from its passages: attention-based multiple-instance learning.

Labels are known for whole documents only. Every passage is encoded; a gated
attention network, trained from document labels, learns which passages matter,
and the attention-weighted mean of the encoded passages is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltsift.llm.batches import documents, map_texts
from voltsift.llm.labelled import fitting_sample, is_held_out

PASSAGE_BYTES = 600
ROWS_PER_CLASS = 4_000
HIDDEN = 32
# Kinds of bytes: capitals, small letters, digits, spaces, line ends, each sign below, other signs, beyond ASCII.
SIGNS = b".,!|'\"-:;"
KINDS = len(SIGNS) + 7
HASHES = 256


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, KINDS - 2, np.int64)
    kinds[65:91], kinds[97:123], kinds[48:58], kinds[32], kinds[10], kinds[128:] = 0, 1, 2, 3, 4, KINDS - 1
    for i, sign in enumerate(SIGNS):
        kinds[sign] = 5 + i
    return kinds


BYTE_KINDS = _byte_kinds()
FEATURES = KINDS * KINDS + 3


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of about 600 bytes, and the number of passages of each text (at least one).

    Features are the shares of neighbouring kinds of bytes, how concentrated the
    passage's six-byte sequences are (repetition within it), the share of the
    document's lines that repeat an earlier one, and the passage's length.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    flat = np.frombuffer(b"".join(data), np.uint8)
    total = int(counts.sum())
    out = np.zeros((total, FEATURES), np.float32)
    if len(flat):
        offset = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        passage = np.repeat(first, sizes) + offset // PASSAGE_BYTES
        length = np.bincount(passage, minlength=total)[:, None]
        out[:, -1] = np.log1p(length[:, 0])
        length = np.maximum(length, 1)
        kinds = BYTE_KINDS[flat]
        pairs = passage[1:] * KINDS ** 2 + kinds[:-1] * KINDS + kinds[1:]
        pairs = np.bincount(pairs[offset[1:] > 0], minlength=total * KINDS ** 2)  # none begins in the text before
        out[:, :KINDS ** 2] = np.sqrt(pairs.reshape(total, -1) / length)
        if len(flat) > 5:
            code = np.zeros(len(flat) - 5, np.uint32)
            for k in range(6):
                code = code * np.uint32(0x01000193) ^ flat[k:len(flat) - 5 + k]
            some = passage[5:] * HASHES + (code * np.uint32(0x9E3779B1) >> np.uint32(24))
            some = np.bincount(some[offset[5:] >= 5], minlength=total * HASHES).reshape(total, -1)
            out[:, -3] = np.sqrt((some.astype(np.float32) ** 2).sum(axis=1) / length[:, 0] ** 2)
    repeated = []
    for d in data:
        lines = [x for x in d.split(b"\n") if x.strip()]
        repeated.append(1 - len(set(lines)) / len(lines) if lines else 0.0)
    out[:, -2] = np.repeat(repeated, counts)
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Network weights; `center` and `scale` standardise the features."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        """Everything between the features of passages and the score of their documents."""
        w, first = self.weights, np.cumsum(counts) - counts
        x = np.clip((x - self.center) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        logit = (content * gate) @ w["attend"]
        logit = np.exp(logit - np.repeat(np.maximum.reduceat(logit, first), counts))
        share = logit / np.repeat(np.add.reduceat(logit, first), counts)
        pooled = np.add.reduceat(share[:, None] * h, first)
        return {"x": x, "h": h, "content": content, "gate": gate, "share": share, "pooled": pooled,
                "score": _sigmoid(pooled @ w["score"] + w["bias"])}

    def gradients(self, x: np.ndarray, counts: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        w, f, first = self.weights, self.forward(x, counts), np.cumsum(counts) - counts
        error = (f["score"] - y) * weight / len(y)
        pooled = np.repeat(error[:, None] * w["score"], counts, axis=0)
        by_share = (f["h"] * pooled).sum(axis=1)
        logit = f["share"] * (by_share - np.repeat(np.add.reduceat(f["share"] * by_share, first), counts))
        both = logit[:, None] * w["attend"]
        content = both * f["gate"] * (1 - f["content"] ** 2)
        gate = both * f["content"] * f["gate"] * (1 - f["gate"])
        h = (f["share"][:, None] * pooled + content @ w["content"].T + gate @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ h, "shift": h.sum(axis=0), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
                "attend": (f["content"] * f["gate"]).T @ logit, "score": f["pooled"].T @ error, "bias": error.sum()}


def train(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 20, batch: int = 64, rate: float = 3e-3,
          seed: int = 7) -> PassageAttention:
    """Fit the network to documents given as arrays of passage features; classes count equally."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    model = PassageAttention(every.mean(axis=0), every.std(axis=0) + 1e-3, {
        "encode": draw(FEATURES, HIDDEN), "shift": np.zeros(HIDDEN, np.float32), "content": draw(HIDDEN, HIDDEN),
        "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "score": draw(HIDDEN), "bias": np.float32(0)})
    mean, square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen, step = order[at:at + batch], step + 1
            some = [bags[i] for i in chosen]
            found = model.gradients(np.concatenate(some), np.array([len(b) for b in some]), labels[chosen], balance[chosen])
            for k, g in found.items():  # Adam, with weights drawn slightly to zero
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g ** 2
                change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
                model.weights[k] = (model.weights[k] - rate * (1 - epoch / epochs) * (change + 1e-3 * model.weights[k])
                                    ).astype(np.float32)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                rows_per_class: int = ROWS_PER_CLASS) -> PassageAttention | None:
    """Train on at most `rows_per_class` documents of each class that are not held out; None if a class has none.

    Passages are encoded in Spark; the driver gets the features of the bounded sample only.
    """
    def start():
        def work(rows: pa.RecordBatch) -> dict:
            x, counts = encode_passages(rows.column("text").to_pylist())
            ends = np.cumsum(counts)
            return {"doc_id": rows.column("doc_id").cast(pa.string()), "label": rows.column("label"),
                    "passages": [p.astype("<f4").tobytes() for p in np.split(x, ends[:-1])]}
        return work

    sample = fitting_sample(docs, labels, "quality", rows_per_class, id_col, text_col)
    rows = map_texts(sample, start, "doc_id string, label int, passages binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"]))
    y = np.array([r["label"] for r in rows], float)
    if not len(y) or y.min() == y.max():
        return None
    return train([np.frombuffer(r["passages"], "<f4").reshape(-1, FEATURES) for r in rows], y)


def score_quality(docs: DataFrame, model: PassageAttention | None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score from 0 to 1.

    Null and empty texts are scored as one passage without bytes. Without a model every score is 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = documents(docs, id_col, text_col)

    def start():
        own = shared.value

        def work(part: pa.RecordBatch) -> dict:
            if own is None:
                return {"doc_id": part.column("doc_id"), "score": np.full(part.num_rows, 0.5)}
            x, counts = encode_passages(part.column("text").to_pylist())
            return {"doc_id": part.column("doc_id"), "score": own.forward(x, counts)["score"].astype(float)}
        return work

    return map_texts(rows, start, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def quality_scores(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out.

    doc_id, held_out, score, predicted (1 from a score of 0.3).
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.3).cast("int").alias("predicted"))
