"""Isolation forests on Spark: per-group fits, node-table models and scoring.

Two shapes of work:

* Bounded groups (the latest 100 readings of a meter, one sliding window):
  `fit_score_groups` fits and scores each group inside one `applyInPandas`
  call. The group's size is bounded by construction.
* Unbounded groups (all readings of a meter): `IsolationForest.fit` draws a
  hash-ordered sample pool per group (a filter on the hash, then a top-k of
  at most numTrees * maxSamples rows), fits the group's trees from the pool,
  and stores them as a node table. Scoring maps over the rows where they lie
  when the node table is small enough to broadcast; otherwise bounded chunks
  of each group's rows meet the group's trees in a cogroup.

Thresholds follow `voltsift.operators.thresholds`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltsift.operators import forest_kernel as K
from voltsift.operators.joins import join_small
from voltsift.operators.thresholds import contamination_k, kth_smallest, label_above
from voltsift.session import compute_partitions, materialize, spread

NODE_FIELDS = [
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.LongType()),
    T.StructField("depth", T.IntegerType()),
    T.StructField("feature", T.IntegerType()),
    T.StructField("split", T.DoubleType()),
    T.StructField("size", T.LongType()),
]

# Largest node table collected and broadcast to scoring tasks (rows; about 80 forests of 100 trees); beyond it, chunked cogroup.
BROADCAST_NODES = 200_000
# Rows of one group scored together in the cogroup path.
CHUNK_ROWS = 50_000


def _fraction(contamination) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(str(contamination))
    return f.numerator, f.denominator


def _matrix(series: pd.Series) -> np.ndarray:
    """Rows of an array<double> column as an (n, d) float matrix."""
    if len(series) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _group_key(key_values) -> int:
    return K.text_key(*[None if (isinstance(v, float) and np.isnan(v)) else v for v in key_values])


def fit_score_arrays(X, ids, group_key: int, seed: int, num_trees: int, max_samples: int,
                     max_depth: int | None):
    """Fit one forest on the rows of a bounded group and score the same rows."""
    n = X.shape[0]
    if n < 2:
        return np.full(n, 0.5)
    psi = min(max_samples, n)
    depth = K.depth_limit(psi, max_depth)
    if n <= K.SMALL_WINDOW and n <= max_samples:
        units = K.fit_score_small_windows(X[None], np.array([group_key], dtype=np.uint64), seed, num_trees, depth)[0]
    else:
        f = K.fit_forest_arrays(X, ids, group_key, seed, num_trees, max_samples, max_depth)
        units = K.path_sums(X, f["feature"], f["split"], f["units"], f["depth"])
    return K.scores_from_units(units, num_trees, psi)


def fit_score_groups(
    df: DataFrame,
    by: Sequence[str],
    features: str = "features",
    id_col: str = "ID",
    keep: Sequence[str] = (),
    contamination=0.1,
    num_trees: int = 100,
    max_samples: int = 256,
    max_depth: int | None = 4,
    seed: int = 42,
    score_col: str = "anomalyScore",
    prediction_col: str = "prediction",
) -> DataFrame:
    """Fit a forest per group, score the group's rows and flag its top share.

    For bounded groups only (each group is handled by one Python worker).
    `contamination` is a share, or "auto" to flag scores above 0.5.
    Groups with fewer than two rows score 0.5 and are not flagged. Rows are
    ordered by `id_col` inside the group, so input order never matters.
    """
    by = list(by)
    keep = [c for c in keep if c not in by and c != id_col]
    in_fields = {f.name: f for f in df.schema.fields}
    out_schema = T.StructType(
        [in_fields[c] for c in by]
        + [in_fields[id_col]]
        + [in_fields[c] for c in keep]
        + [T.StructField(score_col, T.DoubleType()), T.StructField(prediction_col, T.DoubleType())]
    )
    cols = by + [id_col] + keep

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(id_col, kind="stable").reset_index(drop=True)
        X = _matrix(pdf[features])
        ids = pdf[id_col].to_numpy(dtype=np.int64)
        scores = fit_score_arrays(X, ids, _group_key(key), seed, num_trees, max_samples, max_depth)
        n = len(scores)
        pred = np.zeros(n)
        if n >= 2:
            thr = 0.5 if contamination == "auto" else K.kth_threshold(scores, *_fraction(contamination))
            pred = (scores > thr).astype(np.float64)
        out = pdf[cols].copy()
        out[score_col] = scores
        out[prediction_col] = pred
        return out

    inputs = cols + ([features] if features not in cols else [])
    spark = df.sparkSession
    grouped = df.select(*inputs).repartition(compute_partitions(spark), *by)
    return grouped.groupBy(*by).applyInPandas(run, out_schema)


def hash_uniform(seed: int, cols: Sequence[str]):
    """A uniform number in [0, 1) from a 53-bit hash of (seed, cols), evaluated in the JVM."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))


def sample_pool(df: DataFrame, by: Sequence[str], id_col: str, counts: DataFrame, seed: int,
                num_trees: int, max_samples: int) -> DataFrame:
    """Per group, the min(n, numTrees * maxSamples) rows with the lowest hash u(seed, group, id).

    A filter on the hash first keeps about the pool size plus a wide safety
    margin, so the top-k that follows sees a bounded number of rows per group
    however large the group is. The fit checks that the pool is complete.
    """
    by = list(by)
    pool_max = num_trees * max_samples
    u = hash_uniform(seed, by + [id_col])
    n = F.col("_n").cast("double")
    target = F.least(n, F.lit(float(pool_max)))
    keep_frac = F.least(F.lit(1.0), (target + F.sqrt(target) * 8.0 + 64.0) / n)
    cand = join_small(df, counts.select(*by, F.col("n").alias("_n")), by).withColumn("_u", u)
    cand = cand.where(F.col("_u") < keep_frac)
    from pyspark.sql import Window

    w = Window.partitionBy(*by).orderBy(F.col("_u"), F.col(id_col))
    return (
        cand.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= F.least(F.col("_n"), F.lit(pool_max)))
        .drop("_r", "_u")
    )


def _node_rows(forest: dict) -> dict:
    feature, split, size, exists = forest["feature"], forest["split"], forest["size"], forest["exists"]
    t_idx, n_idx = np.nonzero(exists)
    depth = np.floor(np.log2(n_idx)).astype(np.int32)
    feat = feature[t_idx, n_idx].astype(np.int64)
    return {
        "tree": t_idx.astype(np.int32),
        "node": n_idx.astype(np.int64),
        "depth": depth,
        "feature": pd.Series(np.where(feat >= 0, feat, np.nan)).astype("Int32"),
        "split": np.where(feat >= 0, split[t_idx, n_idx], np.nan),
        "size": size[t_idx, n_idx].astype(np.int64),
    }


def fit_forests(df: DataFrame, by: Sequence[str], features: str = "features", id_col: str = "ID",
                num_trees: int = 100, max_samples: int = 256, max_depth: int | None = 4,
                seed: int = 42, counts: DataFrame | None = None) -> DataFrame:
    """Fit one forest per group of any size; returns the node table (by + tree, node, depth, feature, split, size).

    Groups with fewer than two rows get no trees. `feature` and `split` are null in leaves.
    """
    by = list(by)
    if counts is None:
        counts = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.where(F.col("n") >= 2)
    pool = sample_pool(df.select(*by, id_col, features), by, id_col, counts, seed, num_trees, max_samples)
    in_fields = {f.name: f for f in df.schema.fields}
    schema = T.StructType([in_fields[c] for c in by] + NODE_FIELDS)
    pool_max = num_trees * max_samples

    def run(key, pdf: pd.DataFrame) -> pd.DataFrame:
        n_total = int(pdf["_n"].iloc[0])
        if len(pdf) != min(n_total, pool_max):
            raise RuntimeError(f"incomplete sample pool for group {key}: {len(pdf)} of {min(n_total, pool_max)}")
        pdf = pdf.sort_values(id_col, kind="stable")
        X = _matrix(pdf[features])
        ids = pdf[id_col].to_numpy(dtype=np.int64)
        forest = K.fit_forest_arrays(X, ids, _group_key(key), seed, num_trees, max_samples, max_depth, n_total)
        rows = pd.DataFrame(_node_rows(forest))
        for name, value in zip(by, key):
            rows[name] = value
        return rows[[f.name for f in schema.fields]]

    grouped = pool.repartition(compute_partitions(df.sparkSession), *by)
    return grouped.groupBy(*by).applyInPandas(run, schema)


def _forest_arrays(nodes: dict[str, np.ndarray], num_trees: int) -> dict:
    """Rebuild dense forest arrays from the columns of one group's nodes (NaN feature and split in leaves)."""
    t, n = nodes["tree"].astype(np.int64), nodes["node"].astype(np.int64)
    depth = int(np.floor(np.log2(n.max())))
    nn = 2 ** (depth + 1)
    feature = np.full((num_trees, nn), -1, dtype=np.int16)
    split = np.zeros((num_trees, nn))
    size = np.zeros((num_trees, nn), dtype=np.int64)
    exists = np.zeros((num_trees, nn), dtype=bool)
    f = nodes["feature"].astype(np.float64)
    feature[t, n] = np.where(np.isnan(f), -1, f).astype(np.int16)
    split[t, n] = np.nan_to_num(nodes["split"].astype(np.float64))
    size[t, n] = nodes["size"]
    exists[t, n] = True
    psi = int(size[:, 1].max())
    units = K.leaf_path_units(size, exists, depth)
    return {"feature": feature, "split": split, "units": units, "psi": psi, "depth": depth}


# What scoring needs of a node.
_TREE_COLUMNS = ("tree", "node", "feature", "split", "size")


def forest_scores(X: np.ndarray, forest: dict, num_trees: int) -> np.ndarray:
    """Anomaly scores of rows X (n, d) in a rebuilt forest."""
    units = K.path_sums(X, forest["feature"], forest["split"], forest["units"], forest["depth"])
    return K.scores_from_units(units, num_trees, forest["psi"])


def list_matrix(rows: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """An array column as an (m, d) matrix of its m present values, and which rows have one."""
    present = rows[column].is_valid().to_numpy()
    m = int(present.sum())
    flat = pa.concat_arrays([c.flatten() for c in rows[column].chunks]) if m else pa.array([], pa.float64())
    return flat.to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(m, -1 if m else 0), present


def map_with_forests(df: DataFrame, nodes: DataFrame, by: Sequence[str], run: Callable[[pa.Table, dict | None], pa.Table],
                     schema: T.StructType, num_trees: int = 100, broadcast_nodes: int = BROADCAST_NODES,
                     chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Call `run(rows, forest)` on all rows of `df`, some rows of one group at a time; the forest is None if the group has none.

    When the node table has at most `broadcast_nodes` rows it is broadcast and
    rows are handled where they lie, with no shuffle. Otherwise groups of more
    than `chunk_rows` rows are cut into chunks of about that size by a hash of
    the row, and each chunk is cogrouped with its group's trees, one row for
    each group. No task holds more than one chunk, and trees never pass through the driver.
    """
    by = list(by)
    spark = df.sparkSession
    if nodes.limit(broadcast_nodes + 1).count() <= broadcast_nodes:
        pdf_nodes = nodes.select(*by, *_TREE_COLUMNS).toArrow().to_pandas()
        forests = {}
        if len(pdf_nodes):
            for key, part in pdf_nodes.groupby(by, sort=False):
                forests[key] = _forest_arrays({c: part[c].to_numpy() for c in _TREE_COLUMNS}, num_trees)
        shared = spark.sparkContext.broadcast(forests)

        def run_batches(batches):
            for batch in batches:
                rows = pa.Table.from_batches([batch])
                if rows.num_rows == 0:
                    continue
                for key, at in rows.select(by).to_pandas().groupby(by, sort=False, dropna=False).indices.items():
                    key = key if isinstance(key, tuple) else (key,)
                    yield from run(rows.take(pa.array(at)), shared.value.get(key)).to_batches()

        return spread(df).mapInArrow(run_batches, schema)

    counts = df.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows)).cast("long").alias("_chunks")).where("_chunks > 1")
    counts = materialize(counts, "chunks")
    n_chunks = F.coalesce("_chunks", F.lit(1))
    rows = join_small(df, counts, by, how="left").withColumn(
        "_chunk", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), n_chunks)).select(*df.columns, "_chunk")
    trees = nodes.groupBy(*by).agg(F.collect_list(F.struct(*_TREE_COLUMNS)).alias("_trees"))
    copies = join_small(trees, counts, by, how="left").select(
        *by, "_trees", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)).alias("_chunk"))

    def run_chunk(key, rows: pa.Table, trees: pa.Table) -> pa.Table:
        forest = None
        if trees.num_rows:
            parts = trees["_trees"].chunk(0).flatten()
            forest = _forest_arrays({c: parts.field(c).to_numpy(zero_copy_only=False) for c in _TREE_COLUMNS}, num_trees)
        return run(rows.drop_columns(["_chunk"]), forest)

    keys, parts = [*by, "_chunk"], compute_partitions(spark)
    return rows.repartition(parts, *keys).groupBy(*keys).cogroup(
        copies.repartition(parts, *keys).groupBy(*keys)).applyInArrow(run_chunk, schema)


def score_rows(df: DataFrame, nodes: DataFrame, by: Sequence[str], features: str = "features",
               num_trees: int = 100, score_col: str = "anomalyScore",
               broadcast_nodes: int = BROADCAST_NODES, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add `score_col` to every row from its group's forest; null for rows without features and groups without a forest.

    `map_with_forests` says how rows and forests meet.
    """
    def run(rows: pa.Table, forest: dict | None) -> pa.Table:
        scores = np.full(rows.num_rows, np.nan)
        if forest is not None:
            X, present = list_matrix(rows, features)
            scores[present] = forest_scores(X, forest, num_trees)
        return rows.append_column(score_col, pa.array(scores, from_pandas=True))

    schema = T.StructType(list(df.schema.fields) + [T.StructField(score_col, T.DoubleType())])
    return map_with_forests(df, nodes, by, run, schema, num_trees, broadcast_nodes, chunk_rows)


# ---------------------------------------------------------------------------
# Estimator and model
# ---------------------------------------------------------------------------


class _ForestParams(Params):
    featuresCol = Param(Params._dummy(), "featuresCol", "array<double> feature column", TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "unique row id column", TypeConverters.toString)
    groupCols = Param(Params._dummy(), "groupCols", "columns that key one forest each", TypeConverters.toListString)
    numTrees = Param(Params._dummy(), "numTrees", "trees per forest", TypeConverters.toInt)
    maxSamples = Param(Params._dummy(), "maxSamples", "rows drawn per tree", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth limit; -1 for ceil(log2 psi)", TypeConverters.toInt)
    contamination = Param(Params._dummy(), "contamination", "share flagged, or 'auto'", TypeConverters.toString)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    scoreCol = Param(Params._dummy(), "scoreCol", "output score column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "output label column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", idCol="ID", groupCols=[], numTrees=100, maxSamples=256,
                         maxDepth=-1, contamination="0.1", seed=42, scoreCol="anomalyScore",
                         predictionCol="prediction")

    def _depth(self):
        d = self.getOrDefault(self.maxDepth)
        return None if d is None or d < 0 else d

    def _settings(self) -> dict:
        return {p.name: self.getOrDefault(p) for p in self.params if self.hasDefault(p) or self.isSet(p)}


# Key column used when one forest covers the whole input.
_ALL = "_forest"


def _keyed(dataset: DataFrame, by: list) -> tuple[DataFrame, list]:
    if by:
        return dataset, by
    return dataset.withColumn(_ALL, F.lit(0)), [_ALL]


class IsolationForest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Isolation forest estimator; fits one forest per group of `groupCols` (one forest if empty).

    `contamination` is a share in [0, 1) or "auto" (fixed threshold 0.5).
    The fitted threshold of each group is the k-th smallest training score,
    k = n - floor(n * contamination). The unfitted estimator can be saved and
    loaded, alone or as a stage of a pipeline. A fit scores each training row
    once; trees, scores and thresholds are kept under the checkpoint folder.
    """

    def __init__(self, **kwargs):
        super().__init__()
        self._set(**{k: (str(v) if k == "contamination" else v) for k, v in kwargs.items()})

    def _fit(self, dataset: DataFrame) -> "IsolationForestModel":
        fcol, idc = self.getOrDefault(self.featuresCol), self.getOrDefault(self.idCol)
        T_ = self.getOrDefault(self.numTrees)
        train, by = _keyed(dataset.where(F.col(fcol).isNotNull()), list(self.getOrDefault(self.groupCols)))
        counts = materialize(train.groupBy(*by).agg(F.count(F.lit(1)).alias("n")), "group-sizes")
        nodes = materialize(fit_forests(train, by, fcol, idc, T_, self.getOrDefault(self.maxSamples), self._depth(),
                                        self.getOrDefault(self.seed), counts), "trees")
        model = IsolationForestModel(nodes, None, self._settings())
        model._scored = materialize(model._score(train), "training-scores")
        score, q = model.getOrDefault(model.scoreCol), self.getOrDefault(self.contamination)
        fitted = counts.where(F.col("n") >= 2)
        if q == "auto":
            thresholds = fitted.select(*by, F.lit(0.5).alias("threshold"))
        else:
            ranks = fitted.withColumn("k", contamination_k(F.col("n"), q))
            thresholds = kth_smallest(model._scored.where(F.col(score).isNotNull()), by, score, ranks)
        model.thresholds = materialize(thresholds, "thresholds")
        return model


class IsolationForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """Fitted forests (a node table) and per-group thresholds.

    Can be saved and loaded alone or as a stage of a fitted pipeline.
    """

    def __init__(self, nodes: DataFrame, thresholds: DataFrame | None, settings: dict):
        super().__init__()
        self.nodes = nodes
        self.thresholds = thresholds
        self._scored = None
        self._set(**{k: v for k, v in settings.items() if self.hasParam(k)})

    @property
    def hasSummary(self) -> bool:
        """True for a model just fitted; a model loaded from storage carries no summary."""
        return self._scored is not None

    @property
    def training_labels(self) -> DataFrame:
        """The rows that the model was fitted to, with score, threshold and prediction, as `transform` would give them.

        They were scored once, during the fit. Rows without features are left out.
        """
        if self._scored is None:
            raise RuntimeError("no training summary: the model was loaded from storage")
        return self._labelled(self._scored)

    @property
    def summary(self) -> DataFrame:
        """Per group: training rows (num_rows) and those flagged by the fitted threshold (num_anomalies)."""
        prediction = F.col(self.getOrDefault(self.predictionCol))
        return self.training_labels.where(prediction.isNotNull()).groupBy(*self.getOrDefault(self.groupCols)).agg(
            F.count(F.lit(1)).alias("num_rows"), F.count_if(prediction == 1.0).alias("num_anomalies"))

    def _score(self, dataset: DataFrame) -> DataFrame:
        """Rows keyed for scoring (with the constant key column when ungrouped) plus the score."""
        keyed, by = _keyed(dataset, list(self.getOrDefault(self.groupCols)))
        return score_rows(keyed, self.nodes, by, self.getOrDefault(self.featuresCol),
                          self.getOrDefault(self.numTrees), self.getOrDefault(self.scoreCol))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        """Score rows of groups that have a model and flag those above the group's threshold.

        Rows of groups without a forest keep a null score and a null prediction.
        """
        return self._labelled(self._score(dataset))

    def _labelled(self, scored: DataFrame) -> DataFrame:
        groups = list(self.getOrDefault(self.groupCols))
        labeled = label_above(scored, self.thresholds, groups or [_ALL], self.getOrDefault(self.scoreCol),
                              self.getOrDefault(self.predictionCol))
        return labeled if groups else labeled.drop(_ALL)

    def write(self) -> MLWriter:
        """Writer of the parameters, the node table and the thresholds, to any Hadoop file system."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: IsolationForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.nodes.write.parquet(f"{path}/nodes")
        self.model.thresholds.write.parquet(f"{path}/thresholds")


class _ModelReader(MLReader):
    def load(self, path: str) -> IsolationForestModel:
        spark = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = IsolationForestModel(spark.read.parquet(f"{path}/nodes"), spark.read.parquet(f"{path}/thresholds"), {})
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
