"""Random-forest load models with MLlib: presets, fitting, scoring and node tables.

One pooled forest is trained over many series at once, so training is a
distributed MLlib job; each series' level enters through its lag features.

Fitting input is laid out deterministically (hash-partitioned on the series
and time, sorted within partitions) so that refitting the same data with the
same seed gives the same forest.

A task of MLlib handles the statistics of every open node, however few rows it
has, so more tasks don't make deep trees faster.  Large forests are therefore
grown a few trees at a time, in fits that run side by side over the same rows.
The model holds these parts and averages them.  Of trees deeper than
``MLLIB_DEPTH``, MLlib grows the upper levels only (see ``deep_forest``).

A fitted forest can be turned into a node table (one row per tree node).  The
node table is small (bounded by trees times nodes, independent of the data)
and is what the recursive forecaster and the portable export use.
"""

from __future__ import annotations

import dataclasses
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import checkpointed, shared_path


@dataclasses.dataclass(frozen=True)
class ForestPreset:
    """Features, label and forest size of one model."""

    name: str
    features: tuple[str, ...]
    label: str
    trees: int
    depth: int
    seed: int = 42
    max_bins: int = 32


# The weekly peak model: 100 trees, seed 42, as deep as MLlib can grow them.
WEEKLY_PEAK = ForestPreset(
    "weekly_peak",
    ("hour", "day_of_week", "month", "day_of_year", "prev_day_avg", "prev_day_max", "prev_day_min"),
    "label", trees=100, depth=30)

# The hourly building model: 100 trees of depth 15, seed 42.
HOURLY = ForestPreset(
    "hourly",
    ("prev_hour", "prev_day", "hour", "day_of_week", "month", "avg_3h", "avg_24h"),
    "label", trees=100, depth=15)

# The next-hour zone model: 50 trees of depth 10 on the previous hour's load.
NEXT_HOUR = ForestPreset("next_hour", ("prev_hour",), "label", trees=50, depth=10)

PRESETS = {p.name: p for p in (WEEKLY_PEAK, HOURLY, NEXT_HOUR)}
#: Training rows of a partition.  Each one sends statistics of all open tree nodes, whatever its size.
ROWS_PER_PARTITION = 500_000
#: Trees of one fit.
TREES_PER_FIT = 10
#: Levels up to which MLlib grows whole trees.
MLLIB_DEPTH = 10


def _layout(train: DataFrame, key: str, order: str) -> DataFrame:
    n = 1 + train.count() // ROWS_PER_PARTITION
    return train.repartition(n, key, order).sortWithinPartitions(key, order)


def forest_fit(train: DataFrame, preset: ForestPreset, key: str = "series_id",
               order: str = "ts", checkpoint: bool = True) -> PipelineModel:
    """Fit the preset's forest on ``train`` (rows with features and label present).

    ``checkpoint=False`` skips the lineage cut, for input that is already a
    filter over a checkpointed table, unless several fits read it.
    """
    assembler = VectorAssembler(inputCols=list(preset.features), outputCol="features")
    # MLlib reads its input several times (metadata, split candidates, bagging);
    # a reliable checkpoint cuts the feature lineage so it is computed once.
    rows = train.dropna(subset=[*preset.features, preset.label])
    if preset.depth > MLLIB_DEPTH:
        return _fit_deep(rows, preset, key, order)
    rows = _layout(rows, key, order)
    firsts = range(0, preset.trees, TREES_PER_FIT)
    if checkpoint or len(firsts) > 1:
        rows = checkpointed(rows)
    rows = assembler.transform(rows).select("features", preset.label)
    names = ["prediction"] if len(firsts) == 1 else [f"_prediction_{first}" for first in firsts]

    def grow(first: int, name: str) -> RandomForestRegressionModel:
        return RandomForestRegressor(
            featuresCol="features", labelCol=preset.label, predictionCol=name,
            numTrees=min(TREES_PER_FIT, preset.trees - first), maxDepth=preset.depth, seed=preset.seed + first,
            featureSubsetStrategy="all", maxBins=preset.max_bins, maxMemoryInMB=256,
            subsamplingRate=1.0, bootstrap=True, cacheNodeIds=True).fit(rows)

    with ThreadPoolExecutor(len(firsts)) as pool:
        parts = list(pool.map(grow, firsts, names))
    if len(parts) == 1:
        return PipelineModel([assembler, *parts])
    total = " + ".join(f"{name} * {part.getNumTrees}" for name, part in zip(names, parts))
    mean = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(names)}), ({total}) / {preset.trees} AS prediction FROM __THIS__")
    return PipelineModel([assembler, *parts, mean])


def _fit_deep(train: DataFrame, preset: ForestPreset, key: str, order: str) -> PipelineModel:
    from meterflow.operators import deep_forest

    spark, n = train.sparkSession, train.count()
    # small tables are spread too, as each task draws and deals out rows for all trees
    tasks = 1 + max(n // ROWS_PER_PARTITION, min(n // 20_000, 32))
    rows = checkpointed(train.select(key, order, *preset.features, preset.label)
                        .repartition(tasks, key, order).sortWithinPartitions(key, order, *preset.features, preset.label))
    upper = min(8, max(3, (n // ROWS_PER_PARTITION).bit_length() + 2))
    assembler = VectorAssembler(inputCols=list(preset.features), outputCol="features")
    top = RandomForestRegressor(
        featuresCol="features", labelCol=preset.label, numTrees=preset.trees, maxDepth=upper, seed=preset.seed,
        featureSubsetStrategy="all", maxBins=preset.max_bins, subsamplingRate=1.0, bootstrap=True).fit(assembler.transform(rows))
    return PipelineModel([deep_forest.fit_branches(
        rows, n, preset, node_table(spark, PipelineModel([top])), preset.depth - upper,
        shared_path(spark, "models", f"deep-{uuid.uuid4().hex[:12]}"))])


def forest_parts(model: PipelineModel) -> list[RandomForestRegressionModel]:
    """The forests that ``model`` averages, in the order of their trees."""
    return [stage for stage in model.stages if isinstance(stage, RandomForestRegressionModel)]


def forest_predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows in bulk; adds ``prediction`` and drops the assembled vector."""
    return model.transform(rows).drop("features")


def node_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The forest as a DataFrame: one row per node with split and leaf values.

    Columns: ``tree, node, prediction, left, right, feature, threshold``; a leaf
    has ``left = -1``.  Rows go left when ``x[feature] <= threshold``.
    """
    parts = forest_parts(model)
    if not parts:
        return model.stages[0].nodes()
    path = shared_path(spark, "models", f"forest-{uuid.uuid4().hex[:12]}")
    firsts = np.cumsum([0, *[part.getNumTrees for part in parts]]).tolist()

    def save(part: RandomForestRegressionModel, first: int) -> DataFrame:
        part.write().save(os.path.join(path, str(first)))
        return spark.read.parquet(os.path.join(path, str(first), "data")).withColumn("treeID", F.col("treeID") + first)

    with ThreadPoolExecutor(len(parts)) as pool:
        tables = list(pool.map(save, parts, firsts))
    data = reduce(DataFrame.unionByName, tables)
    return data.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.when(F.col("nodeData.leftChild") >= 0,
               F.col("nodeData.split.leftCategoriesOrThreshold")[0]).alias("threshold"))


@dataclasses.dataclass
class ForestArrays:
    """A forest packed into flat NumPy arrays for vectorised scoring.

    Node ``i`` of tree ``t`` lives at ``offset[t] + i``; child indices are
    already global.  Leaves point to themselves, so descending a fixed number
    of levels is safe.
    """

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "ForestArrays":
        sizes = nodes.groupby("tree")["node"].max() + 1
        offsets = np.concatenate([[0], np.cumsum(sizes.values)[:-1]])
        offset_of = dict(zip(sizes.index, offsets))
        base = nodes["tree"].map(offset_of).to_numpy()
        idx = base + nodes["node"].to_numpy()
        total = int(sizes.sum())
        left = np.arange(total)
        right = np.arange(total)
        feature = np.zeros(total, dtype=np.int64)
        threshold = np.zeros(total, dtype=np.float64)
        value = np.zeros(total, dtype=np.float64)
        is_split = nodes["left"].to_numpy() >= 0
        left[idx[is_split]] = base[is_split] + nodes["left"].to_numpy()[is_split]
        right[idx[is_split]] = base[is_split] + nodes["right"].to_numpy()[is_split]
        feature[idx[is_split]] = nodes["feature"].to_numpy()[is_split]
        threshold[idx[is_split]] = nodes["threshold"].to_numpy()[is_split]
        value[idx] = nodes["prediction"].to_numpy()
        roots = np.asarray(offsets, dtype=np.int64)
        return cls(left, right, feature, threshold, value, roots, _levels(left, right, roots))

    @classmethod
    def of(cls, spark: SparkSession, model: PipelineModel) -> "ForestArrays":
        """A fitted forest's arrays.  Its nodes come as Arrow columns, as there can be millions."""
        return cls.from_nodes(node_table(spark, model).toArrow().to_pandas())

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The leaf of every tree (rows x trees) that each row of ``x`` (rows x features) falls into."""
        n = x.shape[0]
        cur = np.broadcast_to(self.roots, (n, len(self.roots))).copy()
        rows = np.arange(n)[:, None]
        for _ in range(self.depth):
            f = self.feature[cur]
            go_left = x[rows, f] <= self.threshold[cur]
            cur = np.where(go_left, self.left[cur], self.right[cur])
        return cur

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean of the trees' leaf values for each row of ``x`` (rows x features)."""
        return self.value[self.leaves(x)].mean(axis=1)


def _levels(left: np.ndarray, right: np.ndarray, roots: np.ndarray) -> int:
    """Levels to descend from ``roots`` until every path has reached its leaf, which is its own child."""
    levels, nodes = 1, np.asarray(roots)
    while len(nodes := nodes[left[nodes] != nodes]):
        nodes = np.concatenate([left[nodes], right[nodes]])
        levels += 1
    return levels
