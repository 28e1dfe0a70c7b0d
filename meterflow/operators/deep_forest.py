"""Forests too deep for MLlib: it grows the upper levels, Spark groups finish the branches below them.

MLlib keeps dense statistics for every open node and the whole forest on the
driver.  Deep trees have about as many leaves as rows, so both grow with the
data times the trees.  Here MLlib grows only the upper levels.  Each tree then
draws its rows, and Spark deals them out by the upper leaf that they reach.
A *part* holds the rows of several upper leaves of one tree; its branches are
grown level by level, down to leaves that no split improves.

The branches are stored as a table with one row per tree and part and never
meet on the driver.  Rows are scored the same way: dealt out to the parts and
joined with their branches there.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import forest
from meterflow.session import checkpointed, ship_package

#: Training rows of a part, on average.
ROWS_PER_PART = 500_000
#: Rows of all trees together that are worth a task of their own.
ROWS_PER_TASK = 200_000
#: Rows dealt out at a time.
ROWS_AT_ONCE = 50_000
#: Nodes whose histograms are held at a time.
NODES_AT_ONCE = 2_048

BRANCHES = "tree int, part int, feature binary, bin binary, left binary, value binary"


def bin_edges(rows: DataFrame, features: list[str], bins: int) -> list[list[float]]:
    """At most ``bins - 1`` thresholds of each feature: between all its values if these are few, else its quantiles."""
    distinct = rows.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first()
    few = [c for c in features if distinct[c] <= 2 * bins]
    values = rows.agg(*[F.sort_array(F.collect_set(F.col(c).cast("double"))).alias(c) for c in few]).first() if few else {}
    steps = rows.approxQuantile(features, [i / bins for i in range(1, bins)], 0.001)
    edges = []
    for name, quantiles in zip(features, steps):
        if name in few and len(values[name]) <= bins:
            edges.append([(a + b) / 2 for a, b in zip(values[name], values[name][1:])])
        else:
            edges.append(sorted(set(quantiles)))
    return edges


def grow_branches(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, node: np.ndarray, value: np.ndarray,
                  levels: int, width: int) -> dict[str, np.ndarray]:
    """Regression trees below the roots ``0 .. len(value) - 1``, grown level by level on weighted rows.

    ``bins`` holds one array per feature, ``node`` the root of each row and
    ``value`` the value of roots without rows.  Nodes are numbered by level;
    ``left`` is the first of two adjacent children, -1 for a leaf.  Rows go left
    when their bin is at most the node's.
    """
    out: dict[str, list[np.ndarray]] = {"feature": [], "bin": [], "left": [], "value": []}
    order = np.argsort(node, kind="stable")
    bins, node, weight = bins[:, order], node[order], weight[order].astype(float)
    total = weight * label[order]
    n, made = len(value), len(value)
    widths = np.minimum(bins.max(axis=1, initial=0).astype(int) + 1, width)
    for level in range(levels + 1):
        w, s = np.bincount(node, weight, n), np.bincount(node, total, n)
        value = np.divide(s, w, out=value.astype(float), where=w > 0)
        feature, cut, gain = np.zeros(n, np.int8), np.zeros(n, np.uint8), np.zeros(n)
        least = w * (1e-10 * value) ** 2  # a split must lower the squared error by more than rounding does
        several = np.bincount(node, minlength=n) > 1
        opened = np.flatnonzero(several) if level < levels else []
        rows = np.flatnonzero(several[node])
        place = np.cumsum(several)[node[rows]] - 1  # nodes of one row are left out
        off = total[rows] - weight[rows] * value[node[rows]]  # about the node's mean, where sums stay exact
        for first in range(0, len(opened), NODES_AT_ONCE):
            nodes = opened[first:first + NODES_AT_ONCE]
            at = slice(*np.searchsorted(place, [first, first + len(nodes)]))
            own, own_w, here, all_w = place[at] - first, weight[rows[at]], np.arange(len(nodes)), w[nodes, None]
            best_gain, best_feature, best_cut = np.zeros(len(nodes)), feature[nodes], cut[nodes]
            for f in np.flatnonzero(widths > 1):
                size = len(nodes) * widths[f]
                key = own * widths[f] + bins[f, rows[at]]
                left_w = np.bincount(key, own_w, size).reshape(-1, widths[f]).cumsum(1)[:, :-1]
                left_off = np.bincount(key, off[at], size).reshape(-1, widths[f]).cumsum(1)[:, :-1]
                both = left_w * (all_w - left_w)
                lower = np.divide(left_off * left_off * all_w, both, out=np.zeros_like(both), where=both > 0)
                best = lower.argmax(1)
                wins = lower[here, best] > best_gain
                best_gain[wins], best_feature[wins], best_cut[wins] = lower[here, best][wins], f, best[wins]
            gain[nodes], feature[nodes], cut[nodes] = best_gain, best_feature, best_cut
        split = gain > least
        rank = np.cumsum(split) - 1
        out["left"].append(np.where(split, made + 2 * rank, -1).astype(np.int32))
        for name, column in (("feature", feature), ("bin", cut), ("value", value)):
            out[name].append(column)
        n = 2 * int(split.sum())
        if not n:
            break
        made += n
        keep = np.flatnonzero(split[node])
        old = node[keep]
        right = bins[feature[old], keep] > cut[old]
        order, node = _children_in_order(rank[old], right, n // 2)
        keep = keep[order]
        bins, weight, total, value = bins[:, keep], weight[keep], total[keep], np.zeros(n)
    return {name: np.concatenate(columns) for name, columns in out.items()}


def _children_in_order(parent: np.ndarray, right: np.ndarray, parents: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts rows, sorted by ``parent``, in the order of the children that they go to, and these children."""
    sides = [np.flatnonzero(~right), np.flatnonzero(right)]
    counts = [np.bincount(parent[side], minlength=parents) for side in sides]
    upto = [count.cumsum() for count in counts]
    # among the rows of one side, each is moved up by those of the other side that come before it
    ahead = [upto[1] - counts[1], upto[0]]
    order = np.empty(len(parent), np.int64)
    for side, before in zip(sides, ahead):
        order[np.arange(len(side)) + before[parent[side]]] = side
    return order, np.repeat(np.arange(2 * parents), np.stack(counts, 1).ravel())


class Upper:
    """The upper levels of all trees, with the leaves of each tree and their rank among them."""

    def __init__(self, arrays: forest.ForestArrays) -> None:
        self.arrays, self.leaves = arrays, []
        self.firsts = [*arrays.roots.tolist(), len(arrays.left)]
        self.rank = np.full(len(arrays.left), -1, np.int32)
        for first, end in zip(self.firsts, self.firsts[1:]):
            leaves = first + np.flatnonzero(arrays.left[first:end] == np.arange(first, end))
            self.rank[leaves] = np.arange(len(leaves))
            self.leaves.append(leaves)

    def ranks(self, tree: int, x: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Ranks of the leaves of ``tree`` that the ``rows`` of ``x`` (features x rows) fall into."""
        forest, node, values, width = self.arrays, np.full(len(rows), self.firsts[tree]), x.ravel(), x.shape[1]
        for _ in range(forest.depth - 1):
            left = values[forest.feature[node] * width + rows] <= forest.threshold[node]
            node = np.where(left, forest.left[node], forest.right[node])
        return self.rank[node]


class DeepForestModel(Model, MLWritable, MLReadable):
    """A fitted deep forest; ``path`` is the folder of its upper levels and branches."""

    path = Param(Params._dummy(), "path", "folder of the model's tables")
    features = Param(Params._dummy(), "features", "names of the features")
    edges = Param(Params._dummy(), "edges", "thresholds of each feature")
    parts = Param(Params._dummy(), "parts", "parts of each tree")
    tasks = Param(Params._dummy(), "tasks", "tasks that the parts of all trees are dealt to")

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def table(self, name: str) -> DataFrame:
        return SparkSession.active().read.parquet(os.path.join(self.getOrDefault("path"), name))

    def upper(self) -> Upper:
        return Upper(forest.ForestArrays.from_nodes(self.table("upper").toPandas()))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = checkpointed(dataset.withColumn("_row", F.monotonically_increasing_id()))
        columns = "chunk long, tree int, part int, row binary, value binary"
        values = self._descended(rows, columns, lambda packed, leaf, value: pd.DataFrame({
            "chunk": packed["chunk"], "tree": packed["tree"], "part": packed["part"], "row": packed["other"], "value": value}))

        def average(packed: pd.DataFrame) -> pd.DataFrame:
            packed = packed.sort_values(["tree", "part"])
            row = np.frombuffer(b"".join(packed["row"]), np.int64)
            first = row.min()  # the rows of a chunk are numbered one after another
            total = np.bincount(row - first, np.frombuffer(b"".join(packed["value"]), np.float64))
            return pd.DataFrame({"_row": first + np.arange(len(total)), "prediction": total / packed["tree"].nunique()})

        means = values.groupBy("chunk").applyInPandas(average, "_row long, prediction double")
        return rows.join(means, "_row").select(*dataset.columns, "prediction")

    def leaves(self, rows: DataFrame) -> DataFrame:
        """``rows`` once for every tree, with ``tree`` and the number of the ``leaf`` that they fall into."""
        numbered = checkpointed(rows.withColumn("_row", F.monotonically_increasing_id()))
        return numbered.join(self.reached(numbered), "_row").select(*rows.columns, "tree", "leaf")

    def reached(self, rows: DataFrame) -> DataFrame:
        """The leaf of every tree that each row falls into: ``_row, tree, leaf, value``."""
        return self._descended(rows, "_row long, tree int, leaf long, value double", lambda packed, leaf, value: pd.DataFrame({
            "_row": np.frombuffer(b"".join(packed["other"]), np.int64), "tree": packed["tree"].iloc[0],
            "leaf": np.concatenate(leaf), "value": np.frombuffer(b"".join(value))}))

    def _descended(self, rows: DataFrame, columns: str, result: Callable[..., pd.DataFrame]) -> DataFrame:
        """What ``result`` makes of packed rows of one tree and part, their leaves and the leaves' values (as bytes)."""
        width, parts = len(self.getOrDefault("features")), self.getOrDefault("parts")

        def descend(packed: pd.DataFrame, branches: pd.DataFrame) -> pd.DataFrame:
            leaves, values = [], []
            branch = _arrays(branches.iloc[0])
            for root, bins in zip(packed["root"], packed["bins"]):
                node = _descend(branch, np.frombuffer(root, np.int32), np.frombuffer(bins, np.uint8).reshape(width, -1))
                leaves.append(node.astype(np.int64) * parts + branches["part"].iloc[0])
                values.append(branch["value"][node].tobytes())
            return result(packed, leaves, values) if leaves else pd.DataFrame({c.split()[0]: [] for c in columns.split(", ")})

        packed, branches = (t.repartition(self.getOrDefault("tasks"), "tree", "part").groupBy("tree", "part")
                            for t in (_deal(rows, self, self.upper()), self.table("branches")))
        return packed.cogroup(branches).applyInPandas(descend, columns)

    def scorer(self) -> Callable[[pd.DataFrame], Callable[[np.ndarray], np.ndarray]]:
        """For tasks that score few rows again and again: turns the whole table of branches into a function of features.

        It keeps 14 bytes for each node in the memory of a task.
        """
        upper, parts, edges = self.upper(), self.getOrDefault("parts"), self.getOrDefault("edges")
        trees = len(upper.leaves)

        def load(branches: pd.DataFrame) -> Callable[[np.ndarray], np.ndarray]:
            held = [_arrays(row) for _, row in branches.iterrows()]
            starts = np.cumsum([0, *[len(branch["left"]) for branch in held]])
            start = np.zeros((trees, parts), np.int64)
            start[branches["tree"], branches["part"]] = starts[:-1]
            whole = {name: np.concatenate([branch[name] for branch in held]) for name in ("feature", "bin", "value")}
            whole["left"] = np.concatenate([np.where(branch["left"] >= 0, branch["left"] + first, -1).astype(np.int32)
                                            for branch, first in zip(held, starts)])

            def predict(x: np.ndarray) -> np.ndarray:
                x, rows = np.ascontiguousarray(x.T), np.arange(len(x))
                ranks = [upper.ranks(tree, x, rows) for tree in range(trees)]
                roots = np.concatenate([start[tree, rank % parts] + rank // parts for tree, rank in enumerate(ranks)])
                leaves = _descend(whole, roots, np.tile(_binned(x, edges), trees))
                return whole["value"][leaves].reshape(trees, -1).mean(axis=0)
            return predict
        return load

    def nodes(self) -> DataFrame:
        """All nodes, in the columns of ``forest.node_table``."""
        upper, parts, edges = self.upper(), self.getOrDefault("parts"), self.getOrDefault("edges")
        branches = self.table("branches")
        sizes = {(r["tree"], r["part"]): r["n"] for r in
                 branches.select("tree", "part", (F.length("left") / 4).cast("int").alias("n")).collect()}

        def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for row in (row for batch in batches for _, row in batch.iterrows()):
                tree, part, branch = row["tree"], row["part"], _arrays(row)
                first, end = upper.firsts[tree:tree + 2]
                roots = upper.leaves[tree][part::parts] - first
                # branches follow the upper nodes, part by part; their roots take the places of the upper leaves
                start = end - first + sum(sizes[tree, p] - len(upper.leaves[tree][p::parts]) for p in range(part))
                ids = np.concatenate([roots, start + np.arange(len(branch["left"]) - len(roots))]).astype(np.int32)
                inner = branch["left"] >= 0
                left = np.where(inner, ids[branch["left"]], -1)
                limits = np.full((len(edges), max(map(len, edges)) + 1), np.nan)
                for f, own in enumerate(edges):
                    limits[f, :len(own)] = own
                yield pd.DataFrame({
                    "tree": tree, "node": ids, "prediction": branch["value"], "left": left,
                    "right": np.where(inner, left + 1, -1), "feature": np.where(inner, branch["feature"], -1),
                    "threshold": np.where(inner, limits[branch["feature"], branch["bin"]], np.nan)})

        schema = "tree int, node int, prediction double, left int, right int, feature int, threshold double"
        return self.table("upper").where("left >= 0").unionByName(branches.mapInPandas(number, schema))

    def write(self) -> "DeepForestWriter":
        return DeepForestWriter(self)

    @classmethod
    def read(cls) -> "DeepForestReader":
        return DeepForestReader(cls)


class DeepForestWriter(DefaultParamsWriter):
    """Saves the parameters with a copy of the tables."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for name in ("upper", "branches"):
            self.instance.table(name).write.parquet(os.path.join(path, name))


class DeepForestReader(DefaultParamsReader):
    """Loads a saved model, whose tables lie beside its parameters."""

    def load(self, path: str) -> DeepForestModel:
        return super().load(path)._set(path=path)


def _arrays(branch: pd.Series) -> dict[str, np.ndarray]:
    kinds = {"feature": np.int8, "bin": np.uint8, "left": np.int32, "value": np.float64}
    return {name: np.frombuffer(branch[name], kind) for name, kind in kinds.items()}


def _binned(x: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values) for e, values in zip(edges, x)]).astype(np.uint8)


def _descend(branch: dict[str, np.ndarray], root: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The leaf below its ``root`` that each row of ``bins`` (features x rows) falls into."""
    node, rest = root.copy(), np.arange(len(root))
    while len(rest := rest[branch["left"][node[rest]] >= 0]):
        at = node[rest]
        node[rest] = branch["left"][at] + (bins[branch["feature"][at], rest] > branch["bin"][at])
    return node


def _deal(rows: DataFrame, model: DeepForestModel, upper: Upper, seed: int | None = None) -> DataFrame:
    """Rows packed by tree and part, with their bins and the upper leaf that each one reaches.

    With ``seed``, each tree draws its rows with replacement, and labels and the
    numbers of draws go along; without it, the numbers of the rows (``_row``) do.
    """
    spark, features, parts = rows.sparkSession, model.getOrDefault("features"), model.getOrDefault("parts")
    ship_package(spark)
    shared = spark.sparkContext.broadcast((upper, model.getOrDefault("edges")))
    other = "_row" if seed is None else "_label"

    def pack(table: pd.DataFrame, random: np.random.Generator | None, source: int, chunk: int) -> pd.DataFrame:
        upper, edges = shared.value
        x = np.ascontiguousarray(table[features].to_numpy(dtype="float64").T)
        bins = _binned(x, edges)
        carried, packed = table[other].to_numpy(), []
        for tree in range(len(upper.leaves)):
            drawn = random.poisson(1.0, len(table)).astype(np.uint8) if random else np.ones(len(table), np.uint8)
            own = np.flatnonzero(drawn)
            rank = upper.ranks(tree, x, own)
            order = np.argsort((rank % parts).astype(np.uint16), kind="stable")
            own, rank = own[order], rank[order]
            for part, at in enumerate(np.split(np.arange(len(own)), np.searchsorted(rank % parts, np.arange(1, parts)))):
                packed.append((tree, part, source << 32 | chunk, (rank[at] // parts).tobytes(), bins[:, own[at]].tobytes(),
                               carried[own[at]].tobytes(), drawn[own[at]].tobytes() if random else None))
        return pd.DataFrame(packed, columns=["tree", "part", "chunk", "root", "bins", "other", "drawn"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, chunk, held = TaskContext.get().partitionId(), 0, []
        random = None if seed is None else np.random.default_rng([seed, source])
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield pack(pd.concat(held), random, source, chunk)
                chunk, held = chunk + 1, []
        if sum(map(len, held)):
            yield pack(pd.concat(held), random, source, chunk)

    return rows.select(*[F.col(c).cast("double") for c in features], other).mapInPandas(
        run, "tree int, part int, chunk long, root binary, bins binary, other binary, drawn binary")


def _unpack(packed: pd.DataFrame, width: int, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Roots, bins and what else was carried (of type ``kind``) of packed rows."""
    return (np.frombuffer(b"".join(packed["root"]), np.int32),
            np.concatenate([np.frombuffer(b, np.uint8).reshape(width, -1) for b in packed["bins"]], axis=1),
            np.frombuffer(b"".join(packed["other"]), kind))


def fit_branches(rows: DataFrame, n_rows: int, preset: forest.ForestPreset, nodes: DataFrame, levels: int,
                 path: str) -> DeepForestModel:
    """Grow up to ``levels`` more levels below the upper ``nodes`` and store the forest under ``path``.

    ``rows`` must be checkpointed, as trees draw from its partitions.
    """
    nodes.write.parquet(os.path.join(path, "upper"))
    features = list(preset.features)
    edges = bin_edges(rows, features, preset.max_bins)
    model = DeepForestModel(path=path, features=features, edges=edges)
    upper = model.upper()
    parts = min(1 + n_rows // ROWS_PER_PART, *map(len, upper.leaves))
    trees = len(upper.leaves)
    tasks = min(trees * parts, max(8, trees * n_rows // ROWS_PER_TASK))
    model._set(parts=parts, tasks=tasks)

    def grow(packed: pd.DataFrame) -> pd.DataFrame:
        packed = packed.sort_values("chunk")
        tree, part = int(packed["tree"].iloc[0]), int(packed["part"].iloc[0])
        root, bins, label = _unpack(packed, len(features), np.float64)
        grown = grow_branches(bins, label, np.frombuffer(b"".join(packed["drawn"]), np.uint8), root,
                              upper.arrays.value[upper.leaves[tree][part::parts]], levels, max(map(len, edges)) + 1)
        return pd.DataFrame([{"tree": tree, "part": part, **{k: v.tobytes() for k, v in grown.items()}}])

    packed = _deal(rows.withColumn("_label", F.col(preset.label).cast("double")), model, upper, preset.seed)
    packed.repartition(tasks, "tree", "part").groupBy("tree", "part").applyInPandas(grow, BRANCHES) \
        .write.parquet(os.path.join(path, "branches"))
    return model
