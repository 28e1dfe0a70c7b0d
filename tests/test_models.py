"""Model operators: node-table parity, ONNX agreement, exact recursion, seasonal accuracy."""

from __future__ import annotations

import math
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators import deep_forest, forest, portable
from meterflow.session import ship_package

SMALL = forest.ForestPreset("small", ("x1", "x2"), "label", trees=12, depth=6, seed=7)


def _toy(spark, n=400):
    rng = np.random.default_rng(3)
    x1 = rng.uniform(0, 10, n)
    x2 = rng.integers(0, 24, n).astype(float)
    y = 3 * x1 + np.sin(x2) * 5 + rng.normal(0, 0.5, n)
    pdf = pd.DataFrame({"series_id": np.where(np.arange(n) % 2 == 0, "a", "b"),
                        "ts": pd.date_range("2024-01-01", periods=n, freq="h"),
                        "x1": x1, "x2": x2, "label": y})
    return spark.createDataFrame(pdf)


def test_node_arrays_match_mllib(spark):
    df = _toy(spark)
    model = forest.forest_fit(df, SMALL)
    native = forest.forest_predict(model, df).orderBy("ts").toPandas()
    arrays = forest.ForestArrays.from_nodes(forest.node_table(spark, model).toPandas())
    mine = arrays.predict(native[["x1", "x2"]].to_numpy())
    assert np.allclose(mine, native["prediction"].to_numpy(), rtol=1e-12, atol=1e-9)


def test_package_is_shipped_once_by_parallel_fits():
    sent, settings = [], {}
    conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(addPyFile=lambda path: (time.sleep(0.05), sent.append(path))))
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(ship_package, [session] * 8))
    assert len(sent) == 1


def test_branches_split_until_labels_are_equal():
    bins = np.array([[0, 0, 1, 1, 2, 0], [0, 1, 0, 1, 0, 0]], np.uint8)
    label, drawn, root = np.array([1.0, 2, 3, 4, 5, 7]), np.array([1, 3, 1, 1, 2, 1]), np.array([0, 0, 0, 0, 0, 2])
    grown = deep_forest.grow_branches(bins, label, drawn, root, np.array([0.0, 8.0, 0.0]), 9, 3)
    assert grown["value"][:3].tolist() == [24 / 8, 8.0, 7.0] and (grown["left"][1:3] == -1).all()
    assert sorted(grown["value"][3:][grown["left"][3:] < 0]) == [1, 2, 3, 4, 5]


def test_onnx_export_agrees_with_native(spark):
    df = _toy(spark)
    model = forest.forest_fit(df, SMALL)
    nodes = forest.node_table(spark, model).toPandas()
    blob = portable.forest_to_onnx(nodes, 2)
    scored = forest.forest_predict(model, df)
    scored = scored.withColumn("portable", portable.portable_score(scored, blob, ["x1", "x2"]))
    out = scored.toPandas()
    close = np.isclose(out["portable"], out["prediction"], rtol=1e-4)
    assert close.mean() > 0.98
    local = portable.score_local(blob, out[["x1", "x2"]].to_numpy())
    assert np.allclose(local, out["portable"], rtol=1e-6)


def _seasonal_readings(spark, days=60):
    hours = spark.range(days * 24 * 4).withColumn("quarter", F.col("id") % 4) \
        .withColumn("h", (F.col("id") / 4).cast("long"))
    rows = hours.crossJoin(spark.range(3).withColumnRenamed("id", "s"))
    ts = F.timestamp_seconds(F.lit(1704067200) + F.col("h") * 3600 + F.col("quarter") * 900) \
        .cast("timestamp_ntz")
    hour = (F.col("h") % 24).cast("double")
    weekend = F.when(F.weekday(ts) >= 5, F.lit(1.0)).otherwise(F.lit(0.0))
    value = (F.lit(100.0) * (F.col("s") + 1) + F.lit(30.0) * F.sin(F.lit(2 * math.pi) * hour / 24)
             - F.lit(20.0) * weekend)
    return rows.select(F.concat(F.lit("S"), F.col("s").cast("string")).alias("series_id"),
                       ts.alias("ts"), value.alias("value"), F.lit(1).cast("long").alias("site_id"),
                       ts.alias("received_at"))
