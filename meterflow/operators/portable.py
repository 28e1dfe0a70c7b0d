"""Portable forest export in the ONNX exchange format, and distributed scoring of it.

A fitted MLlib forest is written as an ONNX ``TreeEnsembleRegressor`` graph
(ML opset 3) that any ONNX runtime can load: one float input ``[N, k]`` and
one float output ``[N, 1]``.  Each tree's leaf values are divided by the tree
count and summed, which equals the forest's average.  Splits send a row to
the true branch when ``x <= threshold`` (``BRANCH_LEQ``), the rule MLlib
uses; inputs and thresholds are 32-bit floats in ONNX, so a value very close
to a threshold can take the other branch.

The serialized bytes are produced with a small protobuf writer for the few
message types the graph needs.  Scoring in Spark runs one ONNX Runtime
session per task inside an iterator pandas UDF, with the model bytes shipped
once per executor as a broadcast variable.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.session import ship_package

# --- protobuf wire format -------------------------------------------------------------


def _varint(n: int) -> bytes:
    if n < 0:
        n += 1 << 64
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _key(field: int, wire: int) -> bytes:
    return _varint((field << 3) | wire)


def _int(field: int, n: int) -> bytes:
    return _key(field, 0) + _varint(int(n))


def _bytes(field: int, data: bytes) -> bytes:
    return _key(field, 2) + _varint(len(data)) + data


def _str(field: int, text: str) -> bytes:
    return _bytes(field, text.encode("utf-8"))


def _float(field: int, x: float) -> bytes:
    return _key(field, 5) + struct.pack("<f", float(x))


def _packed_ints(field: int, values) -> bytes:
    return _bytes(field, b"".join(_varint(int(v)) for v in values))


def _packed_floats(field: int, values) -> bytes:
    return _bytes(field, np.asarray(values, dtype="<f4").tobytes())


# AttributeProto types.
_FLOAT, _INT, _STRING, _FLOATS, _INTS, _STRINGS = 1, 2, 3, 6, 7, 8


def _attr_ints(name: str, values) -> bytes:
    return _str(1, name) + _packed_ints(8, values) + _int(20, _INTS)


def _attr_floats(name: str, values) -> bytes:
    return _str(1, name) + _packed_floats(7, values) + _int(20, _FLOATS)


def _attr_int(name: str, value: int) -> bytes:
    return _str(1, name) + _int(3, value) + _int(20, _INT)


def _attr_str(name: str, value: str) -> bytes:
    return _str(1, name) + _bytes(4, value.encode()) + _int(20, _STRING)


def _attr_strs(name: str, values) -> bytes:
    return _str(1, name) + b"".join(_bytes(9, v.encode()) for v in values) + _int(20, _STRINGS)


def _tensor_value_info(name: str, width: int) -> bytes:
    dims = _bytes(1, _str(2, "N")) + _bytes(1, _int(1, width))
    tensor = _int(1, 1) + _bytes(2, dims)          # elem_type FLOAT, shape
    return _str(1, name) + _bytes(2, _bytes(1, tensor))


INPUT_NAME = "float_input"
OUTPUT_NAME = "variable"


def forest_to_onnx(nodes: pd.DataFrame, n_features: int) -> bytes:
    """Serialize a node table (see :func:`meterflow.operators.forest.node_table`) as ONNX."""
    nodes = nodes.sort_values(["tree", "node"]).reset_index(drop=True)
    n_trees = int(nodes["tree"].nunique())
    split = nodes["left"] >= 0
    attrs = [
        _attr_int("n_targets", 1),
        _attr_str("aggregate_function", "SUM"),
        _attr_str("post_transform", "NONE"),
        _attr_floats("base_values", [0.0]),
        _attr_ints("nodes_treeids", nodes["tree"]),
        _attr_ints("nodes_nodeids", nodes["node"]),
        _attr_ints("nodes_featureids", np.where(split, nodes["feature"].fillna(0), 0)),
        _attr_floats("nodes_values", np.where(split, nodes["threshold"].fillna(0.0), 0.0)),
        _attr_strs("nodes_modes", np.where(split, "BRANCH_LEQ", "LEAF")),
        _attr_ints("nodes_truenodeids", np.where(split, nodes["left"], 0)),
        _attr_ints("nodes_falsenodeids", np.where(split, nodes["right"], 0)),
        _attr_ints("nodes_missing_value_tracks_true", np.zeros(len(nodes), dtype=int)),
    ]
    leaves = nodes[~split]
    attrs += [
        _attr_ints("target_treeids", leaves["tree"]),
        _attr_ints("target_nodeids", leaves["node"]),
        _attr_ints("target_ids", np.zeros(len(leaves), dtype=int)),
        _attr_floats("target_weights", leaves["prediction"] / n_trees),
    ]
    node = (_str(1, INPUT_NAME) + _str(2, OUTPUT_NAME) + _str(3, "forest")
            + _str(4, "TreeEnsembleRegressor") + b"".join(_bytes(5, a) for a in attrs)
            + _str(7, "ai.onnx.ml"))
    graph = (_bytes(1, node) + _str(2, "meterflow_forest")
             + _bytes(11, _tensor_value_info(INPUT_NAME, n_features))
             + _bytes(12, _tensor_value_info(OUTPUT_NAME, 1)))
    opsets = _bytes(8, _str(1, "ai.onnx.ml") + _int(2, 3)) + _bytes(8, _str(1, "") + _int(2, 17))
    return _int(1, 8) + _str(2, "meterflow") + _str(3, "0.1") + _bytes(7, graph) + opsets


def onnx_session(model_bytes: bytes):
    """An ONNX Runtime session for serialized model bytes."""
    import onnxruntime as ort

    opts = ort.SessionOptions()
    opts.intra_op_num_threads = 1
    return ort.InferenceSession(model_bytes, sess_options=opts,
                                providers=["CPUExecutionProvider"])


def score_local(model_bytes: bytes, x: np.ndarray) -> np.ndarray:
    """Score a feature matrix with the exported model (features cast to float32)."""
    sess = onnx_session(model_bytes)
    out = sess.run([OUTPUT_NAME], {INPUT_NAME: np.asarray(x, dtype=np.float32)})[0]
    return np.asarray(out, dtype=np.float64).reshape(-1)


def portable_score(df: DataFrame, model_bytes: bytes, features: list[str]) -> Column:
    """Column expression scoring ``features`` of ``df`` with the exported model.

    The model bytes are broadcast once; each task builds one session and
    scores Arrow batches.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model_bytes)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        sess = onnx_session(shared.value)
        for cols in batches:
            cols = cols if isinstance(cols, tuple) else (cols,)
            x = np.column_stack([c.to_numpy(dtype=np.float64) for c in cols]).astype(np.float32)
            y = sess.run([OUTPUT_NAME], {INPUT_NAME: x})[0]
            yield pd.Series(np.asarray(y, dtype=np.float64).reshape(-1))

    return score(*[F.col(c) for c in features])
