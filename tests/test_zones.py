"""Per-zone jobs agree with their DuckDB references."""

from __future__ import annotations

import os

import pytest

from meterflow.plans import zones
from tests.oracle import assert_same_rows, duck_result


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_head_rows(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(zones.head_rows(spark, source), duck_result(zones.HEAD_ROWS_SQL, source))
