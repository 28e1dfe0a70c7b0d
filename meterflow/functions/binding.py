"""Column expressions whose intermediate results are computed once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs in the result.

    A helper column does not ensure that: the optimizer copies its expression to
    every place that names it.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
