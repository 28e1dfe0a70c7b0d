"""Versioned per-series limits and the version in effect at a reading's time.

Limit versions become validity intervals ``[effective_from, valid_to)``: the
version table is small per series, so ordering it per series is cheap.  A
reading then matches exactly one interval through an equi-join on the series
with a range condition, so no reading is paired with every version; a series
with many readings is split by adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LO = 0.0
DEFAULT_HI = 1000.0


def validity_intervals(limits: DataFrame) -> DataFrame:
    """Each version with the time its successor takes over (null for the latest).

    Versions are ordered by ``effective_from`` then ``limit_id``; of two
    versions starting together, the larger ``limit_id`` is the one in effect.
    """
    w = Window.partitionBy("series_id").orderBy("effective_from", "limit_id")
    return limits.select(
        "limit_id", "series_id", "lo", "hi", "alert_above", "effective_from",
        F.lead("effective_from").over(w).alias("valid_to"))


def attach_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``limit_id, lo, hi, alert_above`` of the version in effect at each row's ``ts``.

    Rows without a version in effect get nulls.
    """
    v = validity_intervals(limits).alias("l")
    r = rows.alias("r")
    cond = ((F.col("r.series_id") == F.col("l.series_id"))
            & (F.col("l.effective_from") <= F.col("r.ts"))
            & (F.col("l.valid_to").isNull() | (F.col("r.ts") < F.col("l.valid_to"))))
    joined = r.join(v, cond, "left")
    return joined.select("r.*", "l.limit_id", "l.lo", "l.hi", "l.alert_above")


def range_verdict(rows: DataFrame, value: str = "value") -> DataFrame:
    """Add ``verdict``: low below ``lo``, high at or above ``hi``, else ok; defaults when no version."""
    lo = F.coalesce(F.col("lo"), F.lit(DEFAULT_LO))
    hi = F.coalesce(F.col("hi"), F.lit(DEFAULT_HI))
    verdict = (F.when(F.col(value) < lo, F.lit("low"))
               .when(F.col(value) >= hi, F.lit("high")).otherwise(F.lit("ok")))
    return rows.withColumn("lo", lo).withColumn("hi", hi).withColumn("verdict", verdict)
