"""Row filters and audits for building readings.

Filters are narrow (no shuffle).  Audits and profiles are single hash
aggregates per building with conditional counts, so every statistic comes
from one partial-then-final aggregation instead of one pass per mask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACEHOLDER = 1.0
VALID_LO = 0.0
VALID_HI = 1000.0


def drop_null_readings(rows: DataFrame, subset=("ts", "value")) -> DataFrame:
    """Rows whose time and reading are both present."""
    return rows.dropna(subset=list(subset))


def drop_placeholders(rows: DataFrame, sentinel: float = PLACEHOLDER, value: str = "value") -> DataFrame:
    """Rows whose reading is not exactly the placeholder; blank readings are kept."""
    return rows.where(~F.col(value).eqNullSafe(F.lit(sentinel)))


def filter_valid_range(rows: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI,
                       value: str = "value") -> DataFrame:
    """Rows with ``lo <= value < hi``; blank readings are removed."""
    return rows.where((F.col(value) >= F.lit(lo)) & (F.col(value) < F.lit(hi)))


def select_outliers(rows: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI,
                    value: str = "value") -> DataFrame:
    """Rows at or above ``hi`` (kind high) or below ``lo`` (kind low); blanks are never outliers."""
    kind = (F.when(F.col(value) >= F.lit(hi), F.lit("high"))
            .when(F.col(value) < F.lit(lo), F.lit("low")))
    return rows.withColumn("kind", kind).where(F.col("kind").isNotNull())


def outlier_audit(rows: DataFrame, lo: float = VALID_LO, hi: float = VALID_HI,
                  key: str = "series_id", value: str = "value") -> DataFrame:
    """Per series: readings kept, high and low outliers with their extremes, and blanks."""
    v = F.col(value)
    high = v >= F.lit(hi)
    low = v < F.lit(lo)
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count_if((v >= F.lit(lo)) & (v < F.lit(hi))).alias("n_kept"),
        F.count_if(high).alias("n_high"),
        F.max(F.when(high, v)).alias("max_high"),
        F.count_if(low).alias("n_low"),
        F.min(F.when(low, v)).alias("min_low"),
        F.count_if(v.isNull()).alias("n_null"))
    return agg.select(key, "n_total", "n_kept", (F.col("n_high") + F.col("n_low")).alias("n_outliers"),
                      "n_high", "max_high", "n_low", "min_low", "n_null")


def series_profile(rows: DataFrame, key: str = "series_id", value: str = "value") -> DataFrame:
    """Per series: rows, non-blank readings, rows without a time, time range and value range."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(value).alias("n_values"),
        F.count_if(F.col("ts").isNull()).alias("n_bad_time"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def value_frequencies(rows: DataFrame, n: int = 10, key: str = "series_id",
                      value: str = "value") -> DataFrame:
    """Per series the ``n`` most frequent readings, ties broken by the smaller value.

    Counting is a hash aggregate on ``(series, value)``; the top-n filter on
    ``row_number`` is planned as a window group limit, which also trims each
    map partition to ``n`` rows per series before the shuffle.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(key, value).agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col(value).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int"))
