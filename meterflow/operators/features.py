"""Model feature tables: regular hourly series, lags, trailing means and calendar parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.operators import sequence as seq
from meterflow.operators.cleaning import drop_placeholders
from meterflow.operators.resample import densify, resample_mean
from meterflow.session import checkpointed

HOURLY_FEATURES = ["prev_hour", "prev_day", "hour", "day_of_week", "month", "avg_3h", "avg_24h"]
WEEKLY_FEATURES = ["hour", "day_of_week", "month", "day_of_year",
                   "prev_day_avg", "prev_day_max", "prev_day_min"]


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean reading per series and clock hour after removing placeholder readings."""
    return resample_mean(drop_placeholders(readings), every_hours=1)


def gap_free_hourly(readings: DataFrame, block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Regular hourly series per building: ``(series_id, ts, value, pos, filled)``.

    Placeholders are removed, readings averaged per clock hour, every hour
    from the first to the last gets a row, and empty hours carry the latest
    earlier hourly mean (``filled`` marks them).
    """
    means = checkpointed(hourly_means(readings))  # the grid takes its ends and its values from them
    grid = densify(means, every_hours=1)
    return seq.fill_forward(grid, "series_id", "pos", ["value"], block_rows)


def lag_and_rolling(hourly: DataFrame, include_current: bool = True,
                    block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """Add ``prev_hour``, ``prev_day``, ``avg_3h`` and ``avg_24h`` in one blocked window pass."""
    lookback = 24

    def cols(w):
        return {
            "prev_hour": F.lag("value", 1).over(w),
            "prev_day": F.lag("value", 24).over(w),
            "avg_3h": seq.trailing_mean("value", 3, w, include_current),
            "avg_24h": seq.trailing_mean("value", 24, w, include_current),
        }
    return seq.over_rows(hourly, "series_id", "pos", lookback, cols, block_rows)


def hourly_feature_table(hourly: DataFrame, include_current: bool = True,
                         block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """The hourly model's features beside the label; rows with any missing value dropped."""
    f = lag_and_rolling(hourly, include_current, block_rows)
    ts = F.col("ts")
    f = f.select("series_id", "ts", "pos", "prev_hour", "prev_day",
                 cal.hour_of(ts).alias("hour"), cal.day_of_week(ts).alias("day_of_week"),
                 cal.month_of(ts).alias("month"), "avg_3h", "avg_24h",
                 F.col("value").alias("label"))
    return f.dropna(subset=[*HOURLY_FEATURES, "label", "series_id", "ts"])


def weekly_peak_features(intervals: DataFrame, train: float = 0.8,
                         block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """The weekly peak model's table: calendar parts, two-row lags, label and train flag.

    ``is_train`` marks the first ``floor(train * n)`` rows of each series and
    is computed before any row is dropped.
    """
    idx = seq.index_rows(intervals.select("series_id", "ts", "avg_value", "min_value", "max_value"),
                         "series_id", "ts", count="n", block_rows=block_rows)
    lagged = seq.lag_rows(idx, "series_id", "pos", {
        "prev_day_avg": ("avg_value", 2), "prev_day_max": ("max_value", 2),
        "prev_day_min": ("min_value", 2)}, block_rows)
    ts = F.col("ts")
    return lagged.select(
        "series_id", "ts", *[c.alias(n) for n, c in cal.calendar_columns(ts).items()],
        "prev_day_avg", "prev_day_max", "prev_day_min", F.col("max_value").alias("label"),
        (F.col("pos") < F.floor(F.col("n") * F.lit(train))).alias("is_train"), "pos", "n")
