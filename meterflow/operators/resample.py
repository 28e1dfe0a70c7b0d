"""Resampling readings onto regular time grids.

Bucketed means are hash aggregates with a partial step before the shuffle.
Densifying builds each series' grid from its first and last bucket; the grid
is generated one day per row first and expanded to hours inside each day, so
a series with a long span is generated by many small explodes, and its
position on the grid is computed arithmetically instead of by a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.calendar import day_start, half_day_start, hour_start, hours_between


def bucket_start(ts, every_hours: int, first_hour: int = 0):
    """Start of the bucket holding ``ts`` for 1-hour or 12-hour buckets."""
    if every_hours == 1:
        return hour_start(ts)
    if every_hours == 12:
        return half_day_start(ts, first_hour)
    raise ValueError("every_hours must be 1 or 12")


def resample_mean(rows: DataFrame, every_hours: int = 1, first_hour: int = 0,
                  key: str = "series_id", value: str = "value") -> DataFrame:
    """Mean and count of ``value`` per series and bucket; buckets without rows are absent.

    Buckets are closed on the left and labelled by their start, so a reading
    at exactly 01:00 belongs to the 01:00 hour.
    """
    b = bucket_start(F.col("ts"), every_hours, first_hour)
    return (rows.groupBy(key, b.alias("ts"))
            .agg(F.avg(value).alias(value), F.count(value).alias("n")))


def summarise_buckets(rows: DataFrame, every_hours: int = 12, first_hour: int = 5,
                      key: str = "series_id", value: str = "value") -> DataFrame:
    """Mean, minimum, maximum and count of readings per bucket (the export's shape)."""
    b = bucket_start(F.col("ts"), every_hours, first_hour)
    return (rows.groupBy(key, b.alias("ts"))
            .agg(F.avg(value).alias("avg_value"), F.min(value).alias("min_value"),
                 F.max(value).alias("max_value"), F.count(value).alias("n")))


def regular_grid(bounds: DataFrame, every_hours: int = 1, key: str = "series_id") -> DataFrame:
    """Every grid time from ``lo`` to ``hi`` per key, with ``pos`` counted from ``lo``.

    ``bounds`` holds ``(key, lo, hi)`` with ``lo`` on the grid.  Days are
    generated first and hours inside each day, so no single row explodes to
    the whole span.
    """
    step = F.expr(f"INTERVAL {every_hours} HOURS")
    days = bounds.select(
        key, "lo", "hi",
        F.explode(F.sequence(day_start(F.col("lo")), day_start(F.col("hi")),
                             F.expr("INTERVAL 1 DAY"))).alias("day"))
    # The first grid time inside each day, aligned to lo.
    offset = F.pmod(hours_between(F.col("lo"), F.col("day")), F.lit(every_hours))
    first_in_day = F.when(F.col("day") <= F.col("lo"), F.col("lo")).otherwise(
        F.col("day") + F.when(offset == 0, F.lit(0)).otherwise(F.lit(every_hours) - offset)
        * F.expr("INTERVAL 1 HOUR"))
    last_in_day = F.least(F.col("day") + F.expr("INTERVAL 23 HOURS 59 MINUTES"), F.col("hi"))
    hours = days.select(
        key, "lo",
        F.explode(F.when(first_in_day <= last_in_day,
                         F.sequence(first_in_day, last_in_day, step))
                  .otherwise(F.array().cast("array<timestamp_ntz>"))).alias("ts"))
    return hours.select(key, "ts",
                        (hours_between(F.col("lo"), F.col("ts")) / every_hours).cast("long").alias("pos"))


def densify(means: DataFrame, every_hours: int = 1, key: str = "series_id",
            value: str = "value") -> DataFrame:
    """One row per key and grid time from its first to its last bucket.

    Returns ``(key, ts, value, pos, filled)``; ``value`` is null and ``filled``
    true for grid times without a bucket.
    """
    bounds = means.groupBy(key).agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    grid = regular_grid(bounds, every_hours, key)
    joined = grid.join(means.select(key, "ts", value), [key, "ts"], "left")
    return joined.withColumn("filled", F.col(value).isNull())
