"""Per-zone jobs over the hourly load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.sources.loads import HOURLY_LOADS_CTE, hourly_series
from meterflow.sources.tables import read_table


def head_rows(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """Per zone its ``n`` earliest hours of the regular hourly series.

    The hourly series carries each hour's position from the zone's first hour,
    so the preview is a filter, with no sort or window over the zone.
    """
    hourly = hourly_series(read_table(spark, source, "hourly_loads"))
    return hourly.where(F.col("pos") < n).select(
        "series_id", F.col("pos").cast("int").alias("pos"), "ts", "load")


# Reference result: the first five hours of every zone.
HEAD_ROWS_SQL = "WITH " + HOURLY_LOADS_CTE + """
SELECT series_id, CAST(pos AS INTEGER) AS pos, ts, load FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos FROM zone_hourly)
WHERE pos < 5"""
