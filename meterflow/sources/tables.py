"""Declared schemas of the raw meter tables and a reader that enforces them.

Each table is stored as ``<source>/<name>.parquet``.  Reading with a declared
schema keeps the column types stable whatever the files contain, and lets
Parquet prune columns and push filters down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INTERVAL_EXPORTS = T.StructType([
    T.StructField("external_point_id", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("parent_equipment_name", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("frequency_unit", T.StringType()),
    T.StructField("time_text", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("on_count", T.LongType()),
    T.StructField("off_count", T.LongType()),
    T.StructField("average", T.DoubleType()),
    T.StructField("minimum", T.DoubleType()),
    T.StructField("maximum", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("state", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

BUILDING_READINGS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

HOURLY_LOADS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("datetime_text", T.StringType()),
    T.StructField("load_mw", T.DoubleType()),
])

FORECAST_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("period", T.StringType()),
])

METER_LIMITS = T.StructType([
    T.StructField("limit_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("alert_above", T.DoubleType()),
    T.StructField("effective_from", T.TimestampNTZType()),
])

METER_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("external_point_id", T.StringType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("parent_equipment_name", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("frequency_unit", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
    T.StructField("retired_at", T.TimestampNTZType()),
])

SITES = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("floor_area_m2", T.DoubleType()),
    T.StructField("opened_on", T.DateType()),
])

SCHEMAS = {
    "interval_exports": INTERVAL_EXPORTS,
    "feeder_exports": INTERVAL_EXPORTS,
    "building_readings": BUILDING_READINGS,
    "hourly_loads": HOURLY_LOADS,
    "forecast_log": FORECAST_LOG,
    "meter_limits": METER_LIMITS,
    "meter_points": METER_POINTS,
    "sites": SITES,
}


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` under the folder ``source``."""
    return os.path.join(source, f"{name}.parquet")


def stream_path(source: str, name: str) -> str:
    """Location of table ``name`` for file streams, whether it is one file or a folder of part files.

    Streams take a plain path for a folder; a pattern, here with one choice, may match either.
    """
    return os.path.join(source, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A missing path raises immediately (Spark's AnalysisException), so a job
    never runs on an empty substitute.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source, name))
