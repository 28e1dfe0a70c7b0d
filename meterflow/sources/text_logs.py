"""Text logs of forecast runs, read back as a table.

A log file holds run after run: a line with the time of logging, a line of
column names, one line for each forecast step, and an empty line::

    Log Date: 2025-09-30 12:35:19.056505
    Day,Date,Predicted Peak (MW)
    1,Monday AM (2025-09-15 05:00:00),20157.94

A step has no date of logging of its own; it is the nearest one above it.  Spark
reads large files in splits, which may begin anywhere in a run, so the last date
of the splits before is carried into each split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOGGED = r"^Log Date: (.+)\z"
STEP = r"^([0-9]+),([A-Za-z]+) (AM|PM) \(([^)]+)\),(\S+)\z"


def read_text_logs(spark: SparkSession, folder: str) -> DataFrame:
    """All forecast steps in the logs under ``folder``: series_id, logged_at, step, ts, day_name, period and prediction.

    The files of a meter lie in a folder ``series_id=<id>``.  Runs logged again
    stay separate rows.  Steps above the first date of a file have none; lines
    that are neither dates nor steps are skipped.
    """
    line = F.col("value")
    lines = spark.read.schema("value string, series_id string").text(folder).select(
        "series_id", "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.when(line.startswith("Log Date"), F.regexp_extract(line, LOGGED, 1).try_cast("timestamp_ntz")).alias("logged_at"),
        F.monotonically_increasing_id().alias("place"))  # grows within a split
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(
        F.max_by("logged_at", F.when(F.col("logged_at").isNotNull(), F.col("place"))).alias("last")).select(
        "file", "split", F.last("last", ignorenulls=True).over(before).alias("carried"))
    above = Window.partitionBy("file", "split").orderBy("place")
    steps = lines.withColumn("logged_at", F.last("logged_at", ignorenulls=True).over(above)).where(line.rlike(STEP))
    part = lambda i: F.regexp_extract(line, STEP, i)
    return steps.join(splits, ["file", "split"]).select(
        "series_id", F.coalesce("logged_at", "carried").alias("logged_at"), part(1).cast("int").alias("step"),
        part(4).try_cast("timestamp_ntz").alias("ts"), part(2).alias("day_name"), part(3).alias("period"),
        part(5).try_cast("double").alias("prediction"))
