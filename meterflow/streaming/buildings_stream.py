"""Hourly building energy maintained from a stream of workbook rows, with a lateness limit.

Rows arrive in any order; some arrive days late.  A reading counts when its
earliest received copy reached the platform no later than ``late_limit``
after the end of its hour; later rows go to a late-row table and never
change a result.  Because the earliest copy of a reading is also the first to
pass the limit, the decision per row needs only the row itself, and the
hourly table is an aggregate over the counted rows kept once per reading.

Each micro-batch overwrites only its own partitions, and the checkpoint
folder records progress, so a restart resumes without loss or duplicates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.calendar import hour_start
from meterflow.session import fresh_shared_path
from meterflow.sources.tables import BUILDING_READINGS, stream_path
from meterflow.sources.workbooks import parse_workbook_rows

DEFAULT_LATE_LIMIT = dt.timedelta(days=2)


def _limit_expr(limit: dt.timedelta):
    return F.expr(f"INTERVAL {int(limit.total_seconds())} SECONDS")


def classify(rows: DataFrame, late_limit: dt.timedelta = DEFAULT_LATE_LIMIT) -> DataFrame:
    """Parsed readings with ``hour`` and ``late`` (arrived after the hour's limit)."""
    parsed = parse_workbook_rows(rows).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    hour = hour_start(F.col("ts"))
    deadline = hour + F.expr("INTERVAL 1 HOUR") + _limit_expr(late_limit)
    return parsed.withColumn("hour", hour).withColumn("late", F.col("received_at") > deadline)


def _write_batch(batch: DataFrame, batch_id: int, target: str, late_limit: dt.timedelta) -> None:
    rows = classify(batch, late_limit).withColumn("batch_id", F.lit(batch_id))
    keep = F.min(F.struct("received_at", "value", "hour"))
    counted = rows.where(~F.col("late")).groupBy("batch_id", "series_id", "ts").agg(keep.alias("k")) \
        .select("batch_id", "series_id", "ts", "k.received_at", "k.value", "k.hour")
    for name, df in (("counted", counted), ("late", rows.where(F.col("late")))):
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(os.path.join(target, name))


def start_building_hourly(stream: DataFrame, target: str,
                          late_limit: dt.timedelta = DEFAULT_LATE_LIMIT,
                          available_now: bool = True):
    """Start maintaining the hourly table from ``stream`` under ``target``."""
    writer = (stream.writeStream
              .foreachBatch(lambda b, i: _write_batch(b, i, target, late_limit))
              .option("checkpointLocation", os.path.join(target, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_energy(counted: DataFrame) -> DataFrame:
    """Hourly ``n``, ``kwh`` and ``mean_kwh`` from counted rows, each reading's earliest copy once."""
    first = F.min(F.struct("received_at", "value", "hour"))
    once = counted.groupBy("series_id", "ts").agg(first.alias("f")) \
        .select("series_id", "f.hour", "f.value")
    return once.groupBy("series_id", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("kwh")) \
        .withColumn("mean_kwh", F.col("kwh") / F.col("n"))


def current_hourly(spark: SparkSession, target: str) -> DataFrame:
    """The hourly table as of the batches written so far under ``target``."""
    return hourly_energy(spark.read.parquet(os.path.join(target, "counted")))


def late_readings(spark: SparkSession, target: str) -> DataFrame:
    """Earliest copy of every reading that came too late to count, as of the batches so far under ``target``.

    A late copy of a reading that was counted in time is not among them.
    """
    rows = spark.read.parquet(os.path.join(target, "late"))
    first = rows.groupBy("series_id", "ts").agg(F.min(F.struct("received_at", "value")).alias("f"))
    counted = spark.read.parquet(os.path.join(target, "counted"))
    return first.join(counted, ["series_id", "ts"], "left_anti").select("series_id", "ts", "f.value", "f.received_at")


def stream_building_hourly(spark: SparkSession, source: str, target: str | None = None,
                           late_limit: dt.timedelta = DEFAULT_LATE_LIMIT) -> DataFrame:
    """Read the workbook rows under ``source`` as a stream and return hourly energy per building."""
    out = target or fresh_shared_path(spark, "building_hourly_stream")
    stream = (spark.readStream.schema(BUILDING_READINGS).option("maxFilesPerTrigger", 1000)
              .parquet(stream_path(source, "building_readings")))
    start_building_hourly(stream, out, late_limit).awaitTermination()
    return current_hourly(spark, out)


# Reference results over the whole table, as a batch.
_FIRST_COPIES = """
WITH wb AS (
  SELECT sheet AS series_id,
         coalesce(try_strptime(trim(date_text, ' ' || chr(9)), '%m/%d/%y %I:%M %p'),
                  try_strptime(trim(date_text, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S')) AS ts,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS value, received_at
  FROM building_readings),
first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts ORDER BY received_at, value) AS rn
    FROM wb WHERE ts IS NOT NULL AND value IS NOT NULL) WHERE rn = 1)"""
LATE_READINGS_SQL = _FIRST_COPIES + """
SELECT series_id, ts, value, received_at FROM first
WHERE received_at > date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 2 DAY"""
STREAM_BUILDING_HOURLY_SQL = _FIRST_COPIES + """,
counted AS (
  SELECT series_id, date_trunc('hour', ts) AS hour, value FROM first
  WHERE received_at <= date_trunc('hour', ts) + INTERVAL 1 HOUR + INTERVAL 2 DAY)
SELECT series_id, hour, count(*) AS n, sum(value) AS kwh, sum(value) / count(*) AS mean_kwh
FROM counted GROUP BY series_id, hour"""
