"""Drop-off alerts raised while export rows stream in, and while the load is still low.

Each micro-batch of export rows is merged into the clean interval table (as in
:mod:`meterflow.streaming.intervals_stream`).  Then the meters that received rows
are examined again over all their intervals so far, so late and revised rows
count like any other.  A drop that has lasted long enough is an open alert; it
turns into a recovered one when the load is back, and goes if later rows show
that there was none.

A batch writes the alerts of its meters to its own partition, which a repeated
batch replaces.  The newest partition of a meter tells its current alerts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import events
from meterflow.operators import sequence as seq
from meterflow.session import fresh_shared_path
from meterflow.sources.tables import stream_path
from meterflow.streaming.intervals_stream import current_intervals, export_stream, store_batch


def _alert_batch(batch: DataFrame, batch_id: int, target: str, params: dict) -> None:
    store_batch(batch, batch_id, target)
    touched = batch.select(F.col("external_point_id").alias("series_id")).distinct()
    loads = current_intervals(batch.sparkSession, target).join(touched, "series_id", "left_semi") \
        .where(F.col("avg_value").isNotNull())
    series = seq.index_rows(loads.select("series_id", "ts", (F.col("avg_value") / F.lit(1000.0)).alias("v")), "series_id", "ts")
    # a meter without alerts has one empty row, which ends those of earlier batches
    found = touched.join(events.drop_states(series, **params), "series_id", "left")
    found.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(os.path.join(target, "alerts"))


def start_alerts(stream: DataFrame, target: str, min_drop: float = 15.0, min_recovery: float = 15.0,
                 min_points: int = 7, points_per_day: float = 2.0):
    """Start raising alerts for the export rows in ``stream`` under ``target``; returns the query.

    Started again with the same ``target``, it goes on where it stopped.
    """
    params = dict(min_drop=min_drop, min_recovery=min_recovery, min_points=min_points, points_per_day=points_per_day)
    return (stream.writeStream.foreachBatch(lambda batch, i: _alert_batch(batch, i, target, params))
            .option("checkpointLocation", os.path.join(target, "_checkpoint")).trigger(availableNow=True).start())


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Open and recovered drop-offs of every meter as of the batches so far."""
    rows = spark.read.parquet(os.path.join(target, "alerts"))
    newest = rows.groupBy("series_id").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["series_id", "batch_id"]).where(F.col("start_ts").isNotNull()).drop("batch_id")


def _stream_table(spark: SparkSession, source: str, table: str, target: str | None) -> DataFrame:
    out = target or fresh_shared_path(spark, "dropoff_alerts")
    start_alerts(export_stream(spark, stream_path(source, table)), out).awaitTermination()
    return current_alerts(spark, out)


def stream_dropoff_alerts(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the meter exports under ``source`` and return the drop-offs of every meter, open ones included."""
    return _stream_table(spark, source, "interval_exports", target)


def stream_feeder_outages(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Stream the exports of the sites' main feeders and return their outages, open ones included."""
    return _stream_table(spark, source, "feeder_exports", target)
