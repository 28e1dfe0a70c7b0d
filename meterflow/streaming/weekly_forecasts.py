"""Forecasts of the next seven days, kept current while meter export rows stream in.

The weekly model is fitted beforehand and stored; the stream loads it.  Spark's
state store keeps each meter's latest interval, so a batch costs no more than its
own rows and the meters in it.  A meter whose latest interval changes gets a new
forecast, written to the batch's own partition: a batch repeated after a stop
replaces its first attempt.  The current forecast is the one resting on the
latest interval, whatever the order and the batches in which rows came.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.operators import forest
from meterflow.plans.weekly import HALF_DAY_STEPS, fit_weekly_model
from meterflow.session import fresh_shared_path
from meterflow.sources.exports import intervals, parse_exports
from meterflow.sources.tables import stream_path
from meterflow.streaming.intervals_stream import export_stream

COLUMNS = "series_id string, step int, ts timestamp_ntz, based_on timestamp_ntz, prediction double"
#: How two copies of an interval are told apart; the later file and line win.
VERSION = ["ts", "source_file", "line_no"]


def forecast_after(latest: DataFrame, model: PipelineModel) -> DataFrame:
    """The next 14 half-days after each latest interval (series_id, ts, avg_value, max_value, min_value).

    The interval's measures are the lags of all steps.  Meters that lack one have no rows.
    """
    steps = latest.dropna(subset=["avg_value", "max_value", "min_value"]).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(HALF_DAY_STEPS))))
    ahead = steps.withColumns({"based_on": F.col("ts"), "ts": F.col("ts") + F.col("step") * F.expr("INTERVAL 12 HOURS")})
    rows = ahead.select("*", *[c.alias(n) for n, c in cal.calendar_columns(F.col("ts")).items()],
                        F.col("avg_value").alias("prev_day_avg"), F.col("max_value").alias("prev_day_max"),
                        F.col("min_value").alias("prev_day_min"))
    return forest.forest_predict(model, rows)


def start_forecasts(stream: DataFrame, model_path: str, target: str):
    """Start keeping forecasts of the export rows in ``stream`` under ``target``; returns the query.

    Started again with the same ``target``, it goes on where it stopped.
    """
    model = PipelineModel.load(model_path)
    measures = ["avg_value", "max_value", "min_value", *VERSION]
    latest = (parse_exports(stream).where(F.col("ts").isNotNull()).groupBy("series_id")
              .agg(F.max_by(F.struct(*measures), F.struct(*VERSION)).alias("l")).select("series_id", "l.*"))

    def write(changed: DataFrame, batch: int) -> None:
        # a latest interval without all measures is written too, as it ends the forecast before it
        changed = changed.persist()
        missing = changed.where("avg_value IS NULL OR max_value IS NULL OR min_value IS NULL").withColumns(
            {"based_on": F.col("ts"), "step": F.lit(None).cast("int"), "prediction": F.lit(None).cast("double")})
        names = ["series_id", "step", "ts", "based_on", "prediction", "source_file", "line_no"]
        rows = forecast_after(changed, model).select(names).unionByName(missing.select(names))
        rows.withColumn("batch", F.lit(batch)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(os.path.join(target, "forecasts"))
        changed.unpersist()

    return (latest.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", os.path.join(target, "_checkpoint")).trigger(availableNow=True).start())


def current_forecasts(spark: SparkSession, target: str) -> DataFrame:
    """Each meter's forecast after its latest interval so far."""
    rows = spark.read.parquet(os.path.join(target, "forecasts"))
    version = F.struct("based_on", "source_file", "line_no", "batch")
    newest = rows.groupBy("series_id").agg(F.max(version).alias("v")).select("series_id", "v.batch")
    return rows.join(newest, ["series_id", "batch"]).where(F.col("step").isNotNull()).select(
        "series_id", "step", "ts", "based_on", "prediction")


def stream_weekly_forecast(spark: SparkSession, source: str, target: str | None = None,
                           preset: forest.ForestPreset = forest.WEEKLY_PEAK) -> DataFrame:
    """Fit and store the weekly model on the whole export table, then read the table as a stream and forecast.

    Without ``target`` model and forecasts go to a new folder under the shared checkpoint folder.
    """
    target = target or fresh_shared_path(spark, "weekly-stream")
    model, _ = fit_weekly_model(intervals(spark, source), preset)
    model.write().overwrite().save(os.path.join(target, "model"))
    start_forecasts(export_stream(spark, stream_path(source, "interval_exports")), os.path.join(target, "model"), target).awaitTermination()
    return current_forecasts(spark, target)
