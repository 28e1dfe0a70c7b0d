"""Continuous ingest of 12-hour meter export rows with Structured Streaming.

Export files land in a folder; the stream reads them with the declared export
schema and processes each micro-batch with ``foreachBatch``:

* rows whose time text does not parse go to the quarantine table, with file
  and line;
* valid rows are merged into the stored clean interval table, of which only
  the months that the batch touches are read and replaced.

Of the copies of an interval the one with the largest ``(source_file, line_no)``
wins, whatever the arrival order or batching.  So a batch that is repeated after a
stop changes nothing, nor does a file that comes again.  The checkpoint folder
records which files were read, and a restart resumes where the stream stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import fresh_shared_path
from meterflow.sources.exports import clean_intervals, latest_lines, quarantined_exports
from meterflow.sources.logs import table_exists
from meterflow.sources.merges import merge_months
from meterflow.sources.tables import INTERVAL_EXPORTS, stream_path

CLEAN = ("series_id string, ts timestamp_ntz, avg_value double, min_value double, max_value double, "
         "source_file string, line_no long")


def export_stream(spark: SparkSession, path: str, file_glob: str = "*",
                  files_per_batch: int = 1000) -> DataFrame:
    """Stream of raw export rows from a file, or from files landing in a folder."""
    return (spark.readStream.schema(INTERVAL_EXPORTS)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("pathGlobFilter", file_glob)
            .parquet(path))


def store_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge a batch of raw export rows into the clean interval table and the quarantine under ``target``."""
    merge_months(batch.sparkSession, os.path.join(target, "intervals"), clean_intervals(batch), latest_lines)
    quarantined_exports(batch).withColumn("batch_id", F.lit(batch_id)) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(os.path.join(target, "quarantine"))


def start_interval_ingest(stream: DataFrame, target: str, available_now: bool = True):
    """Start the ingest of ``stream`` into tables under ``target``; returns the query."""
    writer = (stream.writeStream
              .foreachBatch(lambda batch, batch_id: store_batch(batch, batch_id, target))
              .option("checkpointLocation", os.path.join(target, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="1 minute")
    return writer.start()


def current_intervals(spark: SparkSession, target: str) -> DataFrame:
    """The clean interval table as of the batches so far under ``target``; empty before the first one."""
    path = os.path.join(target, "intervals")
    if table_exists(spark, path):
        return spark.read.schema(CLEAN).parquet(path).select("series_id", "ts", "avg_value", "min_value", "max_value",
                                                             "source_file", "line_no")
    return spark.createDataFrame([], CLEAN)


def stream_interval_ingest(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Ingest the export rows under ``source`` as a stream and return the clean table.

    The stream runs until every available file is processed.  Without
    ``target`` the tables go to a new folder under the shared checkpoint
    folder.
    """
    out = target or fresh_shared_path(spark, "interval_stream")
    query = start_interval_ingest(export_stream(spark, stream_path(source, "interval_exports")), out)
    query.awaitTermination()
    return current_intervals(spark, out)
