"""Upserting workbook batches into the reading table.

Each workbook is a batch.  Batches are ordered by their earliest arrival
time, then workbook name.  Merging a batch sets, for every building and time
in it, the value, site, arrival time and workbook of the batch's winning row
(latest arrival, then larger value); other keys stay.  The final table
therefore holds, for every key, the winning row of the last batch (in batch
order) that contains the key.

Two forms are offered:

* :func:`write_merge` merges arriving workbooks into a stored table.  A stored
  row is replaced only by a batch that is not older in batch order, so merging
  a batch twice, or replaying an older batch, changes nothing.  The table is
  partitioned by month and only months with new rows are read and rewritten.
* :func:`merged_readings` computes the final table of many batches at once
  with one aggregation, the way a backfill would.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import checkpointed, fresh_shared_path
from meterflow.sources.logs import table_exists
from meterflow.sources.tables import read_table
from meterflow.sources.workbooks import WORKBOOK_ROWS_CTE, parse_workbook_rows

KEY = ["series_id", "ts"]
COLUMNS = ["series_id", "ts", "value", "site_id", "received_at", "workbook"]
#: Most files that one merge writes into a month; the buildings are dealt over them.
FILES_PER_MONTH = 16


def batch_rows(raw: DataFrame) -> DataFrame:
    """Parsed rows of workbook batches with their batch order ``(batch_first, workbook)``."""
    parsed = parse_workbook_rows(raw).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    first = raw.groupBy("workbook").agg(F.min("received_at").alias("batch_first"))
    return parsed.join(first, "workbook")


def _winners(rows: DataFrame) -> DataFrame:
    best = F.max(F.struct("batch_first", "workbook", "received_at", "value", "site_id"))
    return rows.groupBy(*KEY).agg(best.alias("b")).select(
        *KEY, "b.value", "b.site_id", "b.received_at", "b.workbook", "b.batch_first")


def merged_readings(raw: DataFrame) -> DataFrame:
    """The reading table after merging every workbook of ``raw`` in batch order."""
    return _winners(batch_rows(raw))


def merge_workbook_batches(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Upsert every workbook under ``source`` into the reading table at ``target``; return the stored table.

    Without ``target`` the table goes to a new folder under the shared checkpoint folder.
    """
    target = target or fresh_shared_path(spark, "readings")
    write_merge(spark, target, read_table(spark, source, "building_readings"))
    return spark.read.parquet(target).select(*COLUMNS)


def write_merge(spark: SparkSession, table_path: str, raw: DataFrame) -> None:
    """Merge whole workbooks (raw rows) into the table stored at ``table_path``."""
    merge_months(spark, table_path, merged_readings(raw), _winners)


def merge_months(spark: SparkSession, table_path: str, rows: DataFrame, latest: Callable[[DataFrame], DataFrame]) -> None:
    """Merge ``rows`` (series_id, ts and more) into the table stored at ``table_path``, by month.

    ``latest`` reduces stored and new rows to one for each series and time; ``rows``
    have passed it already.  Only the months that they touch are read and replaced;
    the files of other months stay.  A month's old files are removed once all new
    ones are written, so a job that stops while it writes leaves the table as it was.
    """
    month = (F.year("ts") * 100 + F.month("ts")).alias("month")
    merged = checkpointed(rows.select("*", month))
    if table_exists(spark, table_path):
        touched = [r["month"] for r in merged.select("month").distinct().collect()]  # as many as the calendar has
        stored = spark.read.schema(merged.schema).parquet(table_path).where(F.col("month").isin(touched)).drop("month")
        # written first, since a job can't replace files that it reads
        merged = checkpointed(latest(stored.unionByName(merged.drop("month"))).select("*", month))
    (merged.repartition("month", F.pmod(F.xxhash64("series_id"), F.lit(FILES_PER_MONTH)))
     .write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table_path))


# Reference result of merging all batches.
MERGE_WORKBOOK_BATCHES_SQL = "WITH " + WORKBOOK_ROWS_CTE + """,
firsts AS (SELECT workbook, min(received_at) AS batch_first FROM building_readings GROUP BY 1),
ranked AS (
  SELECT w.*, f.batch_first,
         row_number() OVER (PARTITION BY w.series_id, w.ts
                            ORDER BY f.batch_first DESC, w.workbook DESC, w.received_at DESC,
                                     w.value DESC) AS rn
  FROM wb_rows w JOIN firsts f USING (workbook)
  WHERE w.ts IS NOT NULL AND w.value IS NOT NULL)
SELECT series_id, ts, value, site_id, received_at, workbook FROM ranked WHERE rn = 1"""
