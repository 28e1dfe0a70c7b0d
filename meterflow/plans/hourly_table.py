"""The hourly building table, kept current while late and corrected readings arrive.

Workbook rows that arrive in the same month are one delivery.  The stored table
holds versions of hours: a delivery adds a new version of each hour that it
changes, in a partition of its own, and the latest version of an hour counts.
So no stored hour is ever rewritten, and only those months are read that the
delivery has readings for.

A version carries the hour's readings by time, as later corrections replace
single ones.  Their number is bounded by the clock, whatever the table's size.

After a stop the latest stored delivery may be incomplete.  It is applied again,
on top of the deliveries before it, and replaces what it had written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.session import checkpointed, fresh_shared_path
from meterflow.sources.logs import table_exists
from meterflow.sources.tables import read_table
from meterflow.sources.workbooks import WORKBOOK_ROWS_CTE, clean_readings

VERSIONS = ("series_id string, hour timestamp_ntz, readings map<timestamp_ntz, double>, n_changes long, "
            "delivery date, month int")
#: Most files that one delivery writes into a month; the buildings are dealt over them.
FILES_PER_MONTH = 16


def delivery_month(received_at) -> Column:
    """First day of the month in which a row arrived."""
    return F.trunc(F.to_date(received_at), "month")


def _same_hour(one: DataFrame, other: DataFrame) -> Column:
    return one["series_id"].eqNullSafe(other["series_id"]) & (one["hour"] == other["hour"])


def stored_versions(spark: SparkSession, target: str) -> DataFrame:
    """All versions of hours stored under ``target``; none if nothing is stored yet."""
    if table_exists(spark, target):
        return spark.read.schema(VERSIONS).parquet(target)
    return spark.createDataFrame([], VERSIONS)


def apply_delivery(rows: DataFrame, delivery: dt.date, target: str) -> None:
    """Add the hours that the workbook rows ``rows`` of one delivery change to the table under ``target``.

    An hour changes if it gets a reading or another value for one.  Applying the
    latest delivery again changes nothing.
    """
    hour = cal.hour_start(F.col("ts"))
    came = clean_readings(rows).groupBy("series_id", hour.alias("hour")).agg(
        F.map_from_entries(F.collect_list(F.struct("ts", "value"))).alias("came"))
    came = checkpointed(came.withColumn("month", F.year("hour") * 100 + F.month("hour")))
    touched = [r["month"] for r in came.select("month").distinct().collect()]  # as many as the calendar has
    stored = stored_versions(rows.sparkSession, target).where(
        F.col("month").isin(touched) & (F.col("delivery") < F.lit(delivery)))
    before = stored.groupBy("series_id", "hour").agg(F.max_by(F.struct("readings", "n_changes"), "delivery").alias("before"))
    old = F.col("before.readings")
    kept = F.map_filter(old, lambda ts, _: ~F.map_contains_key("came", ts))
    changed = came.join(before, _same_hour(came, before), "left").where(F.exists(
        F.map_entries("came"), lambda r: ~F.try_element_at(old, r["key"]).eqNullSafe(r["value"])))
    versions = changed.select(
        came["series_id"], came["hour"], F.when(old.isNull(), F.col("came")).otherwise(F.map_concat(kept, "came")).alias("readings"),
        (F.coalesce("before.n_changes", F.lit(0)) + 1).cast("long").alias("n_changes"), F.lit(delivery).alias("delivery"), "month")
    (versions.repartition("month", F.pmod(F.xxhash64("series_id"), F.lit(FILES_PER_MONTH)))
     .write.partitionBy("delivery", "month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target))


def refresh(raw: DataFrame, target: str) -> None:
    """Bring the table under ``target`` up to date with the workbook rows ``raw``, delivery by delivery."""
    months = raw.select(delivery_month("received_at").alias("m")).distinct().where("m IS NOT NULL")
    last = stored_versions(raw.sparkSession, target).agg(F.max("delivery")).first()[0]
    for month in sorted(r["m"] for r in months.collect()):  # as many as the calendar has
        if last is None or month >= last:
            start = dt.datetime(month.year, month.month, 1)
            end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
            arrived = F.col("received_at")
            apply_delivery(raw.where((arrived >= cal.naive(start)) & (arrived < cal.naive(end))), month, target)


def current_hours(spark: SparkSession, target: str) -> DataFrame:
    """The latest version of every stored hour: number and mean of its readings, and its changes."""
    value = F.map_values("readings")
    mean = F.aggregate(value, F.lit(0.0), lambda total, v: total + v) / F.size(value)
    latest = F.struct(F.size("readings").cast("long").alias("n_readings"), mean.alias("mean_value"), "n_changes", "delivery")
    return stored_versions(spark, target).groupBy("series_id", "hour").agg(F.max_by(latest, "delivery").alias("v")).select(
        "series_id", "hour", "v.n_readings", "v.mean_value", "v.n_changes", F.col("v.delivery").alias("last_change"))


def refresh_hourly_table(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Apply all deliveries of workbook rows that the hourly table under ``target`` lacks; return the table.

    Without ``target`` the table goes to a new folder under the shared checkpoint folder.
    """
    target = target or fresh_shared_path(spark, "hourly-table")
    refresh(read_table(spark, source, "building_readings"), target)
    return current_hours(spark, target)


# Reference result: the readings' history by delivery, all at once.
REFRESH_HOURLY_TABLE_SQL = "WITH " + WORKBOOK_ROWS_CTE + """,
delivered AS (
  SELECT series_id, ts, CAST(date_trunc('month', received_at) AS DATE) AS delivery, value,
         row_number() OVER (PARTITION BY series_id, ts, date_trunc('month', received_at)
                            ORDER BY received_at DESC, value DESC) AS rn
  FROM wb_rows WHERE ts IS NOT NULL AND value IS NOT NULL),
history AS (
  SELECT series_id, ts, delivery, value, date_trunc('hour', ts) AS hour,
         lag(value) OVER w AS earlier, lead(delivery) OVER w IS NULL AS is_last
  FROM delivered WHERE rn = 1 WINDOW w AS (PARTITION BY series_id, ts ORDER BY delivery))
SELECT series_id, hour, count(*) FILTER (is_last) AS n_readings, avg(value) FILTER (is_last) AS mean_value,
       count(DISTINCT delivery) FILTER (value IS DISTINCT FROM earlier) AS n_changes,
       max(delivery) FILTER (value IS DISTINCT FROM earlier) AS last_change
FROM history GROUP BY series_id, hour"""
