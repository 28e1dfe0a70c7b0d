"""Reports over many buildings or meters: their average load, stored summaries, and who makes a site's peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.resample import resample_mean
from meterflow.plans.buildings import CLEANED_CTE, cleaned_history
from meterflow.plans.meters import INTERVALS_CTE
from meterflow.session import fresh_shared_path
from meterflow.sources.exports import intervals
from meterflow.sources.tables import read_table

#: Size of the quantile sketches (rank error below 0.004) and of the distinct-count sketches (error about 0.8 %).
QUANTILE_SIZE, DISTINCT_BITS = 800, 14


def average_building_load(spark: SparkSession, source: str) -> DataFrame:
    """Mean over all buildings of their mean reading in each clock hour; every building weighs the same."""
    hourly = resample_mean(cleaned_history(spark, source), every_hours=1)
    return hourly.groupBy("ts").agg(F.avg("value").alias("mean_value"), F.count("*").alias("n_buildings"))


AVERAGE_BUILDING_LOAD_SQL = "WITH " + CLEANED_CTE + """,
hourly AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS value FROM cleaned GROUP BY 1, 2)
SELECT ts, avg(value) AS mean_value, count(*) AS n_buildings FROM hourly GROUP BY ts"""


def write_daily_summaries(readings: DataFrame, path: str) -> str:
    """Write one summary for each site and day of ``readings`` (site_id, series_id, ts, value).

    It holds the number of readings, a sketch of which buildings they are from and
    one of their values.  Summaries of several days add up to one for all of them.
    """
    readings.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.count("*").alias("n_readings"), F.hll_sketch_agg("series_id", DISTINCT_BITS).alias("buildings"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("values")).write.mode("overwrite").parquet(path)
    return path


def roll_up(days: DataFrame) -> DataFrame:
    """Monthly and yearly figures of each site from its daily summaries alone."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "year")])
    rows = days.withColumn("p", F.explode(periods)).groupBy("site_id", "p").agg(
        F.sum("n_readings").alias("n_readings"), F.hll_sketch_estimate(F.hll_union_agg("buildings")).alias("n_buildings"),
        F.kll_merge_agg_double("values", QUANTILE_SIZE).alias("values"))
    at = lambda share: F.kll_sketch_get_quantile_double("values", F.lit(share))
    return rows.select("site_id", "p.period", "p.period_start", "n_readings", "n_buildings", at(0.5).alias("p50"), at(0.95).alias("p95"))


def period_load_summaries(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Load percentiles and building counts of each site by month and year.

    The daily summaries are written to ``target``, by default a new folder under
    the shared checkpoint folder.
    """
    path = write_daily_summaries(cleaned_history(spark, source), target or fresh_shared_path(spark, "daily-loads"))
    return roll_up(spark.read.parquet(path))


def site_peak_contributions(spark: SparkSession, source: str) -> DataFrame:
    """Each meter's share of the highest half-day load of its site in every month; the earliest one on ties."""
    points = read_table(spark, source, "meter_points").groupBy(F.col("external_point_id").alias("series_id")).agg(
        F.min_by("site_id", "point_id").alias("site_id"))
    loads = (intervals(spark, source).where(F.col("avg_value").isNotNull()).select("series_id", "ts", F.col("avg_value").alias("meter_load"))
             .join(points, "series_id"))
    together = loads.groupBy("site_id", "ts").agg(F.sum("meter_load").alias("site_load"))
    top = F.min(F.struct((-F.col("site_load")).alias("order"), "ts", "site_load")).alias("top")
    peaks = together.groupBy("site_id", F.to_date(F.trunc("ts", "month")).alias("month")).agg(top).select(
        "site_id", "month", F.col("top.ts").alias("ts"), "top.site_load")
    return loads.join(peaks, ["site_id", "ts"]).select(
        "site_id", "month", "series_id", F.col("ts").alias("peak_ts"), "site_load", "meter_load",
        F.when(F.col("site_load") != 0, F.col("meter_load") / F.col("site_load")).alias("share"))


SITE_PEAK_CONTRIBUTIONS_SQL = "WITH " + INTERVALS_CTE + """,
points AS (SELECT external_point_id AS series_id, arg_min(site_id, point_id) AS site_id FROM meter_points GROUP BY 1),
loads AS (SELECT site_id, series_id, ts, avg_value FROM intervals JOIN points USING (series_id) WHERE avg_value IS NOT NULL),
together AS (SELECT site_id, ts, sum(avg_value) AS site_load FROM loads GROUP BY 1, 2),
peaks AS (SELECT *, row_number() OVER (PARTITION BY site_id, date_trunc('month', ts) ORDER BY site_load DESC, ts) AS rn FROM together)
SELECT site_id, CAST(date_trunc('month', ts) AS DATE) AS month, series_id, ts AS peak_ts, site_load, avg_value AS meter_load,
       CASE WHEN site_load <> 0 THEN avg_value / site_load END AS share
FROM loads JOIN peaks USING (site_id, ts) WHERE rn = 1"""
