"""How good the logged forecasts were: alerts that came true, and skill against a plain repetition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.timeparse import nan_to_null
from meterflow.operators.limits import attach_limits
from meterflow.plans.forecast_logs import LATEST_FORECAST_RUNS_SQL, forecast_runs, latest_forecast_runs
from meterflow.plans.meters import INTERVALS_CTE
from meterflow.sources.exports import intervals
from meterflow.sources.tables import read_table

WEEK = 7 * 24 * 3600 * 1_000_000


def measured_peaks(spark: SparkSession, source: str) -> DataFrame:
    """Highest load of each interval as ``actual``, blank ones left out."""
    return intervals(spark, source).where(F.col("max_value").isNotNull()).select(
        "series_id", "ts", F.col("max_value").alias("actual"))


def forecast_alert_check(spark: SparkSession, source: str) -> DataFrame:
    """Forecasts and measured loads above the alert level of their time.

    ``outcome`` is hit (both above), false_alarm (only the forecast), open (the
    forecast, and nothing measured yet) or missed (only the measured load).
    """
    latest = latest_forecast_runs(spark, source).select("series_id", "ts", "run_id", nan_to_null(F.col("prediction")).alias("prediction"))
    levels = read_table(spark, source, "meter_limits").withColumn("alert_above", nan_to_null(F.col("alert_above")))
    rows = (attach_limits(latest, levels).where(F.col("alert_above").isNotNull())
            .join(measured_peaks(spark, source), ["series_id", "ts"], "left"))
    warned = F.coalesce(F.col("prediction") > F.col("alert_above"), F.lit(False))
    above = F.coalesce(F.col("actual") > F.col("alert_above"), F.lit(False))
    outcome = (F.when(warned & above, "hit").when(warned & F.col("actual").isNull(), "open")
               .when(warned, "false_alarm").when(above, "missed"))
    return rows.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select(
        "series_id", "ts", "run_id", "prediction", "alert_above", "actual", "outcome")


FORECAST_ALERT_CHECK_SQL = "WITH " + INTERVALS_CTE + ", latest AS (" + LATEST_FORECAST_RUNS_SQL + """),
versions AS (
  SELECT *, lead(effective_from) OVER (PARTITION BY series_id ORDER BY effective_from, limit_id) AS valid_to FROM meter_limits),
facts AS (
  SELECT f.series_id, f.ts, f.run_id, CASE WHEN isnan(f.prediction) THEN NULL ELSE f.prediction END AS prediction,
         v.alert_above, i.max_value AS actual
  FROM latest f JOIN versions v ON v.series_id = f.series_id AND v.effective_from <= f.ts
                                AND (v.valid_to IS NULL OR f.ts < v.valid_to)
  LEFT JOIN intervals i ON i.series_id = f.series_id AND i.ts = f.ts
  WHERE v.alert_above IS NOT NULL AND NOT isnan(v.alert_above))
SELECT *, CASE WHEN coalesce(prediction > alert_above, false)
               THEN CASE WHEN actual IS NULL THEN 'open' WHEN actual > alert_above THEN 'hit' ELSE 'false_alarm' END
               ELSE 'missed' END AS outcome
FROM facts WHERE prediction > alert_above OR actual > alert_above"""


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", cal.naive(dt.datetime(1970, 1, 1)), ts)


def repeated_loads(steps: DataFrame, loads: DataFrame) -> DataFrame:
    """``steps`` (series_id, ts, logged_at) that have one, with ``repeated``: the latest load (series_id, ts,
    actual) of the same weekday and time of day that was known when the forecast was logged.

    A load is the latest one from its own week until the week of the next load.  It
    gets one row for each of these weeks, so that steps find theirs by equality,
    and a meter with many forecasts is spread over many tasks.
    """
    time = _micros(F.col("ts"))
    phase = F.pmod(time, F.lit(WEEK))
    week_of = lambda t: F.floor((t - F.col("phase")) / F.lit(WEEK)).cast("long")
    known = F.least(_micros(F.col("logged_at")) - WEEK // 14, time - WEEK)
    steps = steps.withColumn("phase", phase).withColumn("week", week_of(known))
    last = steps.agg(F.max("week")).first()[0]
    loads = loads.withColumn("phase", phase).withColumn("week", week_of(time))
    # a weekday and time of day has one load a week, so the weeks of one series make a short list
    weeks = loads.groupBy("series_id", "phase").agg(F.sort_array(F.collect_set("week")).alias("weeks"))
    ends = F.transform("weeks", lambda w, i: F.struct(w.alias("week"), F.coalesce(
        F.get("weeks", i + 1) - 1, F.greatest(w, F.lit(last or 0))).alias("until")))
    valid = weeks.select("series_id", "phase", F.explode(ends).alias("v")).select("series_id", "phase", "v.*")
    spread = loads.join(valid, ["series_id", "phase", "week"]).select(
        "series_id", "phase", F.explode(F.sequence("week", "until")).alias("week"), F.col("actual").alias("repeated"))
    return steps.join(spread, ["series_id", "phase", "week"]).drop("phase", "week")


def forecast_skill(spark: SparkSession, source: str) -> DataFrame:
    """Per meter, errors of its logged forecasts and of repeating the latest load known for the same half-day."""
    loads = measured_peaks(spark, source)
    steps = forecast_runs(spark, source).join(loads, ["series_id", "ts"])
    rows = repeated_loads(steps, loads)
    miss, plain = F.abs(F.col("prediction") - F.col("actual")), F.abs(F.col("repeated") - F.col("actual"))
    return rows.groupBy("series_id").agg(
        F.count("*").alias("n_steps"), F.avg(miss * miss).alias("mse_forecast"), F.avg(plain * plain).alias("mse_repeat"),
        F.sum(F.when(miss < plain, 1).otherwise(0)).alias("n_closer")).select(
        "series_id", "n_steps", "mse_forecast", "mse_repeat",
        F.when(F.col("mse_repeat") != 0, 1 - F.col("mse_forecast") / F.col("mse_repeat")).alias("skill"), "n_closer")


FORECAST_SKILL_SQL = "WITH " + INTERVALS_CTE + """,
loads AS (SELECT series_id, ts, max_value FROM intervals WHERE max_value IS NOT NULL),
steps AS (
  SELECT f.*, a.max_value AS actual,
         (SELECT arg_max(l.max_value, l.ts) FROM loads l
          WHERE l.series_id = f.series_id AND l.ts < f.ts AND l.ts + INTERVAL 12 HOUR <= f.logged_at
            AND epoch_us(f.ts) % 604800000000 = epoch_us(l.ts) % 604800000000) AS repeated
  FROM (SELECT DISTINCT * FROM forecast_log) f JOIN loads a ON a.series_id = f.series_id AND a.ts = f.ts)
SELECT series_id, count(*) AS n_steps, avg((prediction - actual) ** 2) AS mse_forecast, avg((repeated - actual) ** 2) AS mse_repeat,
       CASE WHEN avg((repeated - actual) ** 2) <> 0 THEN 1 - avg((prediction - actual) ** 2) / avg((repeated - actual) ** 2) END AS skill,
       count(*) FILTER (WHERE abs(prediction - actual) < abs(repeated - actual)) AS n_closer
FROM steps WHERE repeated IS NOT NULL GROUP BY series_id"""
