"""Jobs over the forecast log: peak logs, reruns, block summaries, accuracy.

The forecast log holds earlier weekly forecast runs, one row per run and
half-day step.  Rows written twice are exact copies and count once; reruns
of the same forecast under a new ``run_id`` are separate runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.operators import sequence as seq
from meterflow.operators.metrics import error_metrics
from meterflow.plans.meters import INTERVALS_CTE
from meterflow.session import checkpointed, fresh_shared_path
from meterflow.sources import logs
from meterflow.sources.exports import intervals
from meterflow.sources.tables import read_table


def forecast_runs(spark: SparkSession, source: str) -> DataFrame:
    """The forecast log with identical rows counted once."""
    return read_table(spark, source, "forecast_log").distinct()


_LOG_CTE = "flog AS (SELECT DISTINCT * FROM forecast_log)"


def peak_per_run(runs: DataFrame) -> DataFrame:
    """One row per run: its step with the highest prediction, the lowest step on ties."""
    best = F.min(F.struct((-F.col("prediction")).alias("neg"), F.col("step").alias("step"),
                          "series_id", "logged_at", "prediction", "day_name", "period", "ts"))
    return runs.groupBy("run_id").agg(best.alias("b")).select(
        "run_id", "b.series_id", "b.logged_at", "b.prediction", "b.day_name", "b.period",
        "b.ts", "b.step")


def logged_peaks(spark: SparkSession, source: str) -> DataFrame:
    """The peak log derived from the forecast log: one entry per logged run."""
    return peak_per_run(forecast_runs(spark, source)).select(*logs.PEAK_LOG_COLUMNS)


_PEAKS_CTE = _LOG_CTE + """,
peaks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction DESC, step) AS rn
    FROM flog) WHERE rn = 1)"""

REBUILD_PEAK_LOG_SQL = "WITH " + _PEAKS_CTE + """
SELECT run_id, series_id, logged_at, prediction, day_name, period, ts FROM peaks"""


def write_peak_log(spark: SparkSession, source: str, path: str) -> None:
    """Append the rebuilt peak entries to the peak log table at ``path`` (idempotent)."""
    logs.append_peaks(spark, logged_peaks(spark, source), path)


def rebuild_peak_log(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Append the peak of every logged run that the peak log lacks, and return the stored log.

    Without ``path`` a new table under the shared checkpoint folder is used.
    """
    target = path or fresh_shared_path(spark, "peak_log")
    write_peak_log(spark, source, target)
    return spark.read.parquet(target)


def latest_forecast_runs(spark: SparkSession, source: str) -> DataFrame:
    """For every meter and forecast time, the prediction of the most recently logged run."""
    runs = forecast_runs(spark, source)
    best = F.max(F.struct("logged_at", "run_id", (-F.col("step")).alias("neg_step"),
                          "step", "prediction"))
    return runs.groupBy("series_id", "ts").agg(
        best.alias("b"), F.countDistinct("run_id").alias("n_runs")).select(
        "series_id", "ts", "b.run_id", "b.logged_at", "b.step", "b.prediction", "n_runs")


LATEST_FORECAST_RUNS_SQL = "WITH " + _LOG_CTE + """
SELECT series_id, ts, run_id, logged_at, step, prediction, n_runs FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts
                               ORDER BY logged_at DESC, run_id DESC, step) AS rn,
         count(DISTINCT run_id) OVER (PARTITION BY series_id, ts) AS n_runs
  FROM flog) WHERE rn = 1"""


def forecast_peak(spark: SparkSession, source: str) -> DataFrame:
    """Per meter, the peak step of its most recently logged forecast run."""
    peaks = peak_per_run(forecast_runs(spark, source))
    latest = F.max(F.struct("logged_at", "run_id", "step", "ts", "prediction", "day_name",
                            "period"))
    return peaks.groupBy("series_id").agg(latest.alias("l")).select(
        "series_id", "l.run_id", "l.step", "l.ts", "l.prediction", "l.day_name", "l.period")


FORECAST_PEAK_SQL = "WITH " + _PEAKS_CTE + """
SELECT series_id, run_id, step, ts, prediction, day_name, period FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY logged_at DESC, run_id DESC) AS r2
  FROM peaks) WHERE r2 = 1"""


def forecast_block_summary(spark: SparkSession, source: str, block: int = 2) -> DataFrame:
    """Per run, mean, highest and lowest prediction of each block of ``block`` steps."""
    runs = forecast_runs(spark, source)
    b = (F.floor((F.col("step") - 1) / F.lit(block)) + 1).cast("int")
    return runs.groupBy("run_id", b.alias("block")).agg(
        F.min(F.struct("step", "ts"))["ts"].alias("first_ts"),
        F.avg("prediction").alias("mean_prediction"),
        F.max("prediction").alias("max_prediction"),
        F.min("prediction").alias("min_prediction")).select(
        "run_id", "block", F.to_date("first_ts").alias("first_date"), "mean_prediction",
        "max_prediction", "min_prediction")


FORECAST_BLOCK_SUMMARY_SQL = "WITH " + _LOG_CTE + """
SELECT run_id, CAST(floor((step - 1) / 2) + 1 AS INTEGER) AS block,
       CAST(arg_min(ts, step) AS DATE) AS first_date, avg(prediction) AS mean_prediction,
       max(prediction) AS max_prediction, min(prediction) AS min_prediction
FROM flog GROUP BY 1, 2"""


def format_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast steps rendered as the text log shows them."""
    runs = forecast_runs(spark, source)
    ts = F.col("ts")
    return runs.select("run_id", "step", cal.step_label(ts).alias("label"),
                       cal.two_decimals(F.col("prediction")).alias("value_text"),
                       cal.log_time_text(F.col("logged_at")).alias("log_date")).distinct()


FORMAT_FORECAST_SQL = "WITH " + _LOG_CTE + """
SELECT DISTINCT run_id, step,
       dayname(ts) || ' ' || CASE WHEN hour(ts) < 12 THEN 'AM' ELSE 'PM' END
         || ' (' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ')' AS label,
       printf('%.2f', round(prediction, 2)) AS value_text,
       strftime(logged_at, '%Y-%m-%d %H:%M:%S.%f') AS log_date
FROM flog"""


def peak_period_counts(spark: SparkSession, source: str) -> DataFrame:
    """How often each weekday half-day was the forecast peak, per meter."""
    peaks = peak_per_run(forecast_runs(spark, source))
    per = peaks.groupBy("series_id", "day_name", "period").agg(
        F.count(F.lit(1)).alias("n_peaks"), F.max("prediction").alias("max_prediction"))
    runs_per_series = peaks.groupBy("series_id").agg(F.count(F.lit(1)).alias("_runs"))
    return per.join(runs_per_series, "series_id").select(
        "series_id", "day_name", "period", "n_peaks",
        (F.col("n_peaks") / F.col("_runs")).alias("share"), "max_prediction")


PEAK_PERIOD_COUNTS_SQL = "WITH " + _PEAKS_CTE + """
SELECT series_id, day_name, period, count(*) AS n_peaks,
       count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share,
       max(prediction) AS max_prediction
FROM peaks GROUP BY 1, 2, 3"""


def append_forecast_runs(spark: SparkSession, source: str, path: str | None = None) -> DataFrame:
    """Append every logged run to a forecast log table and return the stored log.

    Runs already stored are skipped, so appending the same runs again adds no
    rows.  Without ``path`` a new table under the shared checkpoint folder is
    used.
    """
    target = path or fresh_shared_path(spark, "forecast_log")
    logs.append_forecast_runs(spark, forecast_runs(spark, source), target)
    return spark.read.parquet(target)


APPEND_FORECAST_RUNS_SQL = "WITH " + _LOG_CTE + """
SELECT run_id, series_id, logged_at, step, ts, prediction, day_name, period,
       day_name || ' ' || period || ' (' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ')' AS label,
       printf('%.2f', round(prediction, 2)) AS prediction_text
FROM flog"""


def aligned_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Every logged step joined to the actual 12-hour maximum measured at its time."""
    runs = forecast_runs(spark, source)
    actual = intervals(spark, source).where(F.col("max_value").isNotNull()) \
        .select("series_id", "ts", F.col("max_value").alias("actual"))
    return runs.join(actual, ["series_id", "ts"]).select(
        "run_id", "step", "series_id", "ts", "actual", "prediction",
        (F.col("prediction") - F.col("actual")).alias("error"))


def align_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Logged forecast steps lined up with the actual 12-hour maxima."""
    return aligned_predictions(spark, source)


_ALIGNED_CTE = INTERVALS_CTE + ",\n" + _LOG_CTE + """,
aligned AS (
  SELECT f.run_id, f.step, f.series_id, f.ts, i.max_value AS actual, f.prediction,
         f.prediction - i.max_value AS error
  FROM flog f JOIN intervals i ON i.series_id = f.series_id AND i.ts = f.ts
  WHERE i.max_value IS NOT NULL)"""

ALIGN_PREDICTIONS_SQL = "WITH " + _ALIGNED_CTE + "\nSELECT * FROM aligned"


def forecast_error_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Per meter, mean squared error and R2 of all logged forecasts against actuals."""
    return error_metrics(aligned_predictions(spark, source), "actual", "prediction") \
        .withColumnRenamed("n_test", "n")


FORECAST_ERROR_METRICS_SQL = "WITH " + _ALIGNED_CTE + """
SELECT series_id, count(*) AS n, avg(error * error) AS mse,
       CASE WHEN var_pop(actual) * count(*) = 0
            THEN CASE WHEN sum(error * error) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2
FROM aligned GROUP BY series_id"""


def history_with_forecast(spark: SparkSession, source: str, n: int = 14) -> DataFrame:
    """Per run, the ``n`` latest actual maxima before its first step and its forecast."""
    runs = forecast_runs(spark, source)
    actual = intervals(spark, source).where(F.col("max_value").isNotNull()) \
        .select("series_id", "ts", "max_value")
    # The numbered history is searched and then joined again; number it once.
    actual = checkpointed(seq.index_rows(actual, "series_id", "ts"))
    starts = runs.groupBy("run_id", "series_id").agg(
        F.min(F.struct("step", "ts"))["ts"].alias("at"))
    found = seq.latest_before(actual, starts, "series_id", at="at")
    back = F.sequence(F.greatest(F.col("before_pos") - F.lit(n - 1), F.lit(0)), F.col("before_pos"))
    wanted = found.where(F.col("before_pos").isNotNull()).select(
        "run_id", "series_id", F.explode(back).alias("pos"))
    hist = wanted.join(actual, ["series_id", "pos"]).select(
        "run_id", "series_id", F.lit("actual").alias("kind"), "ts",
        F.col("max_value").alias("value"))
    fc = runs.select("run_id", "series_id", F.lit("forecast").alias("kind"), "ts",
                     F.col("prediction").alias("value"))
    return hist.unionByName(fc)


HISTORY_WITH_FORECAST_SQL = "WITH " + INTERVALS_CTE + ",\n" + _LOG_CTE + """,
starts AS (SELECT run_id, series_id, arg_min(ts, step) AS at FROM flog GROUP BY 1, 2),
hist AS (
  SELECT s.run_id, s.series_id, 'actual' AS kind, i.ts, i.max_value AS value,
         row_number() OVER (PARTITION BY s.run_id ORDER BY i.ts DESC) AS rn
  FROM starts s JOIN intervals i ON i.series_id = s.series_id AND i.ts < s.at
  WHERE i.max_value IS NOT NULL)
SELECT run_id, series_id, kind, ts, value FROM hist WHERE rn <= 14
UNION ALL
SELECT run_id, series_id, 'forecast', ts, prediction FROM flog"""
