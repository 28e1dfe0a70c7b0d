"""Per-building jobs over the 15-minute workbook readings.

Jobs read the raw workbook rows under ``source``.  Row-level cleaning jobs
work on every input row in the common form ``(series_id, ts, value,
received_at)`` (``ts`` null when the text does not parse, NaN readings as
null).  Series jobs work on the reading table (one row per building and
time) or on the gap-free hourly series derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.timeparse import strip_blanks
from meterflow.operators import cleaning, events, features, limits
from meterflow.operators import sequence as seq
from meterflow.operators.resample import resample_mean, summarise_buckets
from meterflow.session import checkpointed, fresh_shared_path
from meterflow.sources.tables import read_table
from meterflow.sources.workbooks import (READINGS_CTE, WORKBOOK_ROWS_CTE, parse_workbook_rows,
                                         readings, readings_with_nulls)

ROW_COLUMNS = ["series_id", "ts", "value", "received_at"]


def workbook_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every workbook row as ``(series_id, ts, value, received_at)``; nothing dropped."""
    return parse_workbook_rows(read_table(spark, source, "building_readings")).select(*ROW_COLUMNS)


# --- row-level cleaning --------------------------------------------------------------

def drop_null_readings(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose time and reading both parse; repeated rows stay repeated."""
    return cleaning.drop_null_readings(workbook_rows(spark, source))


_ROWS = "WITH " + WORKBOOK_ROWS_CTE
DROP_NULL_READINGS_SQL = _ROWS + """
SELECT series_id, ts, value, received_at FROM wb_rows WHERE ts IS NOT NULL AND value IS NOT NULL"""


def drop_placeholders(spark: SparkSession, source: str, sentinel: float = 1.0) -> DataFrame:
    """Rows whose reading is not exactly the placeholder 1.0; blank readings kept."""
    return cleaning.drop_placeholders(workbook_rows(spark, source), sentinel)


DROP_PLACEHOLDERS_SQL = _ROWS + """
SELECT series_id, ts, value, received_at FROM wb_rows WHERE value IS NULL OR value <> 1.0"""


def filter_valid_range(spark: SparkSession, source: str, lo: float = 0.0,
                       hi: float = 1000.0) -> DataFrame:
    """Rows with a reading in ``[lo, hi)``."""
    return cleaning.filter_valid_range(workbook_rows(spark, source), lo, hi)


FILTER_VALID_RANGE_SQL = _ROWS + """
SELECT series_id, ts, value, received_at FROM wb_rows WHERE value >= 0 AND value < 1000"""


def select_outliers(spark: SparkSession, source: str, lo: float = 0.0,
                    hi: float = 1000.0) -> DataFrame:
    """Rows outside ``[lo, hi)``, tagged high or low."""
    return cleaning.select_outliers(workbook_rows(spark, source), lo, hi) \
        .select("series_id", "ts", "value", "kind")


SELECT_OUTLIERS_SQL = _ROWS + """
SELECT series_id, ts, value, CASE WHEN value >= 1000 THEN 'high' ELSE 'low' END AS kind
FROM wb_rows WHERE value >= 1000 OR value < 0"""


def series_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per building: rows, non-blank readings, unparsed times, time and value ranges."""
    return cleaning.series_profile(workbook_rows(spark, source))


SERIES_PROFILE_SQL = _ROWS + """
SELECT series_id, count(*) AS n_rows, count(value) AS n_values,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_time, min(ts) AS first_ts, max(ts) AS last_ts,
       min(value) AS min_value, max(value) AS max_value
FROM wb_rows GROUP BY series_id"""


def value_frequencies(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """Per building the ten most frequent readings with their counts."""
    return cleaning.value_frequencies(workbook_rows(spark, source), n) \
        .select("series_id", "value", "n", "rank")


VALUE_FREQUENCIES_SQL = _ROWS + """
SELECT series_id, value, n, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT series_id, value, count(*) AS n,
         row_number() OVER (PARTITION BY series_id ORDER BY count(*) DESC, value) AS rnk
  FROM wb_rows WHERE value IS NOT NULL GROUP BY series_id, value)
WHERE rnk <= 10"""


# --- audit and cleaned history ------------------------------------------------------------

def outlier_audit(spark: SparkSession, source: str, lo: float = 0.0,
                  hi: float = 1000.0) -> DataFrame:
    """Per building: readings kept and removed by the range rule, with extremes and blanks."""
    rows = readings_with_nulls(read_table(spark, source, "building_readings"))
    return cleaning.outlier_audit(rows, lo, hi)


CLEANED_CTE = WORKBOOK_ROWS_CTE + """,
with_nulls AS (
  SELECT series_id, ts, value, site_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM wb_rows WHERE ts IS NOT NULL) WHERE rn = 1),
cleaned AS (SELECT * FROM with_nulls WHERE value >= 0 AND value < 1000)"""

OUTLIER_AUDIT_SQL = "WITH " + CLEANED_CTE + """
SELECT series_id, count(*) AS n_total,
       count(*) FILTER (WHERE value >= 0 AND value < 1000) AS n_kept,
       count(*) FILTER (WHERE value >= 1000 OR value < 0) AS n_outliers,
       count(*) FILTER (WHERE value >= 1000) AS n_high,
       max(value) FILTER (WHERE value >= 1000) AS max_high,
       count(*) FILTER (WHERE value < 0) AS n_low,
       min(value) FILTER (WHERE value < 0) AS min_low,
       count(*) FILTER (WHERE value IS NULL) AS n_null
FROM with_nulls GROUP BY series_id"""


def cleaned_history(spark: SparkSession, source: str, lo: float = 0.0,
                    hi: float = 1000.0) -> DataFrame:
    """Range-cleaned readings, one per building and time, with ``site_id``."""
    rows = readings_with_nulls(read_table(spark, source, "building_readings"))
    return cleaning.filter_valid_range(rows, lo, hi)


def _numbered(kept: DataFrame) -> DataFrame:
    kept = kept.select("series_id", "ts", "value")
    return seq.index_rows(kept, "series_id", "ts").select("series_id", "ts", "value", "pos")


def numbered_history(spark: SparkSession, source: str, lo: float = 0.0,
                     hi: float = 1000.0) -> DataFrame:
    """Range-cleaned history per building, numbered from 0 in time order."""
    return _numbered(cleaned_history(spark, source, lo, hi))


def write_clean_buildings(spark: SparkSession, source: str, target: str, lo: float = 0.0,
                          hi: float = 1000.0) -> dict[str, str]:
    """Write the per-building audit and the cleaned history under ``target`` (overwrite)."""
    paths = {"audit": f"{target}/outlier_audit", "history": f"{target}/clean_history"}
    rows = checkpointed(readings_with_nulls(read_table(spark, source, "building_readings")))
    cleaning.outlier_audit(rows, lo, hi).write.mode("overwrite").parquet(paths["audit"])
    _numbered(cleaning.filter_valid_range(rows, lo, hi)).write.mode("overwrite").parquet(paths["history"])
    return paths


def clean_buildings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the audit and the cleaned, numbered history of every building; return the stored history.

    Without ``target`` the tables go to a new folder under the shared checkpoint folder.
    """
    paths = write_clean_buildings(spark, source, target or fresh_shared_path(spark, "clean-buildings"))
    return spark.read.parquet(paths["history"])


CLEAN_BUILDINGS_SQL = "WITH " + CLEANED_CTE + """
SELECT series_id, ts, value, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos
FROM cleaned"""


def row_position(spark: SparkSession, source: str) -> DataFrame:
    """Position of each range-cleaned reading within its building, from 0 in time order."""
    return numbered_history(spark, source).select("series_id", "ts", "pos")


ROW_POSITION_SQL = "WITH " + CLEANED_CTE + """
SELECT series_id, ts, row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos
FROM cleaned"""


def building_spikes(spark: SparkSession, source: str) -> DataFrame:
    """Every reading time at which a building's load reached its all-time maximum."""
    rows = readings(spark, source).select("series_id", "ts", "value")
    return events.rows_at_series_max(rows, "value")


_READINGS = "WITH " + READINGS_CTE
BUILDING_SPIKES_SQL = _READINGS + """
SELECT series_id, ts, value FROM readings r
WHERE value = (SELECT max(value) FROM readings x WHERE x.series_id = r.series_id)"""


def approx_reading_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of cleaned readings per building.

    ``percentile_approx`` merges partial sketches, so a large building is
    summarised by many tasks; rank error is at most ``1/accuracy`` of its rows.
    """
    kept = cleaned_history(spark, source)
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return kept.groupBy("series_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")) \
        .select("series_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                F.col("q")[2].alias("p99"))


def site_daily_energy(spark: SparkSession, source: str) -> DataFrame:
    """Daily cleaned energy per site, with the site's code and normalised region."""
    kept = cleaned_history(spark, source)
    daily = kept.groupBy("site_id", F.to_date("ts").alias("day")).agg(
        F.sum("value").alias("kwh"), F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("series_id").alias("n_buildings"))
    sites = read_table(spark, source, "sites").select(
        "site_id", "site_code", F.lower(strip_blanks(F.col("region"))).alias("region"))
    return daily.join(sites, "site_id", "left").select(
        "site_id", "day", "site_code", "region", "kwh", "n_readings", "n_buildings")


SITE_DAILY_ENERGY_SQL = "WITH " + CLEANED_CTE + """
SELECT c.site_id, CAST(c.ts AS DATE) AS day, s.site_code, lower(trim(s.region)) AS region,
       sum(c.value) AS kwh, count(*) AS n_readings, count(DISTINCT c.series_id) AS n_buildings
FROM cleaned c LEFT JOIN sites s ON s.site_id = c.site_id
GROUP BY c.site_id, CAST(c.ts AS DATE), s.site_code, lower(trim(s.region))"""


def weekly_load_profile(spark: SparkSession, source: str) -> DataFrame:
    """Per building the typical load for each weekday and hour over its cleaned hourly history."""
    kept = cleaning.drop_placeholders(cleaned_history(spark, source))
    hourly = resample_mean(kept, every_hours=1)
    ts = F.col("ts")
    return hourly.groupBy("series_id", cal.day_of_week(ts).alias("day_of_week"),
                          cal.hour_of(ts).alias("hour")).agg(
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"),
        F.count(F.lit(1)).alias("n_hours"))


WEEKLY_LOAD_PROFILE_SQL = "WITH " + CLEANED_CTE + """,
hourly AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS value
           FROM cleaned WHERE value <> 1.0 GROUP BY 1, 2)
SELECT series_id, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       avg(value) AS mean_value, max(value) AS max_value, count(*) AS n_hours
FROM hourly GROUP BY 1, 2, 3"""


def checked_readings(spark: SparkSession, source: str) -> DataFrame:
    """Every reading checked against its series' limit version in effect at the reading time."""
    rows = readings(spark, source).select("series_id", "ts", "value")
    checked = limits.range_verdict(
        limits.attach_limits(rows, read_table(spark, source, "meter_limits")))
    return checked.select("series_id", "ts", "value", "limit_id", "lo", "hi", "verdict")


def range_check_by_limits(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the readings outside their limits for review, and return all checked readings.

    Without ``target`` the review table goes to a new folder under the shared checkpoint folder.
    """
    checked = checkpointed(checked_readings(spark, source))
    _write_review(checked, target or fresh_shared_path(spark, "range-check"))
    return checked


def _write_review(checked: DataFrame, target: str) -> str:
    path = f"{target}/range_review"
    checked.where(F.col("verdict") != F.lit("ok")).write.mode("overwrite").parquet(path)
    return path


def write_range_review(spark: SparkSession, source: str, target: str) -> str:
    """Write readings outside their limits to a review table under ``target`` (overwrite)."""
    return _write_review(checked_readings(spark, source), target)


RANGE_CHECK_BY_LIMITS_SQL = _READINGS + """,
eff AS (
  SELECT r.series_id, r.ts, r.value, l.limit_id, l.lo, l.hi,
         row_number() OVER (PARTITION BY r.series_id, r.ts
                            ORDER BY l.effective_from DESC NULLS LAST, l.limit_id DESC NULLS LAST) AS rn
  FROM readings r LEFT JOIN meter_limits l
    ON l.series_id = r.series_id AND l.effective_from <= r.ts)
SELECT series_id, ts, value, limit_id, coalesce(lo, 0.0) AS lo, coalesce(hi, 1000.0) AS hi,
       CASE WHEN value < coalesce(lo, 0.0) THEN 'low'
            WHEN value >= coalesce(hi, 1000.0) THEN 'high' ELSE 'ok' END AS verdict
FROM eff WHERE rn = 1"""


# --- hourly series -----------------------------------------------------------------------

def hourly(spark: SparkSession, source: str, block_rows: int = seq.BLOCK_ROWS) -> DataFrame:
    """The gap-free hourly series of every building (placeholders removed, gaps filled)."""
    return features.gap_free_hourly(readings(spark, source), block_rows)


def resample_hourly_mean(spark: SparkSession, source: str) -> DataFrame:
    """Mean reading of every clock hour that has readings, per building."""
    return features.hourly_means(readings(spark, source)).select("series_id", "ts", "value", "n")


_HOURLY_CTE = READINGS_CTE + """,
hourly_means AS (SELECT series_id, date_trunc('hour', ts) AS ts, avg(value) AS value,
                        count(*) AS n FROM readings WHERE value <> 1.0 GROUP BY 1, 2),
grid AS (SELECT series_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
         FROM hourly_means GROUP BY 1),
dense AS (SELECT g.series_id, g.ts, m.value FROM grid g
          LEFT JOIN hourly_means m ON m.series_id = g.series_id AND m.ts = g.ts),
filled AS (
  SELECT series_id, ts,
         last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY ts
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value,
         row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos,
         count(*) OVER (PARTITION BY series_id) AS n_hours
  FROM dense)"""

RESAMPLE_HOURLY_MEAN_SQL = "WITH " + _HOURLY_CTE + "\nSELECT series_id, ts, value, n FROM hourly_means"


def densify_hourly(spark: SparkSession, source: str) -> DataFrame:
    """A row for every hour between each building's first and last hourly mean."""
    from meterflow.operators.resample import densify
    grid = densify(features.hourly_means(readings(spark, source)), every_hours=1)
    return grid.select("series_id", "ts", "value", "filled")


DENSIFY_HOURLY_SQL = "WITH " + _HOURLY_CTE + """
SELECT series_id, ts, value, value IS NULL AS filled FROM dense"""


def forward_fill_hourly(spark: SparkSession, source: str) -> DataFrame:
    """Gap-free hourly series where empty hours carry the last known hourly mean."""
    return hourly(spark, source).select("series_id", "ts", "value")


FORWARD_FILL_HOURLY_SQL = "WITH " + _HOURLY_CTE + "\nSELECT series_id, ts, value FROM filled"


def lag_features(spark: SparkSession, source: str) -> DataFrame:
    """Previous-hour and previous-day values of the gap-free hourly series."""
    out = seq.lag_rows(hourly(spark, source), "series_id", "pos",
                       {"prev_hour": ("value", 1), "prev_day": ("value", 24)})
    return out.select("series_id", "ts", "value", "prev_hour", "prev_day")


LAG_FEATURES_SQL = "WITH " + _HOURLY_CTE + """
SELECT series_id, ts, value, lag(value, 1) OVER w AS prev_hour, lag(value, 24) OVER w AS prev_day
FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts)"""


def rolling_means(spark: SparkSession, source: str, include_current: bool = True) -> DataFrame:
    """Trailing 3-hour and 24-hour means of the hourly series."""
    out = seq.rolling_means(hourly(spark, source), "series_id", "pos", "value",
                            {"avg_3h": 3, "avg_24h": 24}, include_current)
    return out.select("series_id", "ts", "avg_3h", "avg_24h")


ROLLING_MEANS_SQL = "WITH " + _HOURLY_CTE + """
SELECT series_id, ts,
       CASE WHEN pos >= 2 THEN avg(value) OVER (PARTITION BY series_id ORDER BY ts
            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS avg_3h,
       CASE WHEN pos >= 23 THEN avg(value) OVER (PARTITION BY series_id ORDER BY ts
            ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS avg_24h
FROM filled"""


def last_week_history(spark: SparkSession, source: str, n: int = 168) -> DataFrame:
    """The last ``n`` hours of each building's gap-free hourly series."""
    h = hourly(spark, source)
    last = h.groupBy("series_id").agg(F.max("pos").alias("_last"))
    return h.join(last, "series_id").where(F.col("pos") > F.col("_last") - n) \
        .select("series_id", "ts", "value")


LAST_WEEK_HISTORY_SQL = "WITH " + _HOURLY_CTE + """
SELECT series_id, ts, value FROM filled WHERE pos >= n_hours - 168"""


def drop_incomplete_rows(spark: SparkSession, source: str) -> DataFrame:
    """The hourly lag table with every row holding a missing value removed (the warm-up)."""
    out = seq.lag_rows(hourly(spark, source), "series_id", "pos",
                       {"prev_hour": ("value", 1), "prev_day": ("value", 24)})
    cols = ["series_id", "ts", "value", "prev_hour", "prev_day"]
    out = out.select(*cols)
    for c in ("value", "prev_hour", "prev_day"):
        out = out.where(~F.isnan(c))
    return out.dropna(how="any")


DROP_INCOMPLETE_ROWS_SQL = "WITH " + _HOURLY_CTE + """
SELECT * FROM (
  SELECT series_id, ts, value, lag(value, 1) OVER w AS prev_hour, lag(value, 24) OVER w AS prev_day
  FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts))
WHERE value IS NOT NULL AND prev_hour IS NOT NULL AND prev_day IS NOT NULL"""


def hourly_features(spark: SparkSession, source: str, include_current: bool = True) -> DataFrame:
    """The hourly model's feature table: lags, calendar parts and trailing means beside the label."""
    t = features.hourly_feature_table(hourly(spark, source), include_current)
    return t.select("series_id", "ts", *features.HOURLY_FEATURES, "label")


HOURLY_FEATURES_SQL = "WITH " + _HOURLY_CTE + """
SELECT * FROM (
  SELECT series_id, ts, lag(value, 1) OVER w AS prev_hour, lag(value, 24) OVER w AS prev_day,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
         CAST(month(ts) AS INTEGER) AS month,
         CASE WHEN pos >= 2 THEN avg(value) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS avg_3h,
         CASE WHEN pos >= 23 THEN avg(value) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) END AS avg_24h,
         value AS label
  FROM filled WINDOW w AS (PARTITION BY series_id ORDER BY ts))
WHERE prev_hour IS NOT NULL AND prev_day IS NOT NULL AND avg_3h IS NOT NULL
  AND avg_24h IS NOT NULL AND label IS NOT NULL"""


def interval_summaries(spark: SparkSession, source: str) -> DataFrame:
    """12-hour mean, minimum and maximum of readings in 05:00 and 17:00 buckets."""
    rows = cleaning.drop_placeholders(readings(spark, source))
    return summarise_buckets(rows, every_hours=12, first_hour=5) \
        .select("series_id", "ts", "avg_value", "min_value", "max_value", "n")


INTERVAL_SUMMARIES_SQL = _READINGS + """
SELECT series_id, time_bucket(INTERVAL 12 HOUR, ts, TIMESTAMP '1970-01-01 05:00:00') AS ts,
       avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM readings WHERE value <> 1.0 GROUP BY 1, 2"""


def future_grid_after_last(spark: SparkSession, source: str, periods: int = 72,
                           every_hours: int = 1) -> DataFrame:
    """The next ``periods`` forecast times after each building's last hourly reading."""
    last = features.hourly_means(readings(spark, source)).groupBy("series_id") \
        .agg(F.max("ts").alias("last_ts"))
    return horizon_after(last, periods, every_hours)


def horizon_after(last: DataFrame, periods: int, every_hours: int = 1) -> DataFrame:
    """Steps ``1..periods`` at ``last_ts + step * every`` per series."""
    steps = F.sequence(F.lit(1), F.lit(periods))
    out = last.select("series_id", "last_ts", F.explode(steps).alias("step"))
    return out.select("series_id", F.col("step").cast("int").alias("step"),
                      (F.col("last_ts") + F.col("step") * F.expr(f"INTERVAL {every_hours} HOURS"))
                      .alias("ts"))


FUTURE_GRID_AFTER_LAST_SQL = "WITH " + _HOURLY_CTE + """,
last AS (SELECT series_id, max(ts) AS last_ts FROM hourly_means GROUP BY 1)
SELECT series_id, CAST(step AS INTEGER) AS step, last_ts + step * INTERVAL 1 HOUR AS ts
FROM last, range(1, 73) t(step)"""
