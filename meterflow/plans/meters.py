"""Per-meter jobs over the clean 12-hour interval table.

Every job reads the raw export rows under ``source``, builds the clean
interval table (one row per meter and interval) and derives its result with
DataFrame operations.  Each job has a DuckDB reference query of the same
result, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.operators import events, limits
from meterflow.operators import sequence as seq
from meterflow.sources.exports import CLEAN_INTERVALS_SQL, intervals, parse_exports
from meterflow.sources.tables import read_table
from meterflow.session import checkpointed
from meterflow.sources.workbooks import WORKBOOK_ROWS_CTE

# DuckDB fragment: the clean interval table as a CTE named ``intervals``.
INTERVALS_CTE = "intervals AS (" + CLEAN_INTERVALS_SQL + ")"

MW = 1000.0


def meter_series(spark: SparkSession, source: str, block_rows: int | None = None) -> DataFrame:
    """Intervals with a non-null average, numbered per meter in time order; ``v`` in MW."""
    rows = intervals(spark, source).where(F.col("avg_value").isNotNull())
    rows = rows.select("series_id", "ts", "avg_value", (F.col("avg_value") / F.lit(MW)).alias("v"))
    return seq.index_rows(rows, "series_id", "ts")


# --- projections -----------------------------------------------------------

def scale_units_mw(spark: SparkSession, source: str) -> DataFrame:
    """Interval measures converted from kW to MW."""
    return intervals(spark, source).select(
        "series_id", "ts",
        (F.col("avg_value") / F.lit(MW)).alias("avg_mw"),
        (F.col("min_value") / F.lit(MW)).alias("min_mw"),
        (F.col("max_value") / F.lit(MW)).alias("max_mw"))


SCALE_UNITS_MW_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts, avg_value / 1000.0 AS avg_mw, min_value / 1000.0 AS min_mw,
       max_value / 1000.0 AS max_mw FROM intervals"""


def calendar_features(spark: SparkSession, source: str) -> DataFrame:
    """Hour, weekday (Monday 0), month and day of year of every interval."""
    ts = F.col("ts")
    return intervals(spark, source).select(
        "series_id", "ts", *[c.alias(n) for n, c in cal.calendar_columns(ts).items()])


CALENDAR_FEATURES_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts, hour(ts) AS hour, isodow(ts) - 1 AS day_of_week, month(ts) AS month,
       dayofyear(ts) AS day_of_year FROM intervals"""


def period_labels(spark: SparkSession, source: str) -> DataFrame:
    """English weekday name and AM/PM half of every interval."""
    ts = F.col("ts")
    return intervals(spark, source).select(
        "series_id", "ts", cal.day_name(ts).alias("day_name"), cal.period(ts).alias("period"))


PERIOD_LABELS_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts, dayname(ts) AS day_name,
       CASE WHEN hour(ts) < 12 THEN 'AM' ELSE 'PM' END AS period FROM intervals"""


# --- ordered series ------------------------------------------------------------

def first_difference(spark: SparkSession, source: str) -> DataFrame:
    """Change in 12-hour average load from the previous interval row, per meter."""
    d = events.first_difference(meter_series(spark, source), "avg_value")
    return d.select("series_id", "ts", "avg_value", "diff")


_ORDERED_CTE = f"""{INTERVALS_CTE},
ordered AS (
  SELECT series_id, ts, avg_value, avg_value / 1000.0 AS v,
         row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1 AS pos
  FROM intervals WHERE avg_value IS NOT NULL),
diffs AS (
  SELECT *, avg_value - lag(avg_value) OVER w AS diff, lag(ts) OVER w AS prev_ts,
         lag(v) OVER w AS prev_v,
         min(v) OVER (PARTITION BY series_id ORDER BY ts
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS lowest
  FROM ordered WINDOW w AS (PARTITION BY series_id ORDER BY ts))"""

FIRST_DIFFERENCE_SQL = f"""WITH {_ORDERED_CTE}
SELECT series_id, ts, avg_value, diff FROM diffs"""


def largest_drop(spark: SparkSession, source: str) -> DataFrame:
    """Per meter the single largest fall between consecutive rows (earliest on ties)."""
    d = events.first_difference(meter_series(spark, source), "avg_value")
    return events.largest_drop(d)


LARGEST_DROP_SQL = f"""WITH {_ORDERED_CTE}
SELECT series_id, ts, prev_ts, diff FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY diff, ts) AS rn
  FROM diffs WHERE diff IS NOT NULL) WHERE rn = 1"""


def suffix_min(spark: SparkSession, source: str) -> DataFrame:
    """Lowest 12-hour average load from each row to the end of its series."""
    s = meter_series(spark, source)
    out = seq.suffix_min(s, "series_id", "pos", "avg_value", "suffix_min")
    return out.select("series_id", "ts", "suffix_min")


SUFFIX_MIN_SQL = f"""WITH {_ORDERED_CTE}
SELECT series_id, ts, min(avg_value) OVER (PARTITION BY series_id ORDER BY ts
                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS suffix_min
FROM ordered"""


def drop_candidates(spark: SparkSession, source: str, min_drop: float = 15.0) -> DataFrame:
    """Every step where average load falls by more than ``min_drop`` MW."""
    c = events.drop_candidates(meter_series(spark, source), min_drop)
    return c.select("series_id", "pos", "prev_ts", "ts", "drop_mw")


DROP_CANDIDATES_SQL = f"""WITH {_ORDERED_CTE}
SELECT series_id, pos, prev_ts, ts, prev_v - v AS drop_mw FROM diffs WHERE v - prev_v < -15"""


def first_recovery(spark: SparkSession, source: str, min_drop: float = 15.0,
                   min_recovery: float = 15.0) -> DataFrame:
    """For every drop candidate the first later row back above the remaining minimum plus a margin."""
    r = events.first_recovery(meter_series(spark, source), min_drop, min_recovery)
    return r.select("series_id", "pos", "lowest", "recovery_pos", "recovery_ts", "value_after",
                    F.col("duration_points").cast("long").alias("duration_points"))


_RECOVERY_CTE = f"""{_ORDERED_CTE},
cands AS (SELECT * FROM diffs WHERE v - prev_v < -15),
rec AS (
  SELECT c.series_id, c.pos, min(o.pos) AS recovery_pos
  FROM cands c JOIN ordered o
    ON o.series_id = c.series_id AND o.pos >= c.pos AND o.v >= c.lowest + 15
  GROUP BY c.series_id, c.pos),
recovery AS (
  SELECT c.series_id, c.pos, c.prev_ts, c.prev_v, c.lowest, r.recovery_pos,
         o.ts AS recovery_ts, o.v AS value_after, r.recovery_pos - c.pos AS duration_points
  FROM cands c LEFT JOIN rec r ON r.series_id = c.series_id AND r.pos = c.pos
  LEFT JOIN ordered o ON o.series_id = c.series_id AND o.pos = r.recovery_pos)"""

FIRST_RECOVERY_SQL = f"""WITH {_RECOVERY_CTE}
SELECT series_id, pos, lowest, recovery_pos, recovery_ts, value_after, duration_points
FROM recovery"""


def sustained_dropoff(spark: SparkSession, source: str, min_drop: float = 15.0,
                      min_recovery: float = 15.0, min_points: int = 7,
                      points_per_day: float = 2.0) -> DataFrame:
    """Per meter the first sharp drop that takes at least ``min_points`` rows to recover."""
    return events.sustained_drops(meter_series(spark, source), min_drop, min_recovery,
                                  min_points, points_per_day, first_only=True)


def all_sustained_drops(spark: SparkSession, source: str, min_drop: float = 15.0,
                        min_recovery: float = 15.0, min_points: int = 7,
                        points_per_day: float = 2.0) -> DataFrame:
    """Every sustained drop-off episode of every meter, overlapping ones kept apart."""
    return events.sustained_drops(meter_series(spark, source), min_drop, min_recovery,
                                  min_points, points_per_day, first_only=False)


_EPISODES_CTE = f"""{_RECOVERY_CTE},
episodes AS (
  SELECT series_id, pos, prev_ts AS start_ts, recovery_ts AS end_ts,
         CAST(duration_points AS BIGINT) AS duration_points,
         duration_points / 2.0 AS duration_days, prev_v AS value_before, lowest, value_after
  FROM recovery WHERE recovery_pos IS NOT NULL AND duration_points >= 7)"""

ALL_SUSTAINED_DROPS_SQL = f"""WITH {_EPISODES_CTE}
SELECT series_id, start_ts, end_ts, duration_points, duration_days, value_before, lowest,
       value_after FROM episodes"""

SUSTAINED_DROPOFF_SQL = f"""WITH {_EPISODES_CTE}
SELECT series_id, start_ts, end_ts, duration_points, duration_days, value_before, lowest,
       value_after FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY pos) AS rn FROM episodes)
WHERE rn = 1"""


def peak_rows(spark: SparkSession, source: str) -> DataFrame:
    """Every interval whose maximum load equals its meter's highest maximum."""
    rows = intervals(spark, source).select("series_id", "ts", "max_value")
    return events.rows_at_series_max(rows, "max_value")


PEAK_ROWS_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts, max_value FROM intervals i
WHERE max_value = (SELECT max(max_value) FROM intervals j WHERE j.series_id = i.series_id)"""


def last_observation(spark: SparkSession, source: str) -> DataFrame:
    """Per meter its latest interval with all three measures, nulls kept."""
    last = F.max_by(F.struct("ts", "avg_value", "min_value", "max_value"), "ts")
    return (intervals(spark, source).groupBy("series_id").agg(last.alias("l"))
            .select("series_id", "l.ts", "l.avg_value", "l.min_value", "l.max_value"))


LAST_OBSERVATION_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts, avg_value, min_value, max_value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts DESC) AS rn FROM intervals)
WHERE rn = 1"""


def split_rows(rows: DataFrame, train: float = 0.8) -> DataFrame:
    """Number rows per series and flag the first ``floor(train * n)`` as training rows."""
    idx = seq.index_rows(rows, "series_id", "ts", count="n")
    return idx.withColumn("is_train", F.col("pos") < F.floor(F.col("n") * F.lit(train)))


def chronological_split(spark: SparkSession, source: str, train: float = 0.8) -> DataFrame:
    """First ``train`` share of each meter's rows marked as training, in time order."""
    return split_rows(intervals(spark, source).select("series_id", "ts"), train) \
        .select("series_id", "ts", "is_train")


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {INTERVALS_CTE}
SELECT series_id, ts,
       row_number() OVER (PARTITION BY series_id ORDER BY ts) - 1
         < floor(count(*) OVER (PARTITION BY series_id) * 0.8) AS is_train
FROM intervals"""


# --- fleet coverage --------------------------------------------------------------

def interval_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Per metered point: intervals present, expected on the 05:00/17:00 grid and missing."""
    per = intervals(spark, source).groupBy("series_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("ts").alias("n_present"),
        F.count_if(F.col("max_value").isNull()).alias("n_null_max"))
    first_grid = cal.half_day_start(F.col("first_ts"))
    first_grid = F.when(first_grid == F.col("first_ts"), first_grid) \
        .otherwise(first_grid + F.expr("INTERVAL 12 HOURS"))
    last_grid = cal.half_day_start(F.col("last_ts"))
    expected = F.when(first_grid <= last_grid,
                      F.floor(cal.hours_between(first_grid, last_grid) / 12) + 1).otherwise(0)
    points = read_table(spark, source, "meter_points").groupBy("external_point_id") \
        .agg(F.min("point_id").alias("point_id"))
    out = per.withColumn("n_expected", expected.cast("long")).join(
        points.withColumnRenamed("external_point_id", "series_id"), "series_id", "left")
    return out.select("series_id", "point_id", "first_ts", "last_ts", "n_expected", "n_present",
                      (F.col("n_expected") - F.col("n_present")).alias("n_missing"), "n_null_max")


INTERVAL_COVERAGE_SQL = f"""WITH {INTERVALS_CTE},
per AS (
  SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts) AS n_present,
         count(*) FILTER (WHERE max_value IS NULL) AS n_null_max
  FROM intervals GROUP BY 1),
grid AS (
  SELECT p.series_id, count(*) AS n_expected
  FROM per p, LATERAL (SELECT unnest(generate_series(
      date_trunc('day', p.first_ts) - INTERVAL 19 HOUR, p.last_ts, INTERVAL 12 HOUR)) AS g) x
  WHERE x.g >= p.first_ts AND x.g <= p.last_ts GROUP BY 1)
SELECT p.series_id, m.point_id, p.first_ts, p.last_ts, coalesce(g.n_expected, 0) AS n_expected,
       p.n_present, coalesce(g.n_expected, 0) - p.n_present AS n_missing, p.n_null_max
FROM per p LEFT JOIN grid g USING (series_id)
LEFT JOIN (SELECT external_point_id, min(point_id) AS point_id FROM meter_points GROUP BY 1) m
  ON m.external_point_id = p.series_id"""


def approx_daily_reporting_meters(spark: SparkSession, source: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct meters with a valid interval on each day."""
    rows = intervals(spark, source).where(F.col("avg_value").isNotNull())
    return (rows.groupBy(F.to_date("ts").alias("day"))
            .agg(F.greatest(F.approx_count_distinct("series_id", rsd), F.lit(1))
                 .cast("long").alias("meters")))


# Exact count; the approximate job must stay within its error bound of it.
DAILY_REPORTING_METERS_SQL = f"""WITH {INTERVALS_CTE}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT series_id) AS meters
FROM intervals WHERE avg_value IS NOT NULL GROUP BY 1"""


def limit_alert_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Runs of consecutive 12-hour maxima above the alert level in effect, per meter."""
    rows = intervals(spark, source).where(F.col("max_value").isNotNull()) \
        .select("series_id", "ts", "max_value")
    with_limits = limits.attach_limits(rows, read_table(spark, source, "meter_limits"))
    # Numbering reads its input several times and the run grouping numbers
    # the flagged rows again, so the numbered rows are checkpointed once.
    flagged = checkpointed(seq.index_rows(with_limits, "series_id", "ts").withColumn(
        "above", F.coalesce(F.col("max_value") > F.col("alert_above"), F.lit(False))))
    runs = events.runs_above(flagged, "above")
    peak = F.min(F.struct((-F.col("max_value")).alias("neg"), F.col("ts").alias("ts")))
    return (runs.groupBy("series_id", "run_id").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_rows"), peak.alias("p"))
        .select("series_id", "start_ts", "end_ts", "n_rows",
                (-F.col("p.neg")).alias("peak"), F.col("p.ts").alias("peak_ts")))


LIMIT_ALERT_EPISODES_SQL = f"""WITH {INTERVALS_CTE},
rows AS (SELECT series_id, ts, max_value FROM intervals WHERE max_value IS NOT NULL),
eff AS (
  SELECT r.series_id, r.ts, r.max_value, l.alert_above,
         row_number() OVER (PARTITION BY r.series_id, r.ts
                            ORDER BY l.effective_from DESC, l.limit_id DESC) AS rn
  FROM rows r LEFT JOIN meter_limits l
    ON l.series_id = r.series_id AND l.effective_from <= r.ts),
flagged AS (
  SELECT series_id, ts, max_value, coalesce(max_value > alert_above, false) AS above,
         row_number() OVER (PARTITION BY series_id ORDER BY ts) AS pos
  FROM eff WHERE rn = 1),
grp AS (
  SELECT *, pos - row_number() OVER (PARTITION BY series_id ORDER BY ts) AS run_id
  FROM flagged WHERE above)
SELECT series_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       max(max_value) AS peak, arg_min(ts, struct_pack(neg := -max_value, t := ts)) AS peak_ts
FROM grp GROUP BY series_id, run_id"""


# --- ingest quality ------------------------------------------------------------------

def ingest_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Per source file: rows read, rows with bad time text and rows with blank measures."""
    from meterflow.sources.workbooks import parse_workbook_rows

    raw_exports = read_table(spark, source, "interval_exports")
    ex = parse_exports(raw_exports)
    blank_ex = (F.col("avg_value").isNull() | F.col("min_value").isNull()
                | F.col("max_value").isNull())
    ex_report = ex.groupBy(F.col("source_file").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_bad_time"),
        F.count_if(blank_ex).alias("n_blank_value")).withColumn("source", F.lit("interval_exports"))
    wb = parse_workbook_rows(read_table(spark, source, "building_readings"))
    wb_report = wb.groupBy(F.col("workbook").alias("file")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("ts").isNull()).alias("n_bad_time"),
        F.count_if(F.col("value").isNull()).alias("n_blank_value")) \
        .withColumn("source", F.lit("building_readings"))
    cols = ["source", "file", "n_rows", "n_bad_time", "n_blank_value"]
    return ex_report.select(cols).unionByName(wb_report.select(cols))


INGEST_QUALITY_REPORT_SQL = f"""WITH {WORKBOOK_ROWS_CTE},
ex AS (
  SELECT source_file,
         try_strptime(trim(time_text, ' ' || chr(9)), '%m/%d/%Y %I:%M:%S %p') AS ts,
         average, minimum, maximum FROM interval_exports)
SELECT 'interval_exports' AS source, source_file AS file, count(*) AS n_rows,
       count(*) FILTER (WHERE ts IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE average IS NULL OR isnan(average) OR minimum IS NULL
                        OR isnan(minimum) OR maximum IS NULL OR isnan(maximum)) AS n_blank_value
FROM ex GROUP BY source_file
UNION ALL
SELECT 'building_readings', workbook, count(*), count(*) FILTER (WHERE ts IS NULL),
       count(*) FILTER (WHERE value IS NULL)
FROM wb_rows GROUP BY workbook"""
