"""Ingest of the 12-hour meter export rows.

Raw export rows carry the interval start as text (``9/6/2024 5:00:00 PM``,
often padded with spaces or tabs), three load measures in kW and the file and
line they came from.  Export files overlap, so one interval can appear in
several files; the copy from the latest ``(source_file, line_no)`` wins.

The clean interval table has one row per ``(series_id, ts)``.  Deduplication
is a single hash aggregate with a map-side partial step, so repeated copies
are collapsed before the shuffle and no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timeparse import nan_to_null, with_parsed_time
from meterflow.session import fresh_shared_path
from meterflow.sources.tables import read_table

INTERVAL_COLUMNS = ["series_id", "ts", "avg_value", "min_value", "max_value",
                    "source_file", "line_no"]


def parse_exports(raw: DataFrame) -> DataFrame:
    """Every export row with its parsed time (null when the text does not parse)."""
    parsed = with_parsed_time(raw, "time_text", "ts", "meter")
    return parsed.select(
        F.col("external_point_id").alias("series_id"), "ts",
        nan_to_null(F.col("average")).alias("avg_value"),
        nan_to_null(F.col("minimum")).alias("min_value"),
        nan_to_null(F.col("maximum")).alias("max_value"),
        "source_file", "line_no", "time_text",
    )


def clean_intervals(raw: DataFrame) -> DataFrame:
    """One row per ``(series_id, ts)`` among rows whose time parses; latest file and line win."""
    return latest_lines(parse_exports(raw).where(F.col("ts").isNotNull()))


def latest_lines(rows: DataFrame) -> DataFrame:
    """One row per ``(series_id, ts)`` of parsed intervals, from the latest file and line."""
    winner = F.max_by(
        F.struct("avg_value", "min_value", "max_value", "source_file", "line_no"),
        F.struct("source_file", "line_no"))
    return (rows.groupBy("series_id", "ts").agg(winner.alias("w"))
            .select("series_id", "ts", "w.avg_value", "w.min_value", "w.max_value",
                    "w.source_file", "w.line_no"))


def quarantined_exports(raw: DataFrame) -> DataFrame:
    """Rows whose time text does not parse, with the file and line they came from."""
    return (parse_exports(raw).where(F.col("ts").isNull())
            .select("source_file", "line_no", "series_id", "time_text",
                    F.lit("unparseable time text").alias("reason")))


def ingest_interval_exports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the clean interval table and the quarantine, and return the stored clean table.

    Without ``target`` the tables go to a new folder under the shared checkpoint folder.
    """
    paths = write_interval_ingest(spark, source, target or fresh_shared_path(spark, "interval-ingest"))
    return spark.read.parquet(paths["intervals"])


def intervals(spark: SparkSession, source: str) -> DataFrame:
    """The clean interval table; the common input of the per-meter jobs."""
    return clean_intervals(read_table(spark, source, "interval_exports"))


def write_interval_ingest(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Write the clean interval table and the quarantine under ``target``.

    Both are written in overwrite mode, so rerunning after a stop replaces the
    earlier attempt instead of adding a second copy of its rows.
    """
    raw = read_table(spark, source, "interval_exports")
    paths = {"intervals": f"{target}/intervals", "quarantine": f"{target}/interval_quarantine"}
    clean_intervals(raw).write.mode("overwrite").parquet(paths["intervals"])
    quarantined_exports(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


# Reference result in DuckDB SQL over the raw table ``interval_exports``.
CLEAN_INTERVALS_SQL = """
WITH parsed AS (
  SELECT external_point_id AS series_id,
         try_strptime(trim(time_text, ' ' || chr(9)), '%m/%d/%Y %I:%M:%S %p') AS ts,
         CASE WHEN isnan(average) THEN NULL ELSE average END AS avg_value,
         CASE WHEN isnan(minimum) THEN NULL ELSE minimum END AS min_value,
         CASE WHEN isnan(maximum) THEN NULL ELSE maximum END AS max_value,
         source_file, line_no
  FROM interval_exports),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, ts
                               ORDER BY source_file DESC, line_no DESC) AS rn
  FROM parsed WHERE ts IS NOT NULL)
SELECT series_id, ts, avg_value, min_value, max_value, source_file, line_no
FROM ranked WHERE rn = 1
"""

# Parsed time of every export row.
PARSE_METER_TIME_SQL = """
SELECT source_file, line_no,
       try_strptime(trim(time_text, ' ' || chr(9)), '%m/%d/%Y %I:%M:%S %p') AS ts,
       try_strptime(trim(time_text, ' ' || chr(9)), '%m/%d/%Y %I:%M:%S %p') IS NOT NULL AS ok
FROM interval_exports
"""


def parse_meter_time_rows(spark: SparkSession, source: str) -> DataFrame:
    """Parsed time and an ``ok`` flag for every export row, keyed by file and line."""
    parsed = parse_exports(read_table(spark, source, "interval_exports"))
    return parsed.select("source_file", "line_no", "ts", F.col("ts").isNotNull().alias("ok"))
