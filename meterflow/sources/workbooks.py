"""Ingest of building workbook rows (15-minute readings, one sheet per building).

Workbook rows arrive with the reading time as text in one of two forms,
readings in kWh that may be blank, NaN, the placeholder 1.0 or out of range,
and an arrival time.  Re-exported workbooks and reloads repeat rows, so the
reading table keeps one row per ``(series_id, ts)``: the latest arrival wins,
then the larger value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timeparse import is_blank, nan_to_null, with_parsed_time
from meterflow.session import fresh_shared_path
from meterflow.sources.tables import read_table

READING_COLUMNS = ["series_id", "ts", "value", "site_id", "received_at"]


def parse_workbook_rows(raw: DataFrame) -> DataFrame:
    """Every workbook row with ``series_id`` (the sheet), parsed ``ts`` and ``value``.

    ``ts`` is null when the text is blank or unparseable; ``value`` is null for
    blank or NaN readings.  No row is dropped.
    """
    parsed = with_parsed_time(raw, "date_text", "ts", "workbook")
    return parsed.select(
        F.col("sheet").alias("series_id"), "ts",
        nan_to_null(F.col("kwh")).alias("value"),
        "site_id", "received_at", "workbook", "row_no", "date_text",
    )


def latest_per_key(rows: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the latest ``received_at``, then the larger ``value``, wins."""
    winner = F.max_by(F.struct(*payload), F.struct("received_at", "value"))
    return rows.groupBy(*keys).agg(winner.alias("w")).select(*keys, *[f"w.{c}" for c in payload])


def readings_with_nulls(raw: DataFrame) -> DataFrame:
    """Readings with a parsed time, one per ``(series_id, ts)``, blank values kept as null."""
    parsed = parse_workbook_rows(raw).where(F.col("ts").isNotNull())
    return latest_per_key(parsed, ["series_id", "ts"], ["value", "site_id", "received_at"])


def clean_readings(raw: DataFrame) -> DataFrame:
    """The reading table: parsed time and non-blank value, one row per ``(series_id, ts)``."""
    parsed = parse_workbook_rows(raw).where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    return latest_per_key(parsed, ["series_id", "ts"], ["value", "site_id", "received_at"])


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Rows dropped by the ingest: bad or blank time text, or a blank reading."""
    parsed = parse_workbook_rows(raw)
    reason = (F.when(is_blank(F.col("date_text")), F.lit("blank time text"))
              .when(F.col("ts").isNull(), F.lit("unparseable time text"))
              .when(F.col("value").isNull(), F.lit("blank reading")))
    return (parsed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("workbook", "series_id", "row_no", "date_text", "site_id", "received_at", "reason"))


def ingest_building_workbooks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write the reading table by site and the quarantine, and return the stored reading table.

    Without ``target`` the tables go to a new folder under the shared checkpoint folder.
    """
    paths = write_workbook_ingest(spark, source, target or fresh_shared_path(spark, "workbook-ingest"))
    schema = readings(spark, source).schema
    return spark.read.schema(schema).parquet(paths["readings"]).select(schema.names)


def readings(spark: SparkSession, source: str) -> DataFrame:
    """The reading table; the common input of the per-building jobs."""
    return clean_readings(read_table(spark, source, "building_readings"))


def write_workbook_ingest(spark: SparkSession, source: str, target: str) -> dict[str, str]:
    """Write the reading table partitioned by site, and the quarantine, under ``target``.

    The reading table is written with dynamic partition overwrite: a rerun
    after a stop replaces exactly the site partitions it produces, so no row
    is stored twice.  Rows are not shuffled by site before the write, so a
    site holding many rows is written by many tasks in parallel.
    """
    raw = read_table(spark, source, "building_readings")
    paths = {"readings": f"{target}/readings", "quarantine": f"{target}/reading_quarantine"}
    (clean_readings(raw).sortWithinPartitions("site_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("site_id").parquet(paths["readings"]))
    quarantined_readings(raw).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def stack_series(spark: SparkSession, source: str) -> DataFrame:
    """All sheets of all workbooks as one long table tagged with the building; nothing dropped."""
    raw = read_table(spark, source, "building_readings")
    return raw.select(F.col("sheet").alias("series_id"), "workbook", "row_no", "date_text", "kwh")


def parse_workbook_time_rows(spark: SparkSession, source: str) -> DataFrame:
    """Parsed time and a status (ok, blank, bad) per distinct workbook row."""
    raw = read_table(spark, source, "building_readings")
    rows = raw.select("workbook", "sheet", "row_no", "date_text").dropDuplicates(
        ["workbook", "sheet", "row_no"])
    rows = with_parsed_time(rows, "date_text", "ts", "workbook")
    status = (F.when(is_blank(F.col("date_text")), F.lit("blank"))
              .when(F.col("ts").isNull(), F.lit("bad")).otherwise(F.lit("ok")))
    return rows.select("workbook", "sheet", "row_no", "ts", status.alias("status"))


# Shared DuckDB fragment: every workbook row parsed.
WORKBOOK_ROWS_CTE = """
wb_rows AS (
  SELECT sheet AS series_id,
         coalesce(try_strptime(trim(date_text, ' ' || chr(9)), '%m/%d/%y %I:%M %p'),
                  try_strptime(trim(date_text, ' ' || chr(9)), '%Y-%m-%d %H:%M:%S')) AS ts,
         CASE WHEN isnan(kwh) THEN NULL ELSE kwh END AS value,
         site_id, received_at, workbook, row_no, date_text
  FROM building_readings)"""

# Shared DuckDB fragment: the reading table (latest arrival per series and time).
READINGS_CTE = WORKBOOK_ROWS_CTE + """,
readings AS (
  SELECT series_id, ts, value, site_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY received_at DESC, value DESC) AS rn
    FROM wb_rows WHERE ts IS NOT NULL AND value IS NOT NULL) WHERE rn = 1)"""

# Reference result of the workbook ingest.
CLEAN_READINGS_SQL = "WITH " + READINGS_CTE + "\nSELECT * FROM readings"

# Reference result of the row stacking.
STACK_SERIES_SQL = """
SELECT sheet AS series_id, workbook, row_no, date_text, kwh FROM building_readings
"""

# Reference result of workbook time parsing.
PARSE_WORKBOOK_TIME_SQL = "WITH " + WORKBOOK_ROWS_CTE + """
SELECT DISTINCT workbook, series_id AS sheet, row_no, ts,
       CASE WHEN date_text IS NULL OR trim(date_text, ' ' || chr(9)) = '' THEN 'blank'
            WHEN ts IS NULL THEN 'bad' ELSE 'ok' END AS status
FROM wb_rows
"""
