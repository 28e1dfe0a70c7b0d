"""The 12-hour meter exports as text files, with true line numbers and broken lines set aside.

Spark reads large files in splits.  A line's number is the number of lines in the
splits before its own, which one small row for each split tells, plus its place
in the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.session import checkpointed, fresh_shared_path
from meterflow.sources.exports import clean_intervals, quarantined_exports

#: Columns of an export file with their names and types in the library.
COLUMNS = {
    "ExternalPointID": "external_point_id string", "Tags": "tags string", "Parent Equipment Name": "parent_equipment_name string",
    "Site Name": "site_name string", "FrequencyUnit": "frequency_unit string", "Time": "time_text string", "Timezone": "timezone string",
    "OnCount": "on_count bigint", "OffCount": "off_count bigint", "Average": "average double", "Minimum": "minimum double",
    "Maximum": "maximum double", "Sum": "total double", "State": "state string",
}
QUOTED = r'"(?:[^"]|"")*+"'


def _file_name() -> Column:
    """Name of the file that a row is read from; Spark tells it with special characters as codes."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files under ``folder`` but their headers: source_file, line_no, n_fields, text and the columns.

    An empty field is null, a pair of quotes an empty text.  Numbers that don't
    parse are null.
    """
    line = F.col("value")
    fields = F.regexp_count(F.regexp_replace(line, QUOTED, ""), F.lit(",")) + 1
    # written once, so that lines are counted and numbered from the same rows
    lines = checkpointed(spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("file"), _file_name().alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"),
        fields.alias("n_fields"), line.alias("text"),
        F.from_csv(line, ", ".join(COLUMNS.values()), {"escape": '"', "nullValue": "\x00"}).alias("row")))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file", "split", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    numbered = lines.join(splits, ["file", "split"]).withColumn("line_no", F.col("place") + F.col("shift"))
    return numbered.where(F.col("line_no") > 1).select("source_file", "line_no", "n_fields", "text", "row.*")


def import_export_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Read export files, write the clean interval table and the quarantine, and return the stored clean table.

    Lines without exactly 14 fields, and rows whose time does not parse, go to the
    quarantine with file and line.  Without ``target`` the tables go to a new
    folder under the shared checkpoint folder.
    """
    target = target or fresh_shared_path(spark, "export-files")
    lines = read_export_lines(spark, folder)
    whole = lines.where(F.col("n_fields") == len(COLUMNS))
    broken = lines.where(F.col("n_fields") != len(COLUMNS)).select(
        "source_file", "line_no", F.lit(None).cast("string").alias("series_id"), F.col("text").alias("time_text"),
        F.lit("wrong number of fields").alias("reason"))
    clean_intervals(whole).write.mode("overwrite").parquet(f"{target}/intervals")
    quarantined_exports(whole).unionByName(broken).write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/intervals")
