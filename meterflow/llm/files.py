"""Binary files written and read through Spark's own file committers.

Executors never open shared storage themselves: a file is one row whose bytes
the text writer puts out unchanged, so any file system that Spark can reach
works, and a task that is repeated after a lost executor leaves no half file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import fresh_shared_path

#: The text writer ends every file with this byte; readers of both formats here skip it.
PADDING = "\x00"


def write_files(rows: DataFrame, column: str, path: str) -> str:
    """Write each row's binary ``column`` as one file under ``path`` and return ``path``.

    One zero byte follows the bytes of every file.  Null rows are left out.
    """
    (rows.where(F.col(column).isNotNull())
     .select(F.col(column).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", PADDING).text(path))
    return path


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files under ``path`` as rows of ``path`` and binary ``content``."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to a new folder in the shared checkpoint folder, and read from there.

    Later steps read only the columns they need, and a lost executor costs no
    more than reading again.
    """
    path = fresh_shared_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
