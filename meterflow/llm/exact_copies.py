"""Equal texts in a table, where single texts may fill a large share of it.

Texts are equal if they differ in white space only.  Their digests are shuffled
to find equal ones, but a text that a third of all rows hold would then land in
one task.  So the table is passed by a Misra-Gries summary first, which finds
all digests above a given share of the rows.  They are few, whatever the table's
size: each one's exact count and the row that stays are found by partial
aggregation and sent to every executor, which marks its own rows.  Only the
other digests are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.files import stored
from meterflow.session import ship_package

#: Counters of a Misra-Gries summary.  A digest of more than 2 / COUNTERS of all rows is found for certain.
COUNTERS = 4096
BLANKS = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of ``text`` with each stretch of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BLANKS, " "), 256))


def add_counts(held: dict[bytes, int], more: Iterator[tuple[bytes, int]], counters: int) -> dict[bytes, int]:
    """A Misra-Gries summary with further counts, and at most ``counters`` entries.

    Where there are more, the largest count that finds no place is taken off
    all of them, so no count falls short by more than all counts / ``counters``.
    """
    for digest, n in more:
        held[digest] = held.get(digest, 0) + n
    if len(held) <= counters:
        return held
    off = sorted(held.values(), reverse=True)[counters]
    return {digest: n - off for digest, n in held.items() if n > off}


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``digest`` of all that more than 2 / ``counters`` of the rows hold, and maybe some rarer ones.

    Never more than ``counters`` rows.
    """
    ship_package(digests.sparkSession)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}
        for batch in batches:
            counts = batch.column("digest").value_counts()
            held = add_counts(held, zip(counts.field("values").to_pylist(), counts.field("counts").to_pylist()), counters)
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.binary()), pa.array(list(held.values()), pa.int64())],
                                         ["digest", "n"])

    least = max(2.0, digests.count() / counters)
    summaries = digests.select("digest").mapInArrow(summarise, "digest binary, n long")
    return summaries.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("digest")


def _mark(digests: DataFrame, counters: int) -> DataFrame:
    """``digests`` (row, doc_id, digest) with ``first``, the row of its digest that stays, and ``group_size``."""
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    facts = F.min(order).alias("first"), F.count("*").alias("group_size")
    frequent = F.broadcast(frequent_digests(digests, counters))
    winners = F.broadcast(stored(digests.join(frequent, "digest").groupBy("digest").agg(*facts), "frequent-texts"))
    group = Window.partitionBy("digest")
    rest = digests.join(winners, "digest", "left_anti").select("*", *[f.over(group).alias(n) for f, n in zip(
        (F.min(order), F.count("*")), ("first", "group_size"))])
    return digests.join(winners, "digest").unionByName(rest)


def find_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """For every row of ``docs`` (doc_id, text) the row with an equal text that stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  The smallest
    doc_id stays, a missing one only if all are missing.  Of rows that repeat an
    id and its text just one is ``kept``.  Null and empty texts are equal.
    """
    digests = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_digest(F.col("text")).alias("digest")),
                     "text-digests")
    return _mark(digests, counters).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, the one that ``find_copies`` keeps."""
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-texts")
    marked = _mark(rows.select(F.col("__row").alias("row"), "doc_id", text_digest(F.col("text")).alias("digest")), counters)
    keep = marked.where(F.col("first.row") == F.col("row")).select(F.col("row").alias("__row"))
    return rows.join(keep, "__row", "left_semi").select(docs.columns)


def mark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal texts among all documents."""
    return find_copies(spark.read.parquet(f"{source_dir}/documents.parquet"))
