"""Streaming jobs and workbook merges: order, batching and replays do not change results."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from meterflow.sources import merges
from meterflow.sources.exports import ingest_interval_exports
from meterflow.sources.tables import read_table
from meterflow.streaming import buildings_stream, intervals_stream
from tests.oracle import assert_same_rows, duck_result


def _landing(spark, source, scratch, parts=4):
    """Split the export table into several files, newest lines first, as files landing."""
    raw = read_table(spark, source, "interval_exports")
    folder = os.path.join(scratch, "landing")
    raw.orderBy(F.col("line_no").desc()).repartition(parts).write.parquet(folder)
    return folder


def test_stream_equals_batch_for_any_batching(spark, sf_small, scratch):
    folder = _landing(spark, sf_small, scratch)
    want = ingest_interval_exports(spark, sf_small).toPandas()
    for files_per_batch in (1, 10):
        target = os.path.join(scratch, f"out{files_per_batch}")
        stream = intervals_stream.export_stream(spark, folder, "*.parquet", files_per_batch)
        intervals_stream.start_interval_ingest(stream, target).awaitTermination()
        assert_same_rows(intervals_stream.current_intervals(spark, target), want)


def test_restart_and_replay_add_nothing(spark, sf_small, scratch):
    folder = _landing(spark, sf_small, scratch)
    target = os.path.join(scratch, "out")
    for _ in range(2):
        stream = intervals_stream.export_stream(spark, folder, "*.parquet", 1)
        intervals_stream.start_interval_ingest(stream, target).awaitTermination()
    got = intervals_stream.current_intervals(spark, target)
    assert_same_rows(got, ingest_interval_exports(spark, sf_small).toPandas())
    # The same rows landing again in a new file change nothing either.
    again = os.path.join(scratch, "again")
    read_table(spark, sf_small, "interval_exports").coalesce(1).write.parquet(again)
    part = next(f for f in os.listdir(again) if f.endswith(".parquet"))
    shutil.copy(os.path.join(again, part), os.path.join(folder, "replayed.parquet"))
    stream = intervals_stream.export_stream(spark, folder, "*.parquet", 1)
    intervals_stream.start_interval_ingest(stream, target).awaitTermination()
    assert_same_rows(intervals_stream.current_intervals(spark, target),
                     ingest_interval_exports(spark, sf_small).toPandas())


def test_building_hourly_stream_matches_reference(spark, sf_small, scratch):
    got = buildings_stream.stream_building_hourly(spark, sf_small, os.path.join(scratch, "h"))
    assert_same_rows(got, duck_result(buildings_stream.STREAM_BUILDING_HOURLY_SQL, sf_small),
                     rel=1e-9)
    late = duck_result(buildings_stream.LATE_READINGS_SQL, sf_small)
    assert len(late)
    assert_same_rows(buildings_stream.late_readings(spark, os.path.join(scratch, "h")), late)


def test_incremental_merges_equal_backfill(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "building_readings")
    order = (raw.groupBy("workbook").agg(F.min("received_at").alias("f"))
             .orderBy("f", "workbook").collect())
    path = os.path.join(scratch, "table")
    for row in order:
        merges.write_merge(spark, path, raw.where(F.col("workbook") == row.workbook))
    after_all = spark.read.parquet(path).select(*merges.COLUMNS).toPandas()
    want = merges.merged_readings(raw).select(*merges.COLUMNS).toPandas()
    assert_same_rows(spark.read.parquet(path).select(*merges.COLUMNS), want)
    # Merging a batch again, even an old one, changes nothing.
    merges.write_merge(spark, path, raw.where(F.col("workbook") == order[0].workbook))
    merges.write_merge(spark, path, raw.where(F.col("workbook") == order[-1].workbook))
    assert_same_rows(spark.read.parquet(path).select(*merges.COLUMNS), after_all)
    # A merge leaves the files of months without new rows alone.
    files = lambda: {m: os.listdir(os.path.join(path, m)) for m in os.listdir(path) if m.startswith("month=")}
    before = files()
    one_month = raw.where(F.col("workbook") == order[0].workbook).where(F.col("date_text").isNotNull()).limit(1)
    merges.write_merge(spark, path, one_month)
    after = files()
    assert len(before) > 1 and sum(before[m] != after[m] for m in before) == 1
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("series_id", "ts").distinct().count()
    assert_same_rows(merges.merge_workbook_batches(spark, sf_small),
                     duck_result(merges.MERGE_WORKBOOK_BATCHES_SQL, sf_small))


def test_a_batch_leaves_other_months_alone(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "interval_exports")
    intervals_stream.store_batch(raw, 0, scratch)
    path = os.path.join(scratch, "intervals")
    files = lambda: {m: sorted(os.listdir(os.path.join(path, m))) for m in os.listdir(path) if m.startswith("month=")}
    before = files()
    intervals_stream.store_batch(raw.where(F.trim("time_text").rlike("^0?9/[0-9]+/2024 ")), 1, scratch)
    after = files()
    assert [m for m in before if before[m] != after[m]] == ["month=202409"]
    intervals_stream.store_batch(raw.where("false"), 2, scratch)
    assert files() == after
    assert_same_rows(intervals_stream.current_intervals(spark, scratch), ingest_interval_exports(spark, sf_small).toPandas())


def test_streams_read_files_and_folders(spark, sf_small, scratch):
    read_table(spark, sf_small, "interval_exports").repartition(3).write.parquet(os.path.join(scratch, "interval_exports.parquet"))
    want = ingest_interval_exports(spark, sf_small).toPandas()
    for source in (sf_small, scratch):
        assert_same_rows(intervals_stream.stream_interval_ingest(spark, source), want)
