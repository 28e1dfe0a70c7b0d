"""Alerts and forecasts that streams keep current, and the check of the last three days."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meterflow.operators import events
from meterflow.operators import sequence as seq
from meterflow.sources.tables import INTERVAL_EXPORTS, read_table
from meterflow.streaming import dropoff_alerts, intervals_stream
from tests.oracle import assert_same_rows

START = dt.datetime(2024, 1, 1, 5)


def _exports(spark, loads, first=0, file="a"):
    """Export rows of made-up meters with ``loads`` in MW by meter, from interval ``first`` on."""
    rows = [(m, f"{START + dt.timedelta(hours=12 * (first + i)):%m/%d/%Y %I:%M:%S %p}", v * 1000.0, file, i)
            for m, values in loads.items() for i, v in enumerate(values)]
    short = spark.createDataFrame(rows, "external_point_id string, time_text string, average double, source_file string, line_no long")
    return short.select(*[F.col(f.name) if f.name in short.columns else (
        F.col("average") if f.name in ("minimum", "maximum") else F.lit(None)).cast(f.dataType).alias(f.name) for f in INTERVAL_EXPORTS])


def test_alert_opens_while_the_load_is_low_and_closes_on_recovery(spark, scratch):
    landing, target = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def after(loads, first, file):
        _exports(spark, loads, first, file).coalesce(1).write.mode("append").parquet(landing)
        dropoff_alerts.start_alerts(intervals_stream.export_stream(spark, landing, "*.parquet"), target).awaitTermination()
        return {(r["series_id"], r["status"], r["duration_points"], r["lowest"]) for r in dropoff_alerts.current_alerts(spark, target).collect()}

    assert after({"m": [50] * 5 + [20] * 4, "steady": [50] * 9}, 0, "a") == set()
    assert after({"m": [20] * 4}, 9, "b") == {("m", "open", 7, 20.0)}
    assert after({"m": [18, 18]}, 13, "c") == {("m", "open", 9, 18.0)}
    assert after({"steady": [50]}, 9, "d") == {("m", "open", 9, 18.0)}
    assert after({"m": [48]}, 15, "e") == {("m", "recovered", 10, 18.0)}
    # a correction of the first low value moves the start
    assert after({"m": [50]}, 5, "f") == {("m", "recovered", 9, 18.0)}


def test_outages_do_not_depend_on_batches(spark, sf_small, scratch):
    raw = read_table(spark, sf_small, "feeder_exports")
    landing = os.path.join(scratch, "in")
    raw.repartition(4).write.parquet(landing)
    from meterflow.sources.exports import clean_intervals
    loads = clean_intervals(raw).where(F.col("avg_value").isNotNull()).select("series_id", "ts", (F.col("avg_value") / 1000.0).alias("v"))
    want = events.drop_states(seq.index_rows(loads, "series_id", "ts")).toPandas()
    assert set(want["status"]) == {"open", "recovered"}
    for files in (1, 10):
        target = os.path.join(scratch, f"out{files}")
        dropoff_alerts.start_alerts(intervals_stream.export_stream(spark, landing, "*.parquet", files), target).awaitTermination()
        assert_same_rows(dropoff_alerts.current_alerts(spark, target), want)
    assert_same_rows(dropoff_alerts.stream_feeder_outages(spark, sf_small), want)
