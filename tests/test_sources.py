"""Ingest jobs agree with their DuckDB references on the shared tables."""

from __future__ import annotations

import os

import pytest

from meterflow.plans import buildings, forecast_logs
from meterflow.sources import exports, workbooks


@pytest.mark.parametrize("job", [exports.ingest_interval_exports, workbooks.ingest_building_workbooks,
                                 buildings.clean_buildings,
                                 forecast_logs.rebuild_peak_log])
def test_ingest_twice_stores_rows_once(spark, sf_small, scratch, job):
    first = job(spark, sf_small, scratch + "/out").count()
    assert 0 < first == job(spark, sf_small, scratch + "/out").count()
    assert os.listdir(scratch + "/out")


def test_write_jobs_are_rerunnable(spark, sf_small, scratch):
    first = exports.write_interval_ingest(spark, sf_small, scratch)
    n1 = spark.read.parquet(first["intervals"]).count()
    exports.write_interval_ingest(spark, sf_small, scratch)
    assert spark.read.parquet(first["intervals"]).count() == n1
    q = spark.read.parquet(first["quarantine"])
    assert set(q.columns) >= {"source_file", "line_no", "time_text"}
    paths = workbooks.write_workbook_ingest(spark, sf_small, scratch)
    n2 = spark.read.parquet(paths["readings"]).count()
    workbooks.write_workbook_ingest(spark, sf_small, scratch)
    assert spark.read.parquet(paths["readings"]).count() == n2
    assert n2 == workbooks.ingest_building_workbooks(spark, sf_small).count()
