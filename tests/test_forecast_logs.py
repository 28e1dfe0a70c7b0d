"""Forecast log jobs agree with their DuckDB references; appends are idempotent."""

from __future__ import annotations

import os

import pytest

from meterflow.plans import forecast_logs as fl
from tests.oracle import assert_same_rows, duck_result

CASES = [
    (fl.rebuild_peak_log, fl.REBUILD_PEAK_LOG_SQL),
    (fl.latest_forecast_runs, fl.LATEST_FORECAST_RUNS_SQL),
    (fl.forecast_peak, fl.FORECAST_PEAK_SQL),
    (fl.forecast_block_summary, fl.FORECAST_BLOCK_SUMMARY_SQL),
    (fl.format_forecast, fl.FORMAT_FORECAST_SQL),
    (fl.peak_period_counts, fl.PEAK_PERIOD_COUNTS_SQL),
    (fl.append_forecast_runs, fl.APPEND_FORECAST_RUNS_SQL),
    (fl.align_predictions, fl.ALIGN_PREDICTIONS_SQL),
    (fl.forecast_error_metrics, fl.FORECAST_ERROR_METRICS_SQL),
    (fl.history_with_forecast, fl.HISTORY_WITH_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_job_matches_reference(spark, data_root, job, sql, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(job(spark, source), duck_result(sql, source), rel=1e-7)


def test_append_twice_adds_nothing(spark, sf_small, scratch):
    path = os.path.join(scratch, "log")
    first = fl.append_forecast_runs(spark, sf_small, path).count()
    again = fl.append_forecast_runs(spark, sf_small, path).count()
    assert first == again
    keys = spark.read.parquet(path).select("run_id", "step").distinct().count()
    assert keys == first


def test_peak_log_append_is_idempotent(spark, sf_small, scratch):
    path = os.path.join(scratch, "peaks")
    fl.write_peak_log(spark, sf_small, path)
    fl.write_peak_log(spark, sf_small, path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("run_id").distinct().count()
    assert stored.count() == fl.rebuild_peak_log(spark, sf_small).count()
