"""Per-building jobs agree with their DuckDB references on the shared tables."""

from __future__ import annotations

import math
import os

import pytest

from meterflow.plans import buildings as b
from tests.oracle import assert_same_rows, duck_result

CASES = [
    (b.drop_null_readings, b.DROP_NULL_READINGS_SQL),
    (b.drop_placeholders, b.DROP_PLACEHOLDERS_SQL),
    (b.filter_valid_range, b.FILTER_VALID_RANGE_SQL),
    (b.select_outliers, b.SELECT_OUTLIERS_SQL),
    (b.series_profile, b.SERIES_PROFILE_SQL),
    (b.value_frequencies, b.VALUE_FREQUENCIES_SQL),
    (b.outlier_audit, b.OUTLIER_AUDIT_SQL),
    (b.clean_buildings, b.CLEAN_BUILDINGS_SQL),
    (b.row_position, b.ROW_POSITION_SQL),
    (b.building_spikes, b.BUILDING_SPIKES_SQL),
    (b.site_daily_energy, b.SITE_DAILY_ENERGY_SQL),
    (b.weekly_load_profile, b.WEEKLY_LOAD_PROFILE_SQL),
    (b.range_check_by_limits, b.RANGE_CHECK_BY_LIMITS_SQL),
    (b.resample_hourly_mean, b.RESAMPLE_HOURLY_MEAN_SQL),
    (b.densify_hourly, b.DENSIFY_HOURLY_SQL),
    (b.forward_fill_hourly, b.FORWARD_FILL_HOURLY_SQL),
    (b.lag_features, b.LAG_FEATURES_SQL),
    (b.rolling_means, b.ROLLING_MEANS_SQL),
    (b.last_week_history, b.LAST_WEEK_HISTORY_SQL),
    (b.drop_incomplete_rows, b.DROP_INCOMPLETE_ROWS_SQL),
    (b.hourly_features, b.HOURLY_FEATURES_SQL),
    (b.interval_summaries, b.INTERVAL_SUMMARIES_SQL),
    (b.future_grid_after_last, b.FUTURE_GRID_AFTER_LAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_building_job_matches_reference(spark, data_root, job, sql, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(job(spark, source), duck_result(sql, source), rel=1e-7)


def test_quantiles_lie_within_rank_error(spark, sf_small):
    got = b.approx_reading_quantiles(spark, sf_small).collect()
    kept = b.cleaned_history(spark, sf_small).select("series_id", "value").toPandas()
    assert got
    for row in got:
        vals = sorted(kept[kept.series_id == row.series_id].value)
        assert row.n == len(vals)
        for q, est in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * row.n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, f"{est} is not a kept reading"
            assert min(abs(r - target) for r in ranks) <= 0.01 * row.n + 1e-9
        assert row.p50 <= row.p95 <= row.p99


def test_clean_buildings_law(spark, sf_small):
    audit = {r.series_id: r.n_kept for r in b.outlier_audit(spark, sf_small).collect()}
    kept = b.clean_buildings(spark, sf_small).groupBy("series_id").count().collect()
    for r in kept:
        assert audit[r.series_id] == r["count"]


def test_write_clean_buildings(spark, sf_small, scratch):
    paths = b.write_clean_buildings(spark, sf_small, scratch)
    assert spark.read.parquet(paths["audit"]).count() > 0
    assert spark.read.parquet(paths["history"]).count() == b.clean_buildings(spark, sf_small).count()
    review = b.write_range_review(spark, sf_small, scratch)
    assert spark.read.parquet(review).where("verdict = 'ok'").count() == 0
