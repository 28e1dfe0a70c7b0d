"""Per-meter jobs over the interval table agree with their DuckDB references."""

from __future__ import annotations

import math
import os

import pytest

from meterflow.plans import meters
from tests.oracle import assert_same_rows, duck_result

CASES = [
    (meters.scale_units_mw, meters.SCALE_UNITS_MW_SQL),
    (meters.calendar_features, meters.CALENDAR_FEATURES_SQL),
    (meters.period_labels, meters.PERIOD_LABELS_SQL),
    (meters.first_difference, meters.FIRST_DIFFERENCE_SQL),
    (meters.largest_drop, meters.LARGEST_DROP_SQL),
    (meters.suffix_min, meters.SUFFIX_MIN_SQL),
    (meters.drop_candidates, meters.DROP_CANDIDATES_SQL),
    (meters.first_recovery, meters.FIRST_RECOVERY_SQL),
    (meters.sustained_dropoff, meters.SUSTAINED_DROPOFF_SQL),
    (meters.all_sustained_drops, meters.ALL_SUSTAINED_DROPS_SQL),
    (meters.peak_rows, meters.PEAK_ROWS_SQL),
    (meters.last_observation, meters.LAST_OBSERVATION_SQL),
    (meters.chronological_split, meters.CHRONOLOGICAL_SPLIT_SQL),
    (meters.interval_coverage, meters.INTERVAL_COVERAGE_SQL),
    (meters.limit_alert_episodes, meters.LIMIT_ALERT_EPISODES_SQL),
    (meters.ingest_quality_report, meters.INGEST_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_meter_job_matches_reference(spark, data_root, job, sql, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(job(spark, source), duck_result(sql, source))


def test_daily_reporting_meters_within_bound(spark, sf_mid):
    got = {r.day: r.meters for r in meters.approx_daily_reporting_meters(spark, sf_mid).collect()}
    want = duck_result(meters.DAILY_REPORTING_METERS_SQL, sf_mid)
    exact = {r.day: r.meters for r in want.itertuples()}
    assert set(got) == {d.date() if hasattr(d, "date") else d for d in exact} or len(got) == len(exact)
    close = 0
    for day, n in exact.items():
        key = day.date() if hasattr(day, "date") else day
        est = got[key]
        assert est >= 1
        close += abs(est - n) <= 0.05 * n
    assert close >= math.ceil(0.95 * len(exact))
