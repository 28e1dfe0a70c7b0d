"""Forecast checks and site reports against their reference SQL and by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meterflow.plans import forecast_checks as fc
from meterflow.plans import site_reports as sr
from meterflow.plans.buildings import cleaned_history
from tests.oracle import assert_same_rows, duck_result

CASES = [
    (fc.forecast_alert_check, fc.FORECAST_ALERT_CHECK_SQL),
    (fc.forecast_skill, fc.FORECAST_SKILL_SQL),
    (sr.average_building_load, sr.AVERAGE_BUILDING_LOAD_SQL),
    (sr.site_peak_contributions, sr.SITE_PEAK_CONTRIBUTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference(spark, data_root, job, sql, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(job(spark, source), duck_result(sql, source), rel=1e-7)


def test_repeated_load_skips_gaps_and_what_was_not_known_yet(spark):
    week = lambda k, hour=5: dt.datetime(2024, 1, 1, hour) + dt.timedelta(weeks=k)
    loads = spark.createDataFrame([("m", week(k), float(k)) for k in (0, 1, 4)], "series_id string, ts timestamp_ntz, actual double")
    cases = [(week(6), week(5), 4.0), (week(4), week(3), 1.0), (week(5), week(4), 1.0), (week(5), week(4, 17), 4.0),
             (week(1), week(0), None), (week(2), week(9), 1.0), (week(2, 17), week(9), None)]
    steps = spark.createDataFrame(cases, "ts timestamp_ntz, logged_at timestamp_ntz, want double").withColumn("series_id", F.lit("m"))
    rows = fc.repeated_loads(steps, loads).collect()
    assert sorted((r["ts"], r["repeated"]) for r in rows) == sorted((t, w) for t, _, w in cases if w is not None)
    assert all(r["want"] == r["repeated"] for r in rows)


def test_summaries_of_days_answer_for_months_and_years(spark, sf_mid):
    kept = cleaned_history(spark, sf_mid).select("site_id", "series_id", "ts", "value").toPandas()
    found = sr.period_load_summaries(spark, sf_mid).toPandas()
    assert set(found["period"]) == {"month", "year"}
    for row in found.itertuples():
        own = kept[kept["site_id"] == row.site_id]
        stamp = own["ts"].dt.to_period("M" if row.period == "month" else "Y").dt.start_time.dt.date
        own = own[stamp == row.period_start]
        n = own["series_id"].nunique()
        assert len(own) == row.n_readings and abs(n - row.n_buildings) <= max(1, 0.05 * n)
        for p, value in ((0.5, row.p50), (0.95, row.p95)):
            assert (own["value"] < value).mean() <= p + 0.01 and (own["value"] <= value).mean() >= p - 0.01
    assert found[found["period"] == "month"]["n_readings"].sum() == found[found["period"] == "year"]["n_readings"].sum() == len(kept)
