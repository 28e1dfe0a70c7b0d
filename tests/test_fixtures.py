"""Hand-built cases with edge rows: gaps, outliers, drops, metrics, ties, splits, limits."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterflow.operators import cleaning, events, features, limits
from meterflow.operators import sequence as seq
from meterflow.operators.resample import densify, resample_mean
from meterflow.plans.meters import split_rows

T0 = dt.datetime(2024, 1, 1, 0, 0)


def _readings(spark, rows, key="s"):
    return spark.createDataFrame([(key, T0 + dt.timedelta(minutes=m), v) for m, v in rows],
                                 "series_id string, ts timestamp_ntz, value double")


def test_gap_case_hourly_fill_lag_and_mean(spark):
    # 00:00=10, 00:15=20, 00:30=1.0 (placeholder), 00:45=null, 03:15=40, 03:30=50
    rows = _readings(spark, [(0, 10.0), (15, 20.0), (30, 1.0), (45, None), (195, 40.0),
                             (210, 50.0)]).where(F.col("value").isNotNull())
    hourly = features.gap_free_hourly(rows, block_rows=2)
    out = seq.lag_rows(hourly, "series_id", "pos", {"lag1": ("value", 1)}, block_rows=2)
    out = seq.rolling_means(out, "series_id", "pos", "value", {"m3": 3}, block_rows=2)
    got = {r.ts.hour: (r.value, r.lag1, r.m3) for r in out.collect()}
    assert got == {0: (15.0, None, None), 1: (15.0, 15.0, None), 2: (15.0, 15.0, 15.0),
                   3: (45.0, 15.0, 25.0)}
    means = resample_mean(rows, every_hours=1)
    dense = densify(means).collect()
    assert sorted((r.ts.hour, r.filled) for r in dense) == [(0, False), (1, True), (2, True),
                                                             (3, False)]


def test_outlier_case(spark):
    rows = spark.createDataFrame([("b", v) for v in (-5.0, 0.0, 1.0, 999.99, 1000.0, 2500.0, None)],
                                 "series_id string, value double")
    a = cleaning.outlier_audit(rows).collect()[0]
    assert (a.n_total, a.n_kept, a.n_high, a.max_high, a.n_low, a.min_low, a.n_null,
            a.n_outliers) == (7, 3, 2, 2500.0, 1, -5.0, 1, 3)
    kept = sorted(r.value for r in cleaning.filter_valid_range(rows).collect())
    assert kept == [0.0, 1.0, 999.99]
    kinds = sorted((r.value, r.kind) for r in cleaning.select_outliers(rows).collect())
    assert kinds == [(-5.0, "low"), (1000.0, "high"), (2500.0, "high")]
    assert cleaning.drop_placeholders(rows).count() == 6


DROP_CASES = {
    "sustained": ([40] + [20] * 7 + [36], [(0, 8, 7, 3.5)]),
    "one_short": ([40] + [20] * 6 + [35], []),
    "exactly_15": ([40, 25, 25], []),
    "never": ([40, 20, 21, 22], []),
    "deeper_later": ([60, 40, 40, 10, 30], []),
    "two": ([40] + [20] * 7 + [40] + [20] * 7 + [40], [(0, 8, 7, 3.5)]),
}


@pytest.mark.parametrize("block", [2, 1 << 17])
def test_drop_cases(spark, block):
    rows = []
    for name, (values, _) in DROP_CASES.items():
        rows += [(name, T0 + dt.timedelta(hours=12 * i), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz, v double")
    series = seq.index_rows(df, "series_id", "ts", block_rows=block)
    got = {r.series_id: r for r in events.sustained_drops(series, block_rows=block).collect()}
    for name, (_, want) in DROP_CASES.items():
        if not want:
            assert name not in got
            continue
        start, end, points, days = want[0]
        r = got[name]
        assert r.start_ts == T0 + dt.timedelta(hours=12 * start)
        assert r.end_ts == T0 + dt.timedelta(hours=12 * end)
        assert (r.duration_points, r.duration_days) == (points, days)
        assert (r.value_before, r.lowest) == (40.0, 20.0)
    rec = {(r.series_id, r.pos): (r.recovery_pos, r.duration_points)
           for r in events.first_recovery(series, block_rows=block).collect()}
    assert rec[("deeper_later", 1)] == (1, 0)
    assert rec[("deeper_later", 3)] == (4, 1)
    assert rec[("never", 1)] == (None, None)
    assert ("exactly_15", 1) not in rec
    everything = events.sustained_drops(series, first_only=False, block_rows=block)
    assert everything.where("series_id = 'two'").count() == 2


def test_split_sizes(spark):
    rows = []
    for n in (1, 7, 10, 730):
        rows += [(f"n{n}", T0 + dt.timedelta(hours=12 * i)) for i in range(n)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp_ntz")
    got = {r.series_id: r.train for r in split_rows(df).groupBy("series_id")
           .agg(F.sum(F.col("is_train").cast("int")).alias("train")).collect()}
    assert got == {"n1": 0, "n7": 5, "n10": 8, "n730": 584}
    last_train = split_rows(df).where("is_train").groupBy("series_id").agg(F.max("ts").alias("a"))
    first_test = split_rows(df).where("not is_train").groupBy("series_id").agg(F.min("ts").alias("b"))
    assert last_train.join(first_test, "series_id").where("a >= b").count() == 0


def test_limit_versions_ties_and_gaps(spark):
    lim = spark.createDataFrame([
        (1, "s", 0.0, 100.0, 50.0, dt.datetime(2024, 1, 2)),
        (2, "s", 0.0, 200.0, None, dt.datetime(2024, 1, 3)),
        (3, "s", 0.0, 300.0, 70.0, dt.datetime(2024, 1, 3)),
    ], "limit_id long, series_id string, lo double, hi double, alert_above double, "
       "effective_from timestamp_ntz")
    rows = spark.createDataFrame([
        ("s", dt.datetime(2024, 1, 1, 12), 150.0),   # before any version
        ("s", dt.datetime(2024, 1, 2, 12), 150.0),   # version 1
        ("s", dt.datetime(2024, 1, 3, 0), 250.0),    # versions 2 and 3 start together: 3 wins
        ("t", dt.datetime(2024, 1, 3, 0), -1.0),     # series without versions
    ], "series_id string, ts timestamp_ntz, value double")
    got = {(r.series_id, r.ts): (r.limit_id, r.verdict)
           for r in limits.range_verdict(limits.attach_limits(rows, lim)).collect()}
    assert got[("s", dt.datetime(2024, 1, 1, 12))] == (None, "ok")
    assert got[("s", dt.datetime(2024, 1, 2, 12))] == (1, "high")
    assert got[("s", dt.datetime(2024, 1, 3, 0))] == (3, "ok")
    assert got[("t", dt.datetime(2024, 1, 3, 0))] == (None, "low")
