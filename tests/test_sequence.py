"""Blocked ordered operations agree with a plain single-pass computation.

Tiny block sizes force many blocks and halos, so every cross-block path runs.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from meterflow.operators import sequence as seq


def _series(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for key, n in (("a", 23), ("b", 1), ("c", 9), ("hot", 61)):
        for i in range(n):
            v = None if rng.random() < 0.2 else round(rng.uniform(-5, 50), 2)
            rows.append((key, 1000 + 7 * i + (i % 3), v))
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k string, t long, v double"), rows


def _by_key(rows):
    out = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        out.setdefault(k, []).append((t, v))
    return out


@pytest.mark.parametrize("block", [2, 5, 1 << 17])
def test_index_lag_rolling(spark, block):
    df, rows = _series(spark)
    idx = seq.index_rows(df, "k", "t", block_rows=block)
    out = seq.lag_rows(idx, "k", "pos", {"l1": ("v", 1), "l2": ("v", 2)}, block_rows=block)
    out = seq.rolling_means(out, "k", "pos", "v", {"m2": 2}, block_rows=block)
    got = {(r.k, r.t): r for r in out.collect()}
    assert len(got) == len(rows)
    for k, seq_rows in _by_key(rows).items():
        for i, (t, v) in enumerate(seq_rows):
            r = got[(k, t)]
            assert r.pos == i
            assert r.l1 == (seq_rows[i - 1][1] if i >= 1 else None)
            assert r.l2 == (seq_rows[i - 2][1] if i >= 2 else None)
            window = [x[1] for x in seq_rows[max(0, i - 1): i + 1]]
            if i >= 1 and all(x is not None for x in window):
                assert math.isclose(r.m2, sum(window) / 2)
            else:
                assert r.m2 is None


@pytest.mark.parametrize("block", [1, 3, 1 << 17])
def test_fill_and_suffix(spark, block):
    df, rows = _series(spark, seed=11)
    idx = seq.index_rows(df, "k", "t", block_rows=block)
    filled = seq.fill_forward(idx, "k", "pos", ["v"], block_rows=block)
    smin = seq.suffix_min(idx, "k", "pos", "v", block_rows=block)
    got_f = {(r.k, r.t): r.v for r in filled.collect()}
    got_s = {(r.k, r.t): r.suffix_min for r in smin.collect()}
    for k, seq_rows in _by_key(rows).items():
        last = None
        for i, (t, v) in enumerate(seq_rows):
            last = v if v is not None else last
            assert got_f[(k, t)] == last
            rest = [x[1] for x in seq_rows[i:] if x[1] is not None]
            assert got_s[(k, t)] == (min(rest) if rest else None)


@pytest.mark.parametrize("block", [1, 4, 1 << 17])
def test_first_at_least(spark, block):
    df, rows = _series(spark, seed=3)
    idx = seq.index_rows(df.where("v is not null"), "k", "t", block_rows=block)
    by_key = _by_key([r for r in rows if r[2] is not None])
    queries = []
    for k, seq_rows in by_key.items():
        for i in range(0, len(seq_rows), 2):
            queries.append((k, i, float((i * 13) % 55)))
    q = spark.createDataFrame(queries, "k string, qpos long, threshold double")
    out = seq.first_at_least(idx, q, "k", "pos", "v", carry=["t"], block_rows=block)
    got = {(r.k, r.qpos): (r.hit_pos, r.hit_v, r.hit_t) for r in out.collect()}
    assert len(got) == len(queries)
    for k, i, thr in queries:
        seq_rows = by_key[k]
        want = next(((j, seq_rows[j][1], seq_rows[j][0]) for j in range(i, len(seq_rows))
                     if seq_rows[j][1] >= thr), (None, None, None))
        assert got[(k, i)] == want


@pytest.mark.parametrize("strict", [True, False])
def test_latest_before(spark, strict):
    day = datetime(2024, 1, 1)
    times = {"a": [day + timedelta(hours=7 * i) for i in range(30)], "b": [day]}
    rows = spark.createDataFrame([(k, i, t) for k, ts in times.items() for i, t in enumerate(ts)],
                                 "k string, pos long, ts timestamp_ntz")
    asked = [(k, day + timedelta(hours=h)) for k in ("a", "b", "none") for h in (-5, 0, 7, 8, 90, 9000)]
    queries = spark.createDataFrame(asked, "k string, at timestamp_ntz")
    got = {(r.k, r["at"]): r.before_pos for r in seq.latest_before(rows, queries, "k", strict=strict).collect()}
    for k, at in asked:
        earlier = [i for i, t in enumerate(times.get(k, [])) if t < at or (t == at and not strict)]
        assert got[(k, at)] == (earlier[-1] if earlier else None)


def test_stray_date_leaves_numbering_right(spark):
    day = datetime(2024, 1, 1)
    times = [day + timedelta(hours=i) for i in range(500)] + [datetime(2099, 1, 1), datetime(1901, 1, 1)]
    df = spark.createDataFrame([("a", t) for t in times], "k string, t timestamp_ntz")
    got = {r.t: (r.pos, r.n) for r in seq.index_rows(df, "k", "t", count="n").collect()}
    assert got == {t: (i, len(times)) for i, t in enumerate(sorted(times))}


def test_many_drops_of_one_series(spark):
    """Each search touches a few blocks, so 30,000 of them over 100,000 rows stay quick."""
    values = [(i * 7919) % 1000 for i in range(100_000)]
    rows = spark.createDataFrame(pd.DataFrame({"k": "a", "pos": range(len(values)), "v": values}))
    queries = rows.where("pos % 3 = 0 AND pos < 90000").selectExpr("k", "pos AS qpos", "CAST(v + 15 AS BIGINT) AS threshold")
    got = {r.qpos: r.hit_pos for r in seq.first_at_least(rows, queries, "k", "pos", "v").collect()}
    assert len(got) == 30_000
    for i in range(0, 90_000, 999):
        assert got[i] == next((j for j in range(i, len(values)) if values[j] >= values[i] + 15), None)
