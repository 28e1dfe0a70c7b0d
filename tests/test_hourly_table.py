"""The hourly table after deliveries, corrections, repeats and stops."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meterflow.plans import hourly_table as ht
from meterflow.sources.tables import BUILDING_READINGS
from tests.oracle import assert_same_rows, duck_result

NINE, TEN = dt.datetime(2024, 1, 5, 9), dt.datetime(2024, 1, 5, 10)


def _rows(spark, rows):
    """Made-up workbook rows from (building, time text, reading, month of arrival)."""
    return spark.createDataFrame([("w", s, 1, i, text, kwh, dt.datetime(2024, month, 3)) for i, (s, text, kwh, month) in enumerate(rows)],
                                 BUILDING_READINGS)


def _table(spark, target):
    return {(r["series_id"], r["hour"]): tuple(r)[2:] for r in ht.current_hours(spark, target).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_deliveries_add_up_to_the_whole_table(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    assert_same_rows(ht.refresh_hourly_table(spark, source), duck_result(ht.REFRESH_HOURLY_TABLE_SQL, source))


def test_only_changed_hours_get_a_version(spark, scratch):
    target = os.path.join(scratch, "hours")
    first = [("a", "01/05/24 09:00 AM", 4.0, 1), ("a", "01/05/24 09:15 AM", 6.0, 1), ("a", "01/05/24 10:00 AM", 1.0, 1),
             ("a", "no time", 9.0, 1), ("a", "01/05/24 10:15 AM", None, 1)]
    ht.refresh(_rows(spark, first), target)
    january, february, march = (dt.date(2024, m, 1) for m in (1, 2, 3))
    assert _table(spark, target) == {("a", NINE): (2, 5.0, 1, january), ("a", TEN): (1, 1.0, 1, january)}
    # an equal copy, a correction, a late reading and another building
    second = [("a", "2024-01-05 10:00:00", 1.0, 2), ("a", "01/05/24 09:15 AM", 8.0, 2), ("a", "01/05/24 09:30 AM", 3.0, 2),
              ("b", "01/05/24 09:00 AM", 7.0, 2)]
    want = {("a", NINE): (3, 5.0, 2, february), ("a", TEN): (1, 1.0, 1, january), ("b", NINE): (1, 7.0, 1, february)}
    for _ in range(2):  # the repeated delivery changes nothing
        ht.refresh(_rows(spark, first + second), target)
        assert _table(spark, target) == want
    assert ht.stored_versions(spark, target).count() == 4
    ht.refresh(_rows(spark, first + second + [("b", "01/05/24 09:00 AM", 7.0, 3)]), target)
    assert _table(spark, target) == want and march not in {v[3] for v in want.values()}


def test_a_stopped_delivery_is_completed(spark, scratch):
    target = os.path.join(scratch, "hours")
    rows = [("a", "01/05/24 09:00 AM", 4.0, 1), ("a", "01/05/24 09:00 AM", 5.0, 2), ("a", "02/05/24 09:00 AM", 5.0, 2)]
    ht.refresh(_rows(spark, rows[:1]), target)
    # as if the write had stopped after the first month of readings
    ht.apply_delivery(_rows(spark, rows[1:2]), dt.date(2024, 2, 1), target)
    ht.refresh(_rows(spark, rows), target)
    assert _table(spark, target) == {("a", NINE): (1, 5.0, 2, dt.date(2024, 2, 1)),
                                     ("a", dt.datetime(2024, 2, 5, 9)): (1, 5.0, 1, dt.date(2024, 2, 1))}


def test_without_rows_the_table_is_empty(spark, scratch):
    target = os.path.join(scratch, "hours")
    ht.refresh(_rows(spark, []), target)
    assert _table(spark, target) == {}
