"""Calendar parts, period labels and text renderings of naive timestamps.

All expressions work on ``timestamp_ntz`` and never consult the session time
zone, so a job gives the same answer wherever it runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def naive(value: dt.datetime) -> Column:
    """``value`` as a naive timestamp; its text is cast, so no time zone has a part in it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday as 0 and Sunday as 6."""
    return F.weekday(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


def day_of_year(ts: Column) -> Column:
    return F.dayofyear(ts).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The four calendar features used by the weekly peak model."""
    return {
        "hour": hour_of(ts),
        "day_of_week": day_of_week(ts),
        "month": month_of(ts),
        "day_of_year": day_of_year(ts),
    }


def day_name(ts: Column) -> Column:
    """English weekday name with a capital first letter (Monday..Sunday)."""
    return F.get(F.array(*[F.lit(name) for name in DAY_NAMES]), F.weekday(ts))


def period(ts: Column) -> Column:
    """``AM`` when the hour is below 12, else ``PM``."""
    return F.when(F.hour(ts) < 12, F.lit("AM")).otherwise(F.lit("PM"))


def time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS``."""
    return F.substring(ts.cast("string"), 1, 19)


def step_label(ts: Column) -> Column:
    """Forecast step label as the text log writes it: ``Monday AM (2025-09-15 05:00:00)``."""
    return F.concat(day_name(ts), F.lit(" "), period(ts), F.lit(" ("), time_text(ts), F.lit(")"))


def two_decimals(value: Column) -> Column:
    """Value rounded half away from zero to two decimals, always showing two digits."""
    rounded = F.round(value.cast("decimal(38,10)"), 2)
    return rounded.cast("decimal(38,2)").cast("string")


def log_time_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` (microseconds always shown)."""
    fraction = F.substring(ts.cast("string"), 21, 6)  # without trailing zeros
    return F.concat(time_text(ts), F.lit("."), F.rpad(fraction, 6, "0"))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its clock hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def week_start(ts: Column) -> Column:
    """Midnight of the Monday on or before ``ts``."""
    return F.date_sub(F.to_date(ts), F.weekday(ts)).cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(0),
                                F.lit(0), F.lit(0))


def half_day_start(ts: Column, first_hour: int = 5) -> Column:
    """Start of the 12-hour bucket holding ``ts``; buckets start at ``first_hour`` and 12 later.

    A reading exactly at a bucket start belongs to that bucket.
    """
    shifted = ts - F.expr(f"INTERVAL {first_hour} HOURS")
    base = F.make_timestamp_ntz(F.year(shifted), F.month(shifted), F.dayofmonth(shifted),
                                F.floor(F.hour(shifted) / 12).cast("int") * 12, F.lit(0), F.lit(0))
    return base + F.expr(f"INTERVAL {first_hour} HOURS")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, computed without a time zone."""
    return F.timestamp_diff("HOUR", start, end).cast("long")
