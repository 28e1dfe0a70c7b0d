"""Parsing of the time text found in meter exports, workbooks and load files.

A regular expression checks the layout and rewrites the text as an ISO time,
which is cast to a naive timestamp.  So the result does not depend on the
session time zone, one- and two-digit fields are accepted, and impossible dates
(``2/30/2023``, ``0/0/0000``) turn into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space of any kind, line endings included.
_EDGE_BLANKS = r"(?U)^\s+|\s+\z"
_HOUR = "(0?[1-9]|1[0-2])"
# Meter export time: M/D/YYYY h:mm:ss AM|PM with spaces and tabs around it.
METER_TIME = rf"^[ \t]*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}) {_HOUR}(:[0-9]{{2}}:[0-9]{{2}}) [AaPp][Mm][ \t]*\z"
# Workbook time, first form: MM/DD/YY hh:mm AM|PM, year 2000 plus YY, with any white space around it.
WORKBOOK_US_TIME = rf"(?U)^\s*([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{2}}) {_HOUR}(:[0-9]{{2}}) [AaPp][Mm]\s*\z"
# Its second form, and the time of load files, which has nothing around it.
_ISO = "([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})"
WORKBOOK_ISO_TIME = rf"(?U)^\s*{_ISO}\s*\z"
LOAD_TIME = rf"^{_ISO}\z"


def strip_blanks(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, _EDGE_BLANKS, "")


def is_blank(text: Column) -> Column:
    """True when the text is null or empty after removing surrounding blanks."""
    return text.isNull() | (strip_blanks(text) == F.lit(""))


def nan_to_null(value: Column) -> Column:
    """Treat floating-point NaN as a missing value."""
    return F.when(~F.isnan(value), value)


def _cast(text: Column, layout: str, as_iso: str) -> Column:
    return F.regexp_replace(text, layout, as_iso).try_cast("timestamp_ntz")


def _twelve_hour(text: Column, layout: str, as_iso: str) -> Column:
    """Time on a 12-hour clock, null where ``text`` does not have the layout.

    Only expressions that Spark compiles are used here, as each row passes
    several times.  ``upper`` is none of them: its first use on an executor
    builds a table of all characters' cases, which takes half a minute.
    """
    afternoon = F.when(F.contains(text, F.lit("P")) | F.contains(text, F.lit("p")), 12).otherwise(0)
    twelve = F.when(F.contains(text, F.lit(" 12:")), 12).otherwise(0)  # minutes and seconds follow a colon
    return F.when(text.rlike(layout), _cast(text, layout, as_iso) + F.make_dt_interval(hours=afternoon - twelve))


def _meter(text: Column) -> Column:
    return _twelve_hour(text, METER_TIME, "$3-$1-$2 $4$5")


def _workbook(text: Column) -> Column:
    other = F.when(text.rlike(WORKBOOK_ISO_TIME), _cast(text, WORKBOOK_ISO_TIME, "$1"))
    return F.when(F.contains(text, F.lit("/")), _twelve_hour(text, WORKBOOK_US_TIME, "20$3-$1-$2 $4$5")).otherwise(other)


def _iso(text: Column) -> Column:
    return F.when(text.rlike(LOAD_TIME), text.try_cast("timestamp_ntz"))


_LAYOUTS = {"meter": _meter, "workbook": _workbook, "iso": _iso}


def with_parsed_time(df: DataFrame, text_col: str, out_col: str, layout: str) -> DataFrame:
    """Add ``out_col``: ``text_col`` parsed as ``layout`` (meter, workbook or iso).

    * ``meter``: ``M/D/YYYY h:mm:ss AM|PM`` (export files), spaces and tabs
      around it ignored;
    * ``workbook``: ``MM/DD/YY hh:mm AM|PM`` (year 2000 plus YY), else
      ``YYYY-MM-DD HH:MM:SS``, any white space around it ignored;
    * ``iso``: exactly ``YYYY-MM-DD HH:MM:SS``.

    AM/PM may be in any case.  The result is null when the text is blank or does
    not parse.
    """
    return df.withColumn(out_col, _LAYOUTS[layout](F.col(text_col)))
