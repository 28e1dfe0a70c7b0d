"""Time text with any white space around it, parsed once a row and in any time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from meterflow.functions.timeparse import with_parsed_time
from meterflow.sources.tables import read_table
from meterflow.sources.workbooks import clean_readings
from meterflow.streaming.intervals_stream import stream_interval_ingest
from meterflow.sources.exports import ingest_interval_exports


def test_line_endings_and_blanks(spark):
    five = dt.datetime(2024, 1, 2, 17)
    cases = {"workbook": ["01/02/24 05:00 PM", "2024-01-02 17:00:00"], "meter": ["1/2/2024 5:00:00 PM"], "iso": ["2024-01-02 17:00:00"]}
    # which white space each layout allows around a time
    edges = {"workbook": ["", "\n", "\r\n", "\r", "\t ", "\u00a0 "], "meter": ["", " ", "\t ", " \t\t"], "iso": [""]}
    for layout, texts in cases.items():
        rows = [(a + t + b, five) for t in texts for a in edges[layout] for b in edges[layout]]
        rows += [(t, None) for t in ("", " \n", "\r", "N/A", texts[0] + "\nx", "x" + texts[0])] + [(None, None)]
        rows += [(t + b, None) for t in texts for b in ("\n", "\u00a0", " ") if b not in edges[layout] and layout != "workbook"]
        df = with_parsed_time(spark.createDataFrame(rows, "text string, want timestamp_ntz"), "text", "ts", layout)
        assert df.where(~F.col("ts").eqNullSafe(F.col("want"))).collect() == []


def test_clock_and_calendar(spark):
    at = lambda *t: dt.datetime(*t)
    rows = [("12/31/2024 12:00:00 AM", at(2024, 12, 31)), ("2/29/2024 12:59:59 pm", at(2024, 2, 29, 12, 59, 59)), ("2/29/2023 1:00:00 AM", None),
            ("09/06/2024 01:02:03 Pm", at(2024, 9, 6, 13, 2, 3)), ("9/6/2024 13:00:00 PM", None), ("9/6/2024 0:10:00 AM", None),
            ("9/6/2024 1:60:00 AM", None), ("0/0/0000 1:00:00 AM", None), ("2024-09-06 01:00:00", None), ("9/6/24 1:00:00 AM", None)]
    df = with_parsed_time(spark.createDataFrame(rows, "text string, want timestamp_ntz"), "text", "ts", "meter")
    assert df.where(~F.col("ts").eqNullSafe(F.col("want"))).collect() == []
    rows = [("12/31/24 12:00 AM", at(2024, 12, 31)), ("1/2/03 12:05 PM", at(2003, 1, 2, 12, 5)), ("1/2/2003 12:05 PM", None),
            ("2024-02-30 00:00:00", None), ("2024-2-3 00:00:00", None), ("2024-02-03 24:00:00", None), ("1/2/03 11:05", None)]
    df = with_parsed_time(spark.createDataFrame(rows, "text string, want timestamp_ntz"), "text", "ts", "workbook")
    assert df.where(~F.col("ts").eqNullSafe(F.col("want"))).collect() == []


def test_text_is_parsed_once(spark, sf_small):
    plan = clean_readings(read_table(spark, sf_small, "building_readings"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 4


def test_parsing_is_compiled_and_builds_no_table_of_letter_cases(spark):
    text = spark.createDataFrame([("1/2/2024 5:00:00 pm",)], "text string")
    for layout in ("meter", "workbook", "iso"):
        plan = with_parsed_time(text, "text", "ts", layout)._jdf.queryExecution().optimizedPlan().toString()
        assert not any(name in plan for name in ("upper(", "lower(", "lambda"))


def test_stream_reads_a_table_of_several_files(spark, sf_small, scratch):
    read_table(spark, sf_small, "interval_exports").repartition(5).write.parquet(f"{scratch}/interval_exports.parquet")
    got = stream_interval_ingest(spark, scratch)
    want = ingest_interval_exports(spark, sf_small)
    assert got.count() == want.count() > 0 and got.exceptAll(want.select(got.columns)).isEmpty()
