"""Text logs and export files, read in splits that begin anywhere."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from meterflow.sources.export_files import COLUMNS, import_export_files, read_export_lines
from meterflow.sources.text_logs import read_text_logs


@pytest.fixture(params=["128m", "500"])
def any_split(spark, request):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_steps_take_the_date_of_their_own_run(spark, scratch, any_split):
    want = []
    for series in ("a b", "c=1"):
        folder = os.path.join(scratch, "series_id=" + series.replace("=", "%3D"))
        os.mkdir(folder)
        with open(os.path.join(folder, "log.csv"), "w") as f:
            for run in range(40):
                logged = dt.datetime(2025, 1, 1) + dt.timedelta(days=run, microseconds=run % 2 * 50)
                f.write(f"Log Date: {logged}\nDay,Date,Predicted Peak (MW)\n")
                for step in range(1, 1 + (run * 7) % 15):
                    ts = dt.datetime(2025, 3, 3, 5) + dt.timedelta(hours=12 * step)
                    f.write(f"{step},{ts:%A %p} ({ts}),{run}.{step:02d}\n")
                    want.append((series, logged, step, ts, f"{ts:%A}", f"{ts:%p}", float(f"{run}.{step:02d}")))
                f.write("\n")
    assert sorted(map(tuple, read_text_logs(spark, scratch).collect())) == sorted(want)


def test_lines_keep_their_numbers(spark, scratch, any_split):
    # a made-up export: quoted text, a broken line and a time that does not parse
    row = lambda i, time: f'p{i % 3},"a, ""b""",,"",12 Hours,{time},UTC,1,2,{i}.5,,{i}.25,3,Online'
    lines = [",".join(COLUMNS)] + [row(i, f"1/{i % 28 + 1}/2024 5:00:00 AM") for i in range(2, 60)] + [row(60, "N/A"), "p1,cut,off"]
    for name in ("May 1+2 é.csv", "June.csv"):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    found = read_export_lines(spark, scratch).collect()
    assert sorted((r["source_file"], r["line_no"], r["text"]) for r in found) == sorted(
        (name, i, text) for name in ("May 1+2 é.csv", "June.csv") for i, text in enumerate(lines, 1) if i > 1)
    first = next(r for r in found if r["line_no"] == 2)
    assert (first["tags"], first["parent_equipment_name"], first["site_name"], first["average"], first["minimum"]) == ('a, "b"', None, "", 2.5, None)
    target = os.path.join(scratch, "out")
    clean = import_export_files(spark, os.path.join(scratch, "*.csv"), target).collect()
    assert {r["source_file"] for r in clean} == {"May 1+2 é.csv"} and all(r["avg_value"] == r["line_no"] + 0.5 for r in clean)
    aside = spark.read.parquet(os.path.join(target, "quarantine")).collect()
    assert sorted((r["source_file"], r["line_no"]) for r in aside) == [(n, i) for n in ("June.csv", "May 1+2 é.csv") for i in (60, 61)]
