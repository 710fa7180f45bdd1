"""CSV files of the extract are bound by their own headers; one run writes every analysis."""

from __future__ import annotations

import collections
import csv
import tempfile
from pathlib import Path

import pytest

from blotter import jobs
from blotter.plans.published import PublishedTables
from blotter.schemas import EXPORT_HEADERS, NULL_TOKENS, RAW_COLUMNS
from blotter.session import work_path
from blotter.sources.lines import parse_report_lines
from blotter.sources.tables import read_crime_reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extract_comes_back_whole(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = read_crime_reports(spark, f"{data}/crime_reports.parquet").select(*RAW_COLUMNS).collect()
    want = collections.Counter(tuple(None if v in NULL_TOKENS else v for v in r) for r in rows)
    assert collections.Counter(map(tuple, jobs.extract_csv_round_trip(spark, data).collect())) == want


def test_all_analyses_in_one_run(spark, sf001):
    root = work_path(spark, "analyses-test")
    got = dict(map(tuple, jobs.notebook_run(spark, sf001, root).collect()))
    assert list(got) == [job.__name__ for job in jobs.ANALYSES] and len(got) == 24
    published = PublishedTables(spark, root)
    for job in (jobs.area_counts, jobs.delay_summary, jobs.weapon_catalog):
        want = collections.Counter(map(str, job(spark, sf001).collect()))
        assert collections.Counter(map(str, published.table(job.__name__).collect())) == want
        assert got[job.__name__] == sum(want.values())


def test_report_lines_are_read_by_their_header(spark):
    """Made-up files: usual and reversed columns, a broken line, and a file without a header."""
    value = {title: "" for title in EXPORT_HEADERS} | {"DR_NO": "7", "AREA": "3", "LOCATION": '"1 MAIN, ST"', "LAT": "1.5"}
    line = lambda titles: ",".join(value[t] for t in titles)
    usual, other = EXPORT_HEADERS, EXPORT_HEADERS[::-1]
    files = {"a": ["﻿" + ",".join(usual), line(usual), " "], "b": [",".join(other), line(other), "1,2"], "c": [line(usual)]}
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate(lines, 1)]
    good, bad = parse_report_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert sorted(map(tuple, good.select("file_name", "line_no", "dr_no", "area", "location", "lat").collect())) == [
        (name, i, 7, 3, "1 MAIN, ST", 1.5) for name, i in (("a", 2), ("b", 2), ("c", 1))]
    assert [tuple(r) for r in bad.collect()] == [("b", 3, "wrong_field_count", "1,2")]
    nothing = parse_report_lines(spark.createDataFrame([], "file_name string, line_no long, line string"))
    assert [part.count() for part in nothing] == [0, 0]
