"""Daily runs on complete CSV exports: every line has one fate, and nothing is stored twice."""

from __future__ import annotations

import csv
import datetime
import re

import pytest

from blotter import jobs
from blotter.plans import exports
from blotter.plans.exports import FATES, ExportRuns
from blotter.schemas import EXPORT_HEADERS, NULL_TOKENS, RAW_FIELDS, STAR_TABLES
from blotter.session import work_path
from blotter.sources.tables import read_export_lines


def is_date(text: str | None) -> bool:
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d\d):(\d\d) (AM|PM)", text or "")
    try:
        return bool(m) and 1 <= int(m[4]) <= 12 and bool(datetime.date(int(m[3]), int(m[1]), int(m[2])))
    except ValueError:
        return False


def plain_fates(lines: list) -> dict:
    """(lines per fate) of every export, line by line."""
    headers, stored, out = {}, set(), {}
    names = {h: f for h, f in zip(EXPORT_HEADERS, RAW_FIELDS)}
    ordered = sorted(lines, key=lambda r: (r["export_date"], r["file_name"].encode(), r["line_no"]))
    split = {id(r): next(csv.reader([r["line"].removeprefix("﻿")], strict=False), []) for r in ordered}
    for r in ordered:
        if sorted(split[id(r)]) == sorted(EXPORT_HEADERS):
            headers.setdefault((r["export_date"], r["file_name"]), split[id(r)])
    seen: dict = {}
    for r in ordered:
        day, fields = r["export_date"], split[id(r)]
        count = out.setdefault(day, dict.fromkeys(FATES, 0))
        header = headers.get((day, r["file_name"]))
        if not r["line"].strip(" ") or sorted(fields) == sorted(EXPORT_HEADERS):
            fate = "skipped"
        elif header is None or len(fields) != 28 or r["line"].count('"') % 2:
            fate = "unreadable"
        else:
            row = {names[h][0]: None if v in NULL_TOKENS else v for h, v in zip(header, fields)}
            numbers = [row[n] for n, t in RAW_FIELDS if t.typeName() != "string" and row[n] is not None]
            if row["dr_no"] is None or not all(re.fullmatch(r"\s*[+-]?\d+(\.\d*)?\s*", v) for v in numbers):
                fate = "unreadable"
            elif None in (row["premis_cd"], row["premis_desc"], row["status"], row["crm_cd_1"]):
                fate = "missing_required"
            elif not (is_date(row["date_rptd"]) and is_date(row["date_occ"])):
                fate = "bad_date"
            elif stored.intersection([row["dr_no"]]) and seen.get(row["dr_no"]) != day:
                fate = "known_case"
            elif row["dr_no"] in stored:
                fate = "repeated_case"
            else:
                fate = "stored"
                stored.add(row["dr_no"])
                seen[row["dr_no"]] = day
        count[fate] += 1
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fates_equal_plain_reading(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = read_export_lines(spark, f"{data}/export_lines.parquet")
    root = work_path(spark, "exports-test")
    got = jobs.daily_run_from_csv(spark, data, root).collect()
    assert {r["export_date"]: {f: r[f] for f in FATES} for r in got} == plain_fates(lines.collect())
    assert all(r["line_count"] == sum(r[f] for f in FATES) for r in got)
    runs = ExportRuns(spark, root)
    assert runs.store.table("crime").count() == sum(r["stored"] for r in got)
    again = jobs.daily_run_from_csv(spark, data, root).collect()
    assert sorted(again) == sorted(got)
    quarantine = runs.store.table("quarantine")
    assert quarantine.count() == sum(r["unreadable"] + r["missing_required"] + r["bad_date"] for r in got)
    assert quarantine.where("reason is null").count() == 0
    assert runs.staged.table("crime").count() > 0 and len(runs.staged.versions()) == len(got)


def test_order_of_columns_and_a_stop(spark, sf001, monkeypatch):
    lines = read_export_lines(spark, f"{sf001}/export_lines.parquet").where("export_date = '2025-01-01'")
    day = lines.first()["export_date"]
    whole = ExportRuns(spark, work_path(spark, "exports-whole"))
    whole.run(lines, day)
    turned = []
    for r in lines.collect():  # The same lines with their fields in reverse order.
        fields = next(csv.reader([r["line"].removeprefix("﻿")]), [])
        text = ",".join('"' + f.replace('"', '""') + '"' if re.search('[",]', f) else f for f in reversed(fields))
        whole_line = len(fields) == 28 and r["line"].count('"') % 2 == 0
        turned.append((r["export_date"], r["file_name"], r["line_no"], text if whole_line else r["line"]))
    other = spark.createDataFrame(turned, lines.schema)
    stopped = ExportRuns(spark, work_path(spark, "exports-stopped"))
    with monkeypatch.context() as m:
        m.setattr(exports, "apply_clean", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            stopped.run(other, day)
    assert not stopped.store.exists()
    stopped.run(other, day)
    for name in STAR_TABLES:
        a, b = (runs.store.table(name).drop("_ord") for runs in (whole, stopped))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0
