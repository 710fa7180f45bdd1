"""The case history equals a plain replay of all deliveries, whatever the batches and stops."""

from __future__ import annotations

import itertools

import pytest

from blotter import jobs
from blotter.plans.history import CaseHistory
from blotter.schemas import RAW_COLUMNS
from blotter.session import work_path
from blotter.sources.tables import read_crime_reports, read_report_feed


def replay(extract: list, feed: list) -> set[tuple]:
    """(dr_no, version, valid_from, valid_to, changed columns, state) of every version, row by row."""
    states: dict = {}
    for r in sorted(extract, key=lambda r: r["_ord"]):
        states.setdefault(r["dr_no"], {})[None] = tuple(r[c] for c in RAW_COLUMNS)
    for r in sorted(feed, key=lambda r: (r["feed_date"], r["line_no"])):
        states.setdefault(r["dr_no"], {})[r["feed_date"]] = tuple(r[c] for c in RAW_COLUMNS)
    out = set()
    for case, own in states.items():
        kept = []
        for day in sorted(own, key=lambda d: (d is not None, d)):
            changed = () if not kept else tuple(c for c, a, b in zip(RAW_COLUMNS, kept[-1][1], own[day]) if a != b)
            if not kept or changed:
                kept.append((day, own[day], changed))
        ends = [day for day, *_ in kept[1:]] + [None]
        out |= {(case, i + 1, day, end, changed, state) for i, ((day, state, changed), end) in enumerate(zip(kept, ends))}
    return out


def rows_of(df) -> list[tuple]:
    return [(r["dr_no"], r["version"], r["valid_from"], r["valid_to"], tuple(r["changed_columns"]),
             tuple(r[c] for c in RAW_COLUMNS)) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_equals_replay(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = rows_of(jobs.case_history(spark, data))
    expected = replay(read_crime_reports(spark, f"{data}/crime_reports.parquet").collect(),
                      read_report_feed(spark, f"{data}/report_feed.parquet").collect())
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[1] > 2 for r in got) and sum(r[3] is None for r in got) == len({r[0] for r in got})
    current = jobs.current_case_snapshot(spark, data).select(*RAW_COLUMNS).collect()
    assert {r[5] for r in got if r[3] is None} == {tuple(r) for r in current}


def test_stop_and_repeat(spark, sf001, monkeypatch):
    extract = read_crime_reports(spark, f"{sf001}/crime_reports.parquet").where("dr_no % 7 = 0")
    feed = read_report_feed(spark, f"{sf001}/report_feed.parquet").where("feed_date < '2025-01-06' and dr_no % 7 = 0")
    history = CaseHistory(spark, work_path(spark, "history-test"))
    history.initialize(extract)
    days = history.pending_days(feed, "feed_date")
    history.apply_days(feed, days[:1])
    # A batch that is written but never listed, as after a stop.
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", lambda *a, **k: itertools.count(1)["stopped"])
        with pytest.raises(TypeError):
            history._add({"versions": history.table("versions")}, days[1:2])
    history.apply_days(feed, days[:2])
    history.apply_feed(feed, days_per_batch=2)
    history.apply_feed(feed)
    assert history.loaded_days() == days
    assert set(rows_of(history.intervals())) == replay(extract.collect(), feed.collect())
