"""Tables that deliveries and exports keep up to date equal a plain replay, also after a stop."""

from __future__ import annotations

import collections

import pytest

from blotter import jobs
from blotter.plans.exports import read_export
from blotter.plans.snapshot import CaseSnapshot
from blotter.plans.sync import SyncedIncidents, export_states
from blotter.session import work_path
from blotter.sources.tables import read_crime_reports, read_export_lines, read_report_feed
from blotter.streaming import case_status_stream, read_feed_stream
from blotter.streaming.feed_streams import run_available, status_board


def test_snapshot_day_by_day_with_a_stop(spark, sf001, monkeypatch):
    feed = read_report_feed(spark, f"{sf001}/report_feed.parquet").where("feed_date < '2025-01-05'")
    extract = read_crime_reports(spark, f"{sf001}/crime_reports.parquet")
    snapshot = CaseSnapshot(spark, work_path(spark, "snapshot-test"))
    snapshot.initialize(extract)
    days = snapshot.pending_days(feed, "feed_date")
    snapshot.apply_days(feed, days[:1])
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", None)  # the batch is written but never listed
        with pytest.raises(TypeError):
            snapshot._add({"cases": snapshot.table("cases")}, days[1:2])
    for day in [*days, *days]:
        snapshot.apply_days(feed, [day])
    whole = CaseSnapshot(spark, work_path(spark, "snapshot-test"))
    whole.initialize(extract)
    whole.apply_feed(feed, days_per_batch=len(days))
    got, want = ({tuple(r) for r in s.current().collect()} for s in (snapshot, whole))
    assert got == want and len(got) == extract.select("dr_no").union(feed.select("dr_no")).distinct().count()


def replay(exports: dict) -> set[tuple]:
    """The expected table from {day: {case: state}}."""
    cases: dict = {}
    for day, states in sorted(exports.items()):
        for case, state in states.items():
            own = cases.setdefault(case, {"first": day, "corrected": None, "state": state})
            if own["state"] != state:
                own["corrected"] = day
            own |= {"state": state, "gone": None}
        for case in cases.keys() - states.keys():
            cases[case]["gone"] = cases[case]["gone"] or day
    return {(*own["state"], own["first"], own["corrected"], own["gone"]) for own in cases.values()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sync_equals_replay(spark, request, folder):
    data = request.getfixturevalue(folder)
    lines = read_export_lines(spark, f"{data}/export_lines.parquet")
    days = [d for d, in lines.select("export_date").distinct().orderBy("export_date").collect()]
    exports = {day: {r["case_number"]: tuple(r["now"]) for r in export_states(
        read_export(lines.where(lines.export_date == day))).collect()} for day in days}
    root = work_path(spark, "sync-test")
    got = [tuple(r) for r in jobs.sync_with_exports(spark, data, root).collect()]
    assert len(got) == len(set(got)) and set(got) == replay(exports)
    assert {tuple(r) for r in jobs.sync_with_exports(spark, data, root).collect()} == set(got)
    assert SyncedIncidents(spark, root).table("quarantine").where("reason is null").count() == 0


def test_withdrawn_cases_return(spark, sf001):
    """Made-up exports: the first day's lines again after a day that lacks some and has others changed."""
    lines = read_export_lines(spark, f"{sf001}/export_lines.parquet").where("export_date = '2025-01-01'")
    day = lambda n, some: some.selectExpr(f"date'2025-02-0{n}' as export_date", "file_name", "line_no", "line")
    header = "line like '%DR_NO%'"
    exports = [day(1, lines), day(2, lines.where(f"line_no % 3 > 0 or {header}")), day(3, lines),
               day(4, lines.where(header))]
    states = {n: {r["case_number"]: tuple(r["now"]) for r in export_states(read_export(e)).collect()}
              for n, e in enumerate(exports, 1)}
    table = SyncedIncidents(spark, work_path(spark, "sync-test"))
    for n, export in enumerate(exports, 1):
        table.apply_all(export)
        expected = {(*r[:-3], *(d and f"2025-02-0{d}" for d in r[-3:])) for r in replay(
            {k: s for k, s in states.items() if k <= n})}
        assert {(*r[:-3], *(d and str(d) for d in r[-3:])) for r in map(tuple, table.incidents().collect())} == expected
    assert SyncedIncidents(spark, work_path(spark, "sync-test")).apply_all(lines.limit(0)).count() == 0


def plain_board(extract: list, feed: list) -> set[tuple]:
    before = {r["dr_no"]: (r["area"], r["status"]) for r in sorted(extract, key=lambda r: r["_ord"])}
    now = before | {r["dr_no"]: (r["area"], r["status"]) for r in sorted(feed, key=lambda r: (r["feed_date"], r["line_no"]))}
    old, new = collections.Counter(before.values()), collections.Counter(now.values())
    return {(*place, old[place], new[place]) for place in old | new}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_status_board(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = plain_board(read_crime_reports(spark, f"{data}/crime_reports.parquet").collect(),
                       read_report_feed(spark, f"{data}/report_feed.parquet").collect())
    got = jobs.stream_status_board(spark, data)
    assert got.columns == ["area", "status", "cases_before", "cases_now"]
    assert collections.Counter(tuple(r) for r in got.collect()) == collections.Counter(want)


def test_board_over_several_files_and_a_restart(spark, sf001):
    """The same deliveries in files of mixed days, read one by one by two runs of the job."""
    feed = read_report_feed(spark, f"{sf001}/report_feed.parquet")
    root = work_path(spark, "board-test")
    files = feed.drop("_ord").repartition(2, "line_no")
    files.write.parquet(f"{root}/feed")
    extract = read_crime_reports(spark, f"{sf001}/crime_reports.parquet")
    for _ in range(2):
        run_available(case_status_stream(read_feed_stream(spark, f"{root}/feed", 1), f"{root}/out", f"{root}/checkpoint"))
        files = files.repartition(1)
        files.write.mode("append").parquet(f"{root}/feed")
    got = {tuple(r) for r in status_board(extract, f"{root}/out").collect()}
    assert got == plain_board(extract.collect(), feed.collect())
