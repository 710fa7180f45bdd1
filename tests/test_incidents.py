"""Analyses that count incidents: every stored case once, compared with plain counts of the loaded star."""

from __future__ import annotations

import collections
import shutil

import pyarrow.parquet as pq

from blotter import jobs
from blotter.operators.stats import describe
from blotter.plans.build import star_build


def test_each_case_counts_once(spark, sf01):
    cases = [r.asDict() for r in star_build(spark, sf01).loaded["crime"].collect()]
    changes = jobs.area_yearly_change(spark, sf01).collect()
    assert sum(r.incident_count for r in changes) == sum(
        c["area_id"] is not None and c["date_occurred"] is not None for c in cases)
    names = {r.area_name for r in changes}
    assert len({" ".join(n.split()) for n in names}) == len(names)  # an area has one spelling
    clearance = jobs.clearance_by_area(spark, sf01)
    assert clearance.selectExpr("sum(incident_count)").first()[0] == sum(r.incident_count for r in changes)
    descents = jobs.victim_descent_by_category(spark, sf01)
    assert descents.selectExpr("sum(incident_count)").first()[0] <= len(cases)


def test_repeat_locations(spark, sf01):
    star = star_build(spark, sf01).loaded
    street = {r.location_id: r.location for r in star["location"].collect()}
    counts = collections.Counter()
    for c in star["crime"].collect():
        if c.date_occurred and street.get(c.location_id) is not None:
            counts[street[c.location_id], c.date_occurred.year] += 1
    years = collections.Counter(place for place, _ in counts)
    want = {(place, year, n, years[place]) for (place, year), n in counts.items() if years[place] >= 3}
    assert {tuple(r) for r in jobs.repeat_locations(spark, sf01).collect()} == want


def test_changed_input_is_seen(spark, sf001, tmp_path):
    for name in ("crime_reports", "offence_rules"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    before = jobs.load_star_schema(spark, str(tmp_path)).count()
    pq.write_table(pq.read_table(f"{sf001}/crime_reports.parquet").slice(0, 500), tmp_path / "crime_reports.parquet")
    assert jobs.load_star_schema(spark, str(tmp_path)).count() < min(before, 501)


def test_summary_of_nothing_is_one_row(spark):
    assert [tuple(r) for r in describe(spark.createDataFrame([], "delay int"), "delay").collect()] == [(0,) + (None,) * 7]
