"""Weekly spikes, the weekly forecast and clean addresses against plain calculations."""

from __future__ import annotations

import collections
import datetime
import math
import re

import pytest

from blotter import jobs
from blotter.plans.addresses import clean_addresses
from blotter.plans.build import star_build
from blotter.plans.weekly import area_week_forecast, weekly_spikes

WEEK = datetime.timedelta(7)
START = datetime.date(2024, 10, 7)


def monday(day: datetime.date) -> datetime.date:
    return day - datetime.timedelta(day.weekday())


def plain_spikes(rows) -> set[tuple]:
    """The expected spikes of (area, code, date) rows."""
    count = collections.Counter((a, c, monday(d)) for a, c, d in rows if None not in (a, c, d))
    first = min((w for *_, w in count), default=None)
    out = set()
    for (a, c, w), n in count.items():
        past = sum(count.get((a, c, w - k * WEEK), 0) for k in range(1, 53))
        if n >= 5 and w >= first + 52 * WEEK and 52 * n > past and (52 * n - past) ** 2 > 9 * 52 * past:
            out.add((a, c, w, n, past / 52))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_spikes_of_loaded_incidents(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = star_build(spark, data).loaded["crime"].select("area_id", "crime_code", "date_occurred").collect()
    got = jobs.weekly_spikes(spark, data)
    assert got.columns == ["area_id", "crime_code", "week_start", "incident_count", "weekly_mean"]
    assert {tuple(r) for r in got.collect()} == plain_spikes(map(tuple, rows))


def test_a_count_at_the_limit_is_no_spike(spark):
    """Made-up incidents: one a week for a year, then weeks of 4 (the limit itself), 5 and 6."""
    day = datetime.date(2023, 1, 2)
    rows = [(1, 9, day + k * WEEK) for k in range(52)]
    rows += [(2, code, day + 60 * WEEK) for code, n in ((1, 4), (2, 5), (3, 6)) for _ in range(n)]
    rows += [(1, 9, day + 52 * WEEK)] * 4 + [(1, None, day), (None, 9, day)]
    rows += [(3, 9, day + k * WEEK) for k in range(52) for _ in range(4)] + [(3, 9, day + 52 * WEEK)] * 10
    table = spark.createDataFrame(rows, "area_id int, crime_code int, date_occurred date")
    got = {tuple(r) for r in weekly_spikes(table).collect()}
    assert got == plain_spikes(rows) == {(2, 2, day + 60 * WEEK, 5, 0.0), (2, 3, day + 60 * WEEK, 6, 0.0)}
    assert weekly_spikes(table.limit(0)).count() == 0


def test_forecast_beats_the_year_before(spark, sf01):
    crime = star_build(spark, sf01).loaded["crime"].where("area_id is not null")
    rows = [tuple(r) for r in crime.select("area_id", "date_occurred", "date_reported").collect()]
    came = collections.Counter((a, monday(d)) for a, d, _ in rows)
    before = collections.Counter((a, monday(d)) for a, d, r in rows if d < START and r < START)
    got = [tuple(r) for r in jobs.area_week_forecast(spark, sf01).collect()]
    assert sorted(r[:3] for r in got) == sorted(
        (a, START + k * WEEK, came[a, START + k * WEEK]) for a in {a for a, _ in before} for k in range(12))
    assert all(p >= 0 for *_, p in got)
    plain = [(n - before[a, w - 52 * WEEK]) ** 2 for a, w, n, _ in got]
    assert sum((n - p) ** 2 for *_, n, p in got) <= sum(plain)


def test_later_reports_do_not_change_the_forecast(spark, sf001):
    crime = star_build(spark, sf001).loaded["crime"]
    known = crime.where(crime.date_reported < START)
    whole, part = ({r[:2]: round(r[3], 9) for r in area_week_forecast(t).collect()} for t in (crime, known))
    assert whole == part and whole
    assert area_week_forecast(crime.limit(0)).count() == 0


def plain_addresses(incidents) -> set[tuple]:
    """The expected rows from (case, street text, latitude, longitude)."""
    def usable(point):
        return all(c is not None and math.isfinite(c) for c in point) and point != (0, 0)

    def address(text):
        return re.sub(r"[ \t\r\n]+", " ", text or "").strip(" ") or None

    seen = collections.defaultdict(collections.Counter)
    for _, text, *point in incidents:
        if address(text) and usable(tuple(point)):
            seen[address(text)][tuple(point)] += 1
    out = set()
    for case, text, *own in incidents:
        own, at = tuple(own), address(text)
        if at:
            point = min(seen[at], key=lambda p: (-seen[at][p], p), default=None)
        else:
            point = own if usable(own) else None
        out.add((case, at, *(point or (None, None)), "none" if point is None else "recorded" if point == own else "address"))
    return out


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_addresses_of_loaded_incidents(spark, request, folder):
    data = request.getfixturevalue(folder)
    star = star_build(spark, data).loaded
    rows = star["crime"].join(star["location"], "location_id", "left").select(
        "case_number", "location", "latitude", "longitude").collect()
    got = jobs.clean_addresses(spark, data)
    assert got.columns == ["case_number", "address", "latitude", "longitude", "point_source"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(rows) and set(found) == plain_addresses([tuple(r) for r in rows])


def test_odd_addresses(spark):
    """Made-up places: spellings, ties, unusable coordinates, and an incident without a place."""
    nan, inf = float("nan"), float("inf")
    places = [("1  MAIN ST", 2.0, 1.0), (" 1 MAIN\tST ", 1.0, 5.0), ("1 Main ST", 0.0, 0.0), (" \n", 3.0, 3.0),
              (None, nan, 3.0), ("A", inf, 1.0), ("A", None, 1.0), ("A", 0.0, 7.0), (None, None, None)]
    location = spark.createDataFrame([(i, *p) for i, p in enumerate(places)],
                                     "location_id long, location string, latitude double, longitude double")
    crime = spark.createDataFrame([(i, i) for i in range(len(places))] + [(99, None)], "case_number long, location_id long")
    got = {tuple(r) for r in clean_addresses({"crime": crime, "location": location}).collect()}
    assert got == plain_addresses([(i, *p) for i, p in enumerate(places)] + [(99, None, None, None)])
