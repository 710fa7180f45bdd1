"""Near repeats equal a comparison of every two incidents, also across cell borders."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from pyspark.sql import functions as F

from blotter import jobs
from blotter.operators.proximity import tile_of, tiles_within
from blotter.plans.build import star_build
from blotter.plans.patterns import near_repeats


def metres(a, b) -> float:
    """Great-circle distance from the angle between two directions."""
    (p, q), (r, s) = ([math.radians(x) for x in own] for own in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


def compare_all(incidents: list[tuple]) -> set[tuple]:
    """The expected rows from (case, code, date, latitude, longitude) of all located incidents."""
    out, by_code = set(), {}
    for own in incidents:
        by_code.setdefault(own[1], []).append(own)
    for case, code, day, *place in incidents:
        before = [(d, c) for c, _, d, *other in by_code[code]
                  if c != case and 0 <= (day - d).days <= 14 and (d < day or c < case)
                  and abs(other[0] - place[0]) < 0.01 and metres(place, other) <= 200]
        if before:
            d, c = max(before)
            out.add((case, code, day, len(before), c, (day - d).days))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loaded_incidents(spark, request, folder):
    data = request.getfixturevalue(folder)
    star = star_build(spark, data).loaded
    rows = star["crime"].join(star["location"], "location_id").where("crime_code is not null").select(
        "case_number", "crime_code", "date_occurred", "latitude", "longitude").collect()
    located = [tuple(r) for r in rows if None not in r[3:] and (r[3], r[4]) != (0, 0)]
    got = jobs.near_repeat_incidents(spark, data)
    assert got.columns == ["case_number", "crime_code", "date_occurred", "precursor_count", "last_case_number", "days_since"]
    assert {tuple(r) for r in got.collect()} == compare_all(located)


@pytest.mark.parametrize("lat, lon", [(0.0, 0.0), (34.1, -118.3), (-60.0, 179.999), (89.99, 10.0)])
def test_dense_places_and_borders(spark, lat, lon):
    """Made-up incidents around one point, where cells, bands and the date line meet."""
    rnd = random.Random(lat)
    day = datetime.date(2024, 2, 20)
    rows = []
    for case in range(500):
        north, east = lat + rnd.uniform(-0.006, 0.006), lon + rnd.uniform(-0.006, 0.006) / max(math.cos(math.radians(lat)), 0.01)
        if case % 3 == 0:
            north, east = lat + 0.001, lon
        rows.append((rnd.randrange(10**9) * 1000 + case, case % 2, day + datetime.timedelta(rnd.randrange(40)),
                     min(north, 90.0), (east + 180) % 360 - 180))
    table = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "case_number long, crime_code int, date_occurred date, "
                                  "latitude double, longitude double, location_id long")
    star = {"crime": table.drop("latitude", "longitude"), "location": table.select("location_id", "latitude", "longitude")}
    assert {tuple(r) for r in near_repeats(star).collect()} == compare_all(rows)


def test_few_copies_find_all_neighbours(spark):
    """Made-up points of a city: each lies in few tiles, and those hold all that is within the distance."""
    rnd = random.Random(5)
    rows = []
    for _ in range(4000):
        lat, lon, angle = rnd.uniform(33.7, 34.3), rnd.uniform(-118.7, -118.1), rnd.uniform(0, 2 * math.pi)
        north = math.degrees(199 * math.sin(angle) / 6_371_000)
        east = math.degrees(199 * math.cos(angle) / 6_371_000) / math.cos(math.radians(lat))
        rows.append((lat, lon, lat + north, lon + east))
    points = spark.createDataFrame(rows, "lat double, lon double, lat2 double, lon2 double")
    tiles = F.array_distinct(tiles_within("lat", "lon", 200.0))
    copies, found = points.select(F.avg(F.size(tiles)), F.min(F.array_contains(tiles, tile_of("lat2", "lon2", 200.0)))).first()
    assert found and copies < 2.5
