"""Clearance shares and premise mixes on small hand-built wide rows."""

from __future__ import annotations

import datetime as dt

from blotter.plans.analyses import clearance_by_area, premise_category_counts

SCHEMA = ("area_name string, category string, date_occurred date, status_description string, "
          "premise_description string")


def _rows(spark):
    d20, d21 = dt.date(2020, 5, 1), dt.date(2021, 1, 3)
    return spark.createDataFrame([
        ("Central", "Theft", d20, "Cleared - Adult Arrest", "STREET"),
        ("Central", "Theft", d20, "Open - Active", "STREET"),
        ("Central", "Theft", d20, "juv arrest", "STREET"),          # lower case still names an arrest
        ("Central", "Theft", d20, None, "PARKING LOT"),             # no status: not an arrest
        ("Central", "Theft", d21, "Exceptional - Adult", None),     # null premise: left out of premise mix
        ("Central", "Assault", d21, "Cleared - Juvenile Arrest", "STREET"),
        (None, "Theft", d20, "Cleared - Adult Arrest", "STREET"),   # null area: left out of clearance
        ("Harbor", "Theft", None, "Cleared - Adult Arrest", "STREET"),  # no date: left out of clearance
        ("Central", "Theft", d20, "Cleared - Adult Arrest", "STREET"),  # repeated row counts twice
    ], SCHEMA)


def test_clearance_counts_arrests_per_area_category_year(spark):
    got = {(r.area_name, r.category, r.year): (r.incident_count, r.arrest_count, r.arrest_share)
           for r in clearance_by_area(_rows(spark)).collect()}
    assert got == {
        ("Central", "Theft", 2020): (5, 3, 0.6),
        ("Central", "Theft", 2021): (1, 0, 0.0),
        ("Central", "Assault", 2021): (1, 1, 1.0),
    }


def test_premise_mix_shares_sum_to_one(spark):
    got = {(r.premise_description, r.category): (r.incident_count, round(r.premise_share, 6))
           for r in premise_category_counts(_rows(spark)).collect()}
    assert got == {
        ("STREET", "Theft"): (6, round(6 / 7, 6)),
        ("STREET", "Assault"): (1, round(1 / 7, 6)),
        ("PARKING LOT", "Theft"): (1, 1.0),
    }


def test_descent_mix_leaves_out_missing_descent(spark):
    from blotter.plans.analyses import victim_descent_by_category

    rows = spark.createDataFrame(
        [("H", "Theft"), ("H", "Theft"), ("H", "Assault"), ("W", "Theft"), (None, "Theft")],
        "victim_descent string, category string")
    got = {(r.victim_descent, r.category): (r.incident_count, round(r.descent_share, 6))
           for r in victim_descent_by_category(rows).collect()}
    assert got == {("H", "Theft"): (2, round(2 / 3, 6)), ("H", "Assault"): (1, round(1 / 3, 6)),
                   ("W", "Theft"): (1, 1.0)}
