"""Year-over-year change per area on small hand-built wide rows."""

from __future__ import annotations

import datetime as dt

from blotter.plans.analyses import area_yearly_change


def test_change_compares_with_the_previous_observed_year(spark):
    d = lambda y: dt.date(y, 6, 1)
    rows = ([("Central", d(2020))] * 4 + [("Central", d(2021))] * 2
            + [("Central", d(2023))] * 3                      # 2022 has no incidents
            + [("Harbor", d(2021))]                           # a single year: no previous
            + [(None, d(2020)), ("Harbor", None)])            # null area or date: left out
    df = spark.createDataFrame(rows, "area_name string, date_occurred date")
    got = {(r.area_name, r.year): (r.incident_count, r.previous_year, r.previous_count, r.change, r.change_share)
           for r in area_yearly_change(df).collect()}
    assert got == {
        ("Central", 2020): (4, None, None, None, None),
        ("Central", 2021): (2, 2020, 4, -2, -0.5),
        ("Central", 2023): (3, 2021, 2, 1, 0.5),
        ("Harbor", 2021): (1, None, None, None, None),
    }
