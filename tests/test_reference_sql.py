"""Every job with reference SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from blotter import jobs
from blotter.plans.reference_sql import REFERENCE_SQL
from tests.conftest import as_bag, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf01, name):
    got = getattr(jobs, name)(spark, sf01)
    cols, expected = duck(sf01, REFERENCE_SQL[name])
    assert list(got.columns) == list(cols)
    rows = [tuple(r) for r in got.collect()]
    assert as_bag(rows) == as_bag(expected)


@pytest.mark.parametrize("name", ["area_counts", "weapon_catalog", "category_counts"])
def test_sorted_jobs_keep_reference_order(spark, sf01, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf01).collect()]
    _, expected = duck(sf01, REFERENCE_SQL[name])
    assert [tuple(map(str, r)) for r in got] == [tuple(map(str, r)) for r in expected]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_odd_tables_match_reference_sql(spark, odd, name):
    got = getattr(jobs, name)(spark, odd)
    _, expected = duck(odd, REFERENCE_SQL[name])
    assert as_bag([tuple(r) for r in got.collect()]) == as_bag(expected)
