"""The wide table from saved files, mean ages per sex, and how complete each month's reports are."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans.analyses import reporting_completeness
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_wide_table_from_files_equals_the_direct_one(spark, folder):
    path = str(data_root() / folder)
    saved, direct = jobs.wide_table_from_saved_star(spark, path), jobs.denormalize_wide(spark, path)
    assert saved.dtypes == direct.dtypes
    # Codes with many labels multiply the rows to millions, so the two are compared by row count and sum of row hashes.
    digest = lambda df: df.select(
        F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)").alias("h")).agg(
        F.count("h"), F.sum("h")).first()
    assert digest(saved) == digest(direct)


def test_density_of_mean_ages_per_sex(spark, sf001):
    means: dict[str, list[float]] = {}
    for r in jobs.mean_age_by_type_sex(spark, sf001).collect():
        means.setdefault(r.victim_sex, []).append(r.mean_age)
    got = {(r.victim_sex, r.point): (r.x, r.density) for r in jobs.mean_age_density(spark, sf001).collect()}
    usable = {sex: m for sex, m in means.items() if len(set(m)) > 1}
    assert len(got) == 200 * len(usable)
    for sex, m in usable.items():
        h = statistics.stdev(m) * len(m) ** -0.2
        for point in (1, 77, 200):
            x = min(m) + (point - 1) * (max(m) - min(m)) / 199
            want = sum(math.exp(-((x - v) / h) ** 2 / 2) for v in m) / (len(m) * h * math.sqrt(2 * math.pi))
            assert got[sex, point] == pytest.approx((x, want))


def test_completeness_of_months(spark, sf001):
    crime = jobs.load_star_schema(spark, sf001).select("date_occurred", "date_reported")
    # Made-up incidents: a gap between months, a report dated before its incident.
    few = [(dt.date(2023, 1, 5), dt.date(2023, 1, 9)), (dt.date(2023, 1, 5), dt.date(2023, 3, 1)),
           (dt.date(2023, 4, 2), dt.date(2023, 4, 3)), (dt.date(2023, 4, 30), dt.date(2023, 3, 1))]
    for df in (crime, spark.createDataFrame(few, crime.schema), crime.limit(0)):
        number = lambda d: d.year * 12 + d.month - 1
        rows = [(number(a), max(number(b) - number(a), 0)) for a, b in df.collect()]
        first, last = min((i for i, _ in rows), default=0), max((i + lag for i, lag in rows), default=0)
        upto = lambda i_max, k: sum(1 for i, lag in rows if i <= i_max and lag <= k)
        factor = [upto(last - k - 1, k + 1) / (upto(last - k - 1, k) or 1) if upto(last - k - 1, k) else 1.0
                  for k in range(last - first)]
        want = {}
        for i in {i for i, _ in rows}:
            reported = sum(1 for j, _ in rows if j == i)
            want[i // 12, i % 12 + 1] = (reported, reported * math.prod(factor[last - i:]))
        got = {(r.year, r.month): (r.reported, r.estimated) for r in reporting_completeness(df).collect()}
        assert got.keys() == want.keys()
        assert all(got[m] == pytest.approx(want[m]) for m in want)
