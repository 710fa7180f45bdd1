"""Distribution statistics agree with NumPy on the documented examples and random data."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from blotter.operators.stats import box_stats, density, describe, histogram


def test_describe_example(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "v int")
    r = describe(df, "v").collect()[0]
    assert (r.n, r.mean, r.min, r.q25, r.q50, r.q75, r.max) == (4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0)
    assert abs(r.std - np.std([1, 2, 3, 10], ddof=1)) < 1e-12


def test_box_example(spark):
    df = spark.createDataFrame([("a", v) for v in (1, 2, 3, 10)], "g string, v int")
    r = box_stats(df, "v", ["g"]).collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_lo, r.whisker_hi, r.outlier_count, r.n) == \
        (1.75, 2.5, 4.75, 1.0, 4.75, 1, 4)


def test_histograms_match_numpy(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([np.round(rng.normal(20, 9, 700)), rng.integers(-3, 400, 60)]).astype(int)
    df = spark.createDataFrame([(int(v),) for v in x], "v int")
    for bins in (150, None):
        got = histogram(df, "v", bins).orderBy("bin").toPandas()
        counts, edges = np.histogram(x, bins=bins if bins else "auto")
        assert list(got.value_count) == list(counts)
        assert np.allclose(got.bin_lo, edges[:-1]) and np.allclose(got.bin_hi, edges[1:])
        assert got.value_count.sum() == len(x)


def test_zero_range_histogram(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    r = histogram(df, "v", 2).orderBy("bin").collect()
    assert [(x.bin_lo, x.bin_hi, x.value_count) for x in r] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_density_matches_direct_sum(spark):
    x = np.array([0, 1, 1, 3, 9, 9, 9, 40], dtype=float)
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    got = density(df, "v").orderBy("point").toPandas()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    expected = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert np.allclose(got.density, expected) and np.allclose(got.x, grid)


def test_density_empty_for_constant_values(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert density(df, "v").count() == 0
    assert histogram(df.where(F.lit(False)), "v", 3).count() == 0


def test_histogram_counts_sum_to_non_null_count_per_group(spark):
    rng = np.random.default_rng(7)
    rows = [("a", int(v)) for v in rng.integers(-30, 400, 500)] + [("b", 5)] * 3 + [("a", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    for bins in (None, 1, 13, 150):
        out = histogram(df, "v", bins, ["g"])
        totals = {r.g: r.n for r in out.groupBy("g").agg(F.sum("value_count").alias("n")).collect()}
        assert totals == {"a": 500, "b": 3}
        if bins:
            assert {r.g: r.k for r in out.groupBy("g").agg(F.count("*").alias("k")).collect()} == {"a": bins, "b": bins}


def test_overall_statistics_of_many_values_take_many_tasks(spark):
    """Quantiles that fall into different ranges of values, between two ranges and on repeated values."""
    from blotter.operators.stats import value_counts, with_group_stats

    rng = np.random.default_rng(3)
    x = np.concatenate([rng.lognormal(3, 2, 5000), np.full(1500, 7.5), [-4.0]])
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    quantiles = (0.0, 0.1, 0.25, 0.333, 0.5, 0.75, 0.999, 1.0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stats = with_group_stats(value_counts(df, "v"), "v", [], quantiles)
        assert stats.select(F.spark_partition_id()).distinct().count() > 1
        row = stats.first()
        one = describe(df, "v").first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert np.allclose(row["_q"], np.quantile(x, quantiles), rtol=1e-12)
    assert (row["_total"], row["_min"], row["_max"]) == (len(x), x.min(), x.max())
    assert np.allclose([row["_mean"], row["_var"]], [x.mean(), x.var(ddof=1)])
    assert (one.n, one.q50) == (len(x), np.median(x)) and np.isclose(one.std, x.std(ddof=1))
