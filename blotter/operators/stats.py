"""Distribution statistics computed from value counts.

Every operator first reduces its input to (group, value, count) with a partial
aggregate, so the work after that scales with the number of distinct values,
not with rows.  Exact quantiles use ``percentile`` with a frequency column,
which interpolates linearly between order statistics.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize


def value_counts(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """(by..., value, _count) for non-null values."""
    by = by or []
    return (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_count")))


def with_group_stats(counts: DataFrame, value: str, by: list[str],
                     quantiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Attach per-group n, mean, sample variance, min, max and exact quantiles to value counts.

    Computed as window aggregates over the value-count table, whose size is
    the number of distinct (group, value) pairs.  Without groups no task sees all
    distinct values (``_with_overall_stats``).
    """
    if not by:
        return _with_overall_stats(counts, value, quantiles)
    v = F.col(value).cast("double")
    c = F.col("_count")
    w = Window.partitionBy(*by)
    out = (counts
           .withColumn("_total", F.sum(c).over(w))
           .withColumn("_mean", F.sum(v * c).over(w) / F.col("_total"))
           .withColumn("_min", F.min(v).over(w))
           .withColumn("_max", F.max(v).over(w))
           .withColumn("_q", F.percentile(v, F.array(*[F.lit(q) for q in quantiles]), c).over(w)))
    return out.withColumn(
        "_var", F.when(F.col("_total") > 1,
                       F.sum(c * (v - F.col("_mean")) ** 2).over(w) / (F.col("_total") - 1)))


def _with_overall_stats(counts: DataFrame, value: str, quantiles: tuple[float, ...]) -> DataFrame:
    """``with_group_stats`` for a single group: the same columns, computed over many tasks.

    The value counts are written in ranges of ascending values.  One row of sums per
    range tells which ranges hold the order statistics that the quantiles need, and
    only those are ordered.  The driver sees these sums and two values per quantile.
    """
    v = F.col(value).cast("double")
    c = F.col("_count")
    ranged = materialize(counts.repartitionByRange(value).withColumn("_range", F.spark_partition_id()), "value-ranges")
    sums = (ranged.groupBy("_range").agg(F.sum(c).alias("n"), F.sum(v * c).alias("sum"),
                                         F.min(v).alias("min"), F.max(v).alias("max")).orderBy("_range").collect())
    total = sum(r.n for r in sums)
    if not total:
        null = F.lit(None).cast("double")
        return ranged.drop("_range").withColumns({
            "_total": F.lit(None).cast("long"), "_mean": null, "_min": null, "_max": null,
            "_q": F.array(*[null for _ in quantiles]), "_var": null})
    mean = math.fsum(r.sum for r in sums) / total
    places = [q * (total - 1) for q in quantiles]
    found = _values_at(ranged, value, {r["_range"]: r.n for r in sums},
                       sorted({at for p in places for at in (math.floor(p), math.ceil(p))}))
    # Linear interpolation between the two neighbouring order statistics.
    quartiles = [found[math.floor(p)] if p == math.floor(p) else
                 (math.ceil(p) - p) * found[math.floor(p)] + (p - math.floor(p)) * found[math.ceil(p)] for p in places]
    squares = ranged.agg(F.sum(c * (v - F.lit(mean)) ** 2)).first()[0]
    return ranged.drop("_range").withColumns({
        "_total": F.lit(total).cast("long"), "_mean": F.lit(mean),
        "_min": F.lit(min(r.min for r in sums)), "_max": F.lit(max(r.max for r in sums)),
        "_q": F.array(*[F.lit(q) for q in quartiles]),
        "_var": F.lit(squares / (total - 1) if total > 1 else None).cast("double")})


def _values_at(ranged: DataFrame, value: str, sizes: dict[int, int], places: list[int]) -> dict[int, float]:
    """The values at the 0-based ``places`` in ascending order; ``sizes`` has the rows of each range, in order."""
    wanted, before = {}, 0
    for part, n in sizes.items():
        inside = [at - before for at in places if before <= at < before + n]
        if inside:
            wanted[part] = (before, inside)
        before += n
    upto = F.sum("_count").over(Window.partitionBy("_range").orderBy(value))
    running = (ranged.where(F.col("_range").isin(list(wanted)))
               .select("_range", F.col(value).cast("double").alias("_v"), "_count", upto.alias("_upto")))
    hits = [(F.col("_range") == part) & (F.col("_upto") - F.col("_count") <= at) & (F.col("_upto") > at)
            for part, (_, inside) in wanted.items() for at in inside]
    rows = running.where(reduce(lambda a, b: a | b, hits)).collect()
    return {wanted[r["_range"]][0] + at: r["_v"] for r in rows for at in wanted[r["_range"]][1]
            if r["_upto"] - r["_count"] <= at < r["_upto"]}


def describe(df: DataFrame, value: str) -> DataFrame:
    """One row: n, mean, std (sample; null when n < 2), min, q25, q50, q75, max."""
    stats = with_group_stats(value_counts(df, value), value, [])
    one = stats.select(
        F.col("_total").cast("long").alias("n"), F.col("_mean").alias("mean"),
        F.sqrt("_var").alias("std"), F.col("_min").alias("min"),
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
        F.col("_max").alias("max"),
    ).limit(1)
    # An aggregate without keys has a row for an empty input too: zero values, all else null.
    return one.agg(*[F.first(c).alias(c) for c in one.columns]).withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def _edges_index(x: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """1-based bin of ``x`` among ``bins`` equal-width bins over [lo, hi], the last closed.

    Follows the usual rule for uniform bins: a first guess from the scaled
    offset, corrected against the exact edge values lo + i * (hi - lo) / bins.
    """
    width = (hi - lo) / bins
    guess = F.least(F.floor((x - lo) * bins / (hi - lo)), bins - 1)
    edge = lambda i: lo + i * width
    down = F.when(x < edge(guess), guess - 1).otherwise(guess)
    up = F.when((x >= edge(down + 1)) & (down != bins - 1), down + 1).otherwise(down)
    return (up + 1).cast("int")


def histogram_from_counts(counts: DataFrame, value: str, by: list[str], bins: Column,
                          lo: Column, hi: Column) -> DataFrame:
    """Equal-width histogram of value counts; every bin 1..bins is present.

    ``counts`` holds (by..., value, _count) plus per-group columns named by
    ``bins``, ``lo`` and ``hi`` expressions.
    """
    assigned = counts.withColumn("_bin", _edges_index(F.col(value).cast("double"), lo, hi, bins))
    filled = (assigned.groupBy(*by, "_bin").agg(F.sum("_count").alias("_n")))
    groups = assigned.select(*by, bins.alias("_bins"), lo.alias("_lo"), hi.alias("_hi")).distinct()
    grid = groups.withColumn("bin", F.explode(F.sequence(F.lit(1), F.col("_bins").cast("int"))))
    out = grid.join(filled.withColumnRenamed("_bin", "bin"), [*by, "bin"], "left")
    width = (F.col("_hi") - F.col("_lo")) / F.col("_bins")
    return out.select(
        *by, "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        F.when(F.col("bin") == F.col("_bins"), F.col("_hi"))
        .otherwise(F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("value_count"),
    )


def histogram(df: DataFrame, value: str, bins: int | None = None,
              by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram per group: (by..., bin, bin_lo, bin_hi, value_count).

    Bins span min to max of each group, the last closed; a zero range is
    widened by 0.5 each way.  With ``bins`` None the bin count is chosen per
    group: width = min(max(fd, sqrt / 2), sturges) where fd = 2 IQR n^(-1/3),
    sqrt = range / sqrt(n) and sturges = range / (log2 n + 1); bins =
    ceil(range / width), at least 1.
    """
    by = by or []
    # The value counts are read twice below (bin counts and per-group edges);
    # they are small, so they are written once.
    counts = materialize(value_counts(df, value, by), "value_counts")
    stats = with_group_stats(counts, value, by, (0.25, 0.75))
    same = F.col("_min") == F.col("_max")
    stats = (stats.withColumn("_lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")))
             .withColumn("_hi", F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max"))))
    if bins is None:
        n = F.col("_total").cast("double")
        ptp = F.col("_max") - F.col("_min")
        iqr = F.col("_q")[1] - F.col("_q")[0]
        fd = 2.0 * iqr * F.pow(n, -1.0 / 3.0)
        root = ptp / F.sqrt(n)
        sturges = ptp / (F.log2(n) + 1.0)
        width = F.least(F.greatest(fd, root / 2.0), sturges)
        count = F.when(width > 0, F.ceil((F.col("_hi") - F.col("_lo")) / width)).otherwise(F.lit(1))
        stats = stats.withColumn("_nbins", F.greatest(count, F.lit(1)).cast("int"))
    else:
        stats = stats.withColumn("_nbins", F.lit(int(bins)))
    return histogram_from_counts(stats, value, by, F.col("_nbins"), F.col("_lo"), F.col("_hi"))


def density(df: DataFrame, value: str, points: int = 200, by: list[str] | None = None) -> DataFrame:
    """Gaussian kernel density per group on ``points`` evenly spaced grid points from its min to its max.

    Bandwidth is Scott's rule, sample std * n^(-1/5).  Works on value counts:
    each distinct value is expanded over the grid (points x distinct values
    rows) and the contributions are summed per point.  A group with n < 2
    or with all values equal has no rows.
    """
    by = by or []
    stats = with_group_stats(value_counts(df, value, by), value, by, (0.5,))
    v = F.col(value).cast("double")
    usable = stats.where((F.col("_total") >= 2) & (F.col("_max") > F.col("_min")) & (F.col("_var") > 0))
    h = F.sqrt(F.col("_var")) * F.pow(F.col("_total").cast("double"), -0.2)
    step = (F.col("_max") - F.col("_min")) / (points - 1)
    grid = usable.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    grid = grid.withColumn("x", F.col("_min") + (F.col("point") - 1) * step).withColumn("_h", h)
    z = (F.col("x") - v) / F.col("_h")
    contrib = F.col("_count") * F.exp(-z * z / 2.0)
    out = grid.groupBy(*by, "point", "x").agg(
        (F.sum(contrib) / (F.first("_total") * F.first("_h") * math.sqrt(2 * math.pi))).alias("density"))
    return out.select(*by, F.col("point").cast("int"), "x", "density")


def box_stats(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Box-plot statistics per group: q1, median, q3, whiskers, outlier count and n.

    Whiskers are the most extreme values within 1.5 IQR of the quartiles, held
    at the quartile when they would fall inside the box.
    """
    return box_stats_from_counts(value_counts(df, value, by), value, by)


def box_stats_from_counts(counts: DataFrame, value: str, by: list[str]) -> DataFrame:
    """``box_stats`` from value counts (by..., value, _count) of non-null values."""
    stats = with_group_stats(counts, value, by)
    v = F.col(value).cast("double")
    stats = stats.select(*by, value, "_count", F.col("_total").alias("n"),
                         F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_f = F.col("q1") - 1.5 * iqr
    hi_f = F.col("q3") + 1.5 * iqr
    agg = stats.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_f, v)).alias("_wlo"),
        F.max(F.when(v <= hi_f, v)).alias("_whi"),
        F.sum(F.when((v < lo_f) | (v > hi_f), F.col("_count")).otherwise(0)).alias("outlier_count"),
    )
    return agg.select(
        *by, "q1", "median", "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_hi"),
        F.col("outlier_count").cast("long"), F.col("n").cast("long"),
    )
