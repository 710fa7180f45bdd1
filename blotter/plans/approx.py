"""Approximate answers: distinct counts, quantiles, heavy hitters and sampling.

These trade a stated error for less shuffle and memory: HyperLogLog for
distinct counts, a quantile summary for delays, mergeable frequent-item
summaries for hot addresses and a seeded Bernoulli sample for shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import report_delay
from blotter.operators.sketches import frequent_items

TYPE = "crime_code_description"


def approx_distinct_locations_by_area(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct street texts per area (relative std ``rsd``), exact incident counts."""
    rows = wide.where(F.col("area_name").isNotNull() & F.col("location").isNotNull())
    return rows.groupBy("area_name").agg(
        F.approx_count_distinct("location", rsd).cast("long").alias("distinct_locations"),
        F.count(F.lit(1)).cast("long").alias("incident_count"))


def approx_delay_quantiles_by_type(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate delay quartiles per offence type; each is a delay taken from the type's own rows.

    The rank error of each quartile is at most n / ``accuracy``.
    """
    rows = wide.withColumn("delay", report_delay("date_reported", "date_occurred")).where(
        F.col("delay").isNotNull() & F.col(TYPE).isNotNull())
    agg = rows.groupBy(TYPE).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("delay", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return agg.select(TYPE, "n", *[F.col("_q")[i].cast("int").alias(n)
                                   for i, n in enumerate(["q25", "q50", "q75"])])


def approx_top_locations(wide: DataFrame, share: float = 0.01, k: int = 1000) -> DataFrame:
    """Street texts holding more than ``share`` of all incidents, with estimated counts.

    Frequent-item summaries of ``k`` counters undercount by at most N / (k + 1);
    a text is reported when its estimate exceeds share * N - N / (k + 1), so
    every text above the share appears and none far below it does.
    """
    items = frequent_items(wide, "location", k)
    slack = F.col("total_rows") / (k + 1)
    chosen = items.where(F.col("estimate") > F.col("total_rows") * share - slack)
    return chosen.select(F.col("value").alias("location"), F.col("estimate").alias("approx_count"))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the seed and the row's identifying columns, so the
    same seed gives the same sample however the data is partitioned.
    """
    bits = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(bits))
    return df.where(draw < F.lit(int(round(fraction * bits))))


def sampled_category_shares(wide_cat: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Offence-category shares estimated from a seeded ``fraction`` sample of wide rows."""
    keys = [c for c in wide_cat.columns if c.startswith("_ord")]
    sample = bernoulli_sample(wide_cat, fraction, seed, keys)
    counts = sample.groupBy("category").agg(F.count(F.lit(1)).cast("long").alias("sample_count"))
    total = F.sum("sample_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("sample_count") / total)
