"""Top-k lists, kept inside the plan: nothing is collected to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, k: int, tie_keys: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``tie_keys`` ascending.

    Plans as a per-partition top-k followed by a merge of at most k rows per
    partition, never a full sort.
    """
    return df.orderBy(F.desc(measure), *[F.asc(c) for c in tie_keys]).limit(k)


def top_values(df: DataFrame, column: str, k: int, weight: Column | None = None) -> DataFrame:
    """The ``k`` most frequent non-null values of ``column`` (ties: value ascending)."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(agg.alias("_weight"))
    return top_k(counts, "_weight", k, [column]).select(column)


def keep_top_k(df: DataFrame, column: str, k: int) -> DataFrame:
    """Rows whose ``column`` is among its ``k`` most frequent values.

    The top list has at most ``k`` rows, so it is broadcast into a semi join.
    """
    top = top_values(df, column, k)
    return df.join(F.broadcast(top), column, "left_semi")


def top_n_per_group(df: DataFrame, by: list[str], order: list[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group under ``order``; optionally numbered 1..n.

    Spark plans the filter on ``row_number`` as a group limit applied before
    the shuffle, so each group ships at most ``n`` rows per partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)
