"""Frequent items with bounded error (mergeable Misra-Gries summaries).

Each task reduces its rows to at most ``k`` counters; the summaries are merged
by summing and reducing again.  Every estimate undercounts the true count by
at most N / (k + 1), where N is the number of rows, so only the summaries --
never the full key space -- cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, k: int = 1000) -> DataFrame:
    """(value, estimate, total_rows): Misra-Gries estimates of the most frequent values.

    Null values count toward the row total but are never reported.  Each
    estimate e of a value with true count c satisfies c - N / (k + 1) <= e <= c.
    """
    def summarize(batches):
        # Self-contained so it ships to Python workers by value.
        from collections import Counter

        import pandas as pd

        def _reduce(counts, k):
            """Keep the k largest counters, each lowered by the (k+1)-th largest count."""
            if len(counts) <= k:
                return counts
            ordered = counts.most_common()
            cut = ordered[k][1]
            return Counter({key: c - cut for key, c in ordered[:k] if c - cut > 0})

        counts = Counter()
        rows = 0
        for pdf in batches:
            values = pdf[column]
            rows += len(values)
            counts.update(values.dropna().value_counts().to_dict())
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        out = pd.DataFrame({"value": list(counts.keys()), "estimate": list(counts.values()),
                            "rows": [0] * len(counts)})
        yield pd.concat([out, pd.DataFrame({"value": [None], "estimate": [0], "rows": [rows]})],
                        ignore_index=True).astype({"estimate": "int64", "rows": "int64"})

    summaries = df.select(F.col(column)).mapInPandas(summarize, "value string, estimate long, rows long")
    merged = summaries.groupBy("value").agg(F.sum("estimate").alias("estimate"), F.sum("rows").alias("rows"))
    # Reducing the merged counters keeps those above the (k+1)-th largest
    # estimate, lowered by it; at most k counters lie above it, so only the
    # k+1 largest are needed.  The row of totals (null value) is ordered first,
    # so one per-partition top-(k+2) and a merge of those give it and the
    # k+1 largest counters: the window below sees at most k+2 rows however
    # many tasks summarized, and the input is summarized once.
    both = (merged.orderBy(F.col("value").isNull().desc(), F.desc("estimate"), F.asc("value"))
            .limit(k + 2))
    few = Window.partitionBy()
    is_item = F.col("value").isNotNull()
    items = F.count(F.when(is_item, 1)).over(few)
    cut = F.when(items == k + 1, F.min(F.when(is_item, F.col("estimate"))).over(few)).otherwise(F.lit(0))
    flagged = both.withColumn("_cut", cut).withColumn("total_rows", F.sum("rows").over(few))
    reduced = (flagged.where(is_item & (F.col("estimate") > F.col("_cut")))
               .withColumn("estimate", F.col("estimate") - F.col("_cut")))
    return reduced.select("value", "estimate", F.col("total_rows").cast("long"))
