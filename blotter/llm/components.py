"""Connected components by contraction.

In each round every node joins its smallest neighbour in a fixed random order,
and the links are redrawn between the joined nodes.  A round removes a constant
share of the nodes that still have links, so long chains end in few rounds.  A
round's links and joins are written to the shared folder; the driver sees one
count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node in ``links`` (a, b); nodes share a group if links connect them.

    A group is named by one of its nodes, not always the smallest.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))
    links = materialize(links.where(F.col("a") != F.col("b")).select("a", "b"), "links")
    rounds = []
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = materialize(both.groupBy("a").agg(F.least(order("a"), F.min(order("b"))).getField("v").alias("to")),
                            "joins")
        rounds.append(joins)
        moved = links
        for end in ("a", "b"):
            moved = moved.join(joins.select(F.col("a").alias(end), F.col("to").alias(f"_{end}")), end)
        links = materialize(moved.select(F.col("_a").alias("a"), F.col("_b").alias("b")).where(
            F.col("a") != F.col("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("a").alias("group"))
    groups = rounds[0].select(F.col("a").alias("node"), F.col("to").alias("group"))
    for joins in rounds[1:]:
        groups = groups.join(joins.withColumnRenamed("a", "group"), "group", "left").select(
            "node", F.coalesce("to", "group").alias("group"))
    return materialize(groups, "groups")
