"""Connected components of an edge table by iterated minimum-label propagation.

Each round joins the current labels onto the edges and keeps, per node, the
smallest label among itself and its neighbours: a join and a partial
aggregate.  The loop stops when a round changes no label; the driver only
sees one count per round.  Labels are written to the work folder every round,
which cuts the lineage so a lost executor never replays earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(node, component, component_size); component is the smallest node of its set.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst`` (either direction).
    Rounds run until no label changes, which takes as many rounds as the
    widest component's diameter; a caller-given ``max_rounds`` that is reached
    first raises instead of returning unfinished labels.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = materialize(both.where(F.col("src") != F.col("dst")).distinct(), "edges")
    labels = materialize(nodes.select("node").distinct().withColumn("component", F.col("node")), "labels")
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components still changing after {max_rounds} rounds")
        rounds += 1
        offered = links.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "component", F.lit(None).cast(labels.schema["component"].dataType)
            .alias("_own"))
        # Each node's previous label rides along in the same aggregate, so a
        # change is seen without joining the new labels to the old ones.
        current = labels.select("node", "component", F.col("component").alias("_own"))
        nxt = materialize(current.unionByName(offered).groupBy("node").agg(
            F.min("component").alias("component"),
            F.coalesce(F.min("component") < F.max("_own"), F.lit(False)).alias("_moved")), "labels")
        changed = nxt.where("_moved").limit(1).count()
        labels = nxt.drop("_moved")
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
