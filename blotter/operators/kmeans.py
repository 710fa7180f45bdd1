"""k-means over weighted points with a fixed start and exact, tie-stable assignment.

Points are first reduced to distinct coordinates with weights and cached.
Each round is one Spark job: every task assigns its points to the nearest
centre (squared Euclidean distance, ties to the lower id) with NumPy and
returns only k partial sums, which Spark adds up per cluster.  Only the k
centres travel to the driver between rounds.  The centres are passed as
data to the tasks, so the plan is the same every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS_SCHEMA = "cluster int, w double, sx double, sy double, moved double, sq double"


def _round_sums(points: DataFrame, x: str, y: str, weight: str,
                centres: list[tuple[int, float, float]],
                previous: list[tuple[int, float, float]] | None) -> DataFrame:
    """Per-cluster weight, weighted coordinate sums, moved weight and weighted squared distance."""
    ids = [c[0] for c in centres]
    now = [(c[1], c[2]) for c in centres]
    before = None if previous is None else [(c[1], c[2]) for c in previous]

    def summarize(batches):
        # Self-contained so it ships to Python workers by value.
        import numpy as np
        import pandas as pd

        cur = np.array(now, dtype="float64")
        old = None if before is None else np.array(before, dtype="float64")
        k = len(cur)
        acc = np.zeros((k, 5))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            px = pdf[x].to_numpy("float64")
            py = pdf[y].to_numpy("float64")
            w = pdf[weight].to_numpy("float64")
            d = (px[:, None] - cur[None, :, 0]) ** 2 + (py[:, None] - cur[None, :, 1]) ** 2
            a = d.argmin(axis=1)
            if old is None:
                moved = np.ones(len(a))
            else:
                d0 = (px[:, None] - old[None, :, 0]) ** 2 + (py[:, None] - old[None, :, 1]) ** 2
                moved = (d0.argmin(axis=1) != a).astype("float64")
            best = d[np.arange(len(a)), a]
            for col, vals in enumerate((w, w * px, w * py, moved, w * best)):
                acc[:, col] += np.bincount(a, weights=vals, minlength=k)
        yield pd.DataFrame({"cluster": np.array(ids, dtype="int32"), "w": acc[:, 0], "sx": acc[:, 1],
                            "sy": acc[:, 2], "moved": acc[:, 3], "sq": acc[:, 4]})

    sums = points.select(x, y, weight).mapInPandas(summarize, SUMS_SCHEMA)
    return sums.groupBy("cluster").agg(*[F.sum(c).alias(c) for c in ("w", "sx", "sy", "moved", "sq")])


def kmeans(points: DataFrame, x: str, y: str, weight: str,
           start: list[tuple[int, float, float]], max_rounds: int = 50) -> tuple[list, dict]:
    """Run k-means from ``start`` (id, x, y).

    A round assigns every point with the current centres and moves each centre
    to the weighted mean of its points; a centre without points stays.  It
    stops when a round assigns every point as the previous round did, or after
    ``max_rounds`` rounds.  Returns the final centres and, per cluster id, the
    weight and weighted squared distance of the points nearest to them.
    """
    from pyspark import StorageLevel

    cached = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        centres = list(start)
        previous: list | None = None
        for _ in range(max_rounds):
            rows = {r["cluster"]: r for r in _round_sums(cached, x, y, weight, centres, previous).collect()}
            if previous is not None and not any(r["moved"] for r in rows.values()):
                break
            moved = []
            for cid, cx, cy in centres:
                r = rows.get(cid)
                moved.append((cid, r["sx"] / r["w"], r["sy"] / r["w"]) if r and r["w"] else (cid, cx, cy))
            previous, centres = centres, moved
        final = {r["cluster"]: (r["w"], r["sq"])
                 for r in _round_sums(cached, x, y, weight, centres, None).collect()}
    finally:
        cached.unpersist()
    return centres, final
