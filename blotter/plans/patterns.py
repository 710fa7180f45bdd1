"""Patterns across incidents: offence codes charged together, location hotspots and near repeats."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components
from blotter.operators.kmeans import kmeans
from blotter.operators.proximity import distance, tile_of, tiles_within
from blotter.operators.ranking import top_k
from blotter.session import materialize

CHARGE_COLUMNS = ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"]


def offence_code_components(raw: DataFrame) -> DataFrame:
    """Offence codes grouped into sets connected by being charged on the same report.

    Nodes are the distinct charged codes; each report links every two of its
    (at most four) codes.  Reports are reduced to distinct code pairs before
    the iterative component search, which then runs on a table of pairs.
    """
    # One scan: every report gives each of its codes paired with itself (the
    # nodes) and each two of its codes (the links), at most ten pairs, reduced
    # to distinct pairs by a partial aggregate and written once.
    combos = [F.struct(F.col(a).alias("src"), F.col(b).alias("dst"))
              for i, a in enumerate(CHARGE_COLUMNS) for b in CHARGE_COLUMNS[i:]]
    pairs = materialize(
        raw.select(F.explode(F.array(*combos)).alias("p")).select("p.*")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(), "code_pairs")
    nodes = pairs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    edges = pairs.where(F.col("src") != F.col("dst"))
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").cast("int").alias("code"), F.col("component").cast("int"),
                        "component_size")


def location_hotspot_clusters(clean: DataFrame, k: int = 20, max_rounds: int = 50) -> DataFrame:
    """k-means hotspots of incident coordinates, started from the k busiest distinct points.

    Points are clean rows with both coordinates, excluding (0, 0); repeats
    count, so distinct coordinates carry their row count as weight.
    """
    located = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    points = located.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w"))
    points = materialize(points, "hotspot_points")
    busiest = top_k(points, "w", k, ["latitude", "longitude"]).collect()
    start = [(i + 1, r["latitude"], r["longitude"]) for i, r in enumerate(busiest)]
    if not start:
        return clean.sparkSession.createDataFrame(
            [], "cluster_id int, center_lat double, center_lon double, incident_count long, "
                "mean_sq_distance double")
    centres, final = kmeans(points, "latitude", "longitude", "w", start, max_rounds)
    # One row per cluster: k rows built from the k final sums.
    rows = []
    for cid, cx, cy in centres:
        w, sq = final.get(cid, (0.0, 0.0))
        rows.append((cid, cx, cy, int(round(w)), sq / w if w else None))
    return clean.sparkSession.createDataFrame(
        rows, "cluster_id int, center_lat double, center_lon double, incident_count long, "
              "mean_sq_distance double")


def near_repeats(star: dict[str, DataFrame], metres: float = 200.0, days: int = 14) -> DataFrame:
    """Incidents that follow earlier ones of the same offence close by, with how many and the latest.

    The last incident of an offence, place and day stands for all of them on later days, so a
    busy address costs no more than its days.  Only incidents of the same day are compared one by one.
    """
    places = star["location"].where("latitude is not null and longitude is not null and (latitude != 0 or longitude != 0)")
    spot = Window.partitionBy("crime_code", "day", "latitude", "longitude").orderBy("case_number")
    incidents = star["crime"].where("crime_code is not null and date_occurred is not null").join(places, "location_id").select(
        "case_number", "crime_code", F.datediff("date_occurred", F.lit("1970-01-01")).alias("day"), "latitude", "longitude")
    incidents = materialize(incidents.withColumn(
        "total", F.when(F.lead("case_number").over(spot).isNull(), F.row_number().over(spot))), "located-incidents")

    # Spans of days twice as long as the search: what is looked for lies in the span of a day or of the search's first day.
    span = lambda day: F.floor(day / (2 * days))
    box = lambda tile, day: F.xxhash64("crime_code", tile, span(day))
    boxes = F.array_distinct(F.flatten(F.transform(
        tiles_within("latitude", "longitude", metres),
        lambda tile: F.array(box(tile, F.col("day")), box(tile, F.col("day") - days)))))
    asked = incidents.select("case_number", "crime_code", "day", "latitude", "longitude", F.explode(boxes).alias("box"))
    # Day and case as one number, so that the latest is a plain maximum; a step is wider than all case numbers.
    step = F.lit(Decimal(2 * 10**19))
    latest = F.col("day").cast("decimal(8,0)") * step + F.col("case_number")
    earlier = incidents.select(
        box(tile_of("latitude", "longitude", metres), F.col("day")).alias("box"), "crime_code", F.col("day").alias("on"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("case_number").alias("last"), "total",
        latest.alias("latest"))
    before = (F.col("on") < F.col("day")) & (F.col("on") >= F.col("day") - days) & F.col("total").isNotNull()
    same_day = (F.col("on") == F.col("day")) & (F.col("last") < F.col("case_number"))
    found = asked.join(earlier, ["box", "crime_code"]).where(
        (before | same_day) & (distance("latitude", "longitude", "lat", "lon") <= metres)
    ).groupBy("case_number", "crime_code", "day").agg(
        F.sum(F.when(F.col("on") < F.col("day"), F.col("total")).otherwise(1)).alias("precursor_count"),
        F.max("on").alias("on"), F.max("latest").alias("latest"))
    return found.select(
        "case_number", "crime_code", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("date_occurred"),
        "precursor_count", (F.col("latest") - F.col("on").cast("decimal(8,0)") * step).cast("long").alias("last_case_number"),
        (F.col("day") - F.col("on")).alias("days_since"))
