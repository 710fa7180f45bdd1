"""One clean address and one point for every incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def clean_address(text: str) -> Column:
    """A street text with single spaces and none at its ends; null if nothing remains."""
    return F.nullif(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")), F.lit(""))


def usable_point(latitude: str, longitude: str) -> Column:
    """True if both coordinates are finite numbers and not both 0."""
    finite = [F.coalesce(F.abs(F.col(c)) < float("inf"), F.lit(False)) for c in (latitude, longitude)]
    return finite[0] & finite[1] & ~((F.col(latitude) == 0) & (F.col(longitude) == 0))


def clean_addresses(star: dict[str, DataFrame]) -> DataFrame:
    """(case_number, address, latitude, longitude, point_source) for every loaded incident.

    An address has the usable point that most of its incidents have, the smallest of
    equally frequent ones.  Incidents are counted per stored location first, so a busy
    address is one row when its spellings and points meet.
    """
    places = star["location"].select(
        "location_id", clean_address("location").alias("address"), "latitude", "longitude",
        usable_point("latitude", "longitude").alias("usable"))
    counts = star["crime"].groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    points = places.where("usable and address is not null").join(counts, "location_id").groupBy(
        "address", "latitude", "longitude").agg(F.sum("n").alias("n"))
    best = points.groupBy("address").agg(F.min(F.struct((-F.col("n")).alias("n"), "latitude", "longitude")).alias("best"))

    own = F.when(F.col("usable"), F.struct("latitude", "longitude"))
    point = F.when(F.col("address").isNull(), own).otherwise(F.struct("best.latitude", "best.longitude"))
    recorded = (F.col("point.latitude") == F.col("latitude")) & (F.col("point.longitude") == F.col("longitude"))
    source = F.when(F.col("point.latitude").isNull(), "none").when(recorded, "recorded").otherwise("address")
    resolved = materialize(places.join(best, "address", "left").withColumn("point", point).select(
        "location_id", "address", "point.*", source.alias("point_source")), "clean_places")
    return star["crime"].select("case_number", "location_id").join(resolved, "location_id", "left").select(
        "case_number", "address", "latitude", "longitude", F.coalesce("point_source", F.lit("none")).alias("point_source"))
