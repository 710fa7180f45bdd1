"""The five SQL reports over the loaded store.

They inner-join the loaded fact to its lookups, keep null group keys as groups
of their own and have no limit.  Incidents are counted by their codes and ids first,
so the joins handle counts and no busy place or offence brings its single rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_NAMES = [
    "most_common_crimes_by_area",
    "time_of_day_vs_crime_types",
    "victim_age_gender_variation",
    "weapon_usage_trends",
    "reporting_vs_occurrence_patterns",
]


def _counted(star: dict[str, DataFrame], *keys) -> DataFrame:
    """Loaded incidents per ``keys``, as ``n``."""
    return star["crime"].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def most_common_crimes_by_area(star: dict[str, DataFrame]) -> DataFrame:
    """Incidents per offence description and street text (not area, not location id)."""
    cc, loc = star["crime_code"], star["location"]
    joined = (_counted(star, "crime_code", "location_id")
              .join(cc.select("crime_code", "crime_code_description"), "crime_code")
              .join(loc.select("location_id", "location"), "location_id"))
    out = joined.groupBy("crime_code_description", "location").agg(F.sum("n").alias("crime_count"))
    return out.orderBy(F.desc("crime_count"), F.asc("crime_code_description"), F.asc("location"))


def time_of_day_vs_crime_types(star: dict[str, DataFrame]) -> DataFrame:
    """Incidents per occurrence minute (HH:MM:SS text) and offence description."""
    cc = star["crime_code"]
    joined = (_counted(star, "crime_code", F.col("time_occurred").alias("time_of_day"))
              .join(cc.select("crime_code", "crime_code_description"), "crime_code"))
    out = joined.groupBy("time_of_day", "crime_code_description").agg(F.sum("n").alias("crime_count"))
    return out.orderBy(F.asc_nulls_first("time_of_day"), F.desc("crime_count"),
                       F.asc("crime_code_description"))


def victim_age_gender_variation(star: dict[str, DataFrame]) -> DataFrame:
    """Incidents per offence description, victim age and victim sex; nulls form groups."""
    cc, v = star["crime_code"], star["victim"]
    joined = (_counted(star, "crime_code", "victim_id")
              .join(cc.select("crime_code", "crime_code_description"), "crime_code")
              .join(v.select("victim_id", "victim_age", "victim_sex"), "victim_id"))
    out = (joined.groupBy("crime_code_description", "victim_age", "victim_sex")
           .agg(F.sum("n").alias("victim_count")))
    return out.orderBy(F.desc("victim_count"), F.asc("crime_code_description"),
                       F.asc("victim_age"), F.asc("victim_sex"))


def weapon_usage_trends(star: dict[str, DataFrame]) -> DataFrame:
    """Incidents per offence description, weapon description and occurrence year."""
    cc, w = star["crime_code"], star["weapon"]
    joined = (_counted(star, "crime_code", "weapon_code", F.year("date_occurred").alias("year"))
              .join(cc.select("crime_code", "crime_code_description"), "crime_code")
              .join(w.select("weapon_code", "weapon_description"), "weapon_code"))
    out = (joined.groupBy("crime_code_description", "weapon_description", "year")
           .agg(F.sum("n").alias("crime_count")))
    return out.orderBy(F.asc_nulls_first("year"), F.desc("crime_count"),
                       F.asc("crime_code_description"), F.asc("weapon_description"))


def reporting_vs_occurrence_patterns(star: dict[str, DataFrame]) -> DataFrame:
    """Incidents per (report date, occurrence date) pair where the two differ."""
    c = star["crime"]
    differ = c.where(F.col("date_reported") != F.col("date_occurred"))
    out = differ.groupBy("date_reported", "date_occurred").agg(F.count(F.lit(1)).alias("crime_count"))
    return out.orderBy(F.desc("crime_count"), F.asc("date_reported"), F.asc("date_occurred"))


REPORTS = {
    "most_common_crimes_by_area": most_common_crimes_by_area,
    "time_of_day_vs_crime_types": time_of_day_vs_crime_types,
    "victim_age_gender_variation": victim_age_gender_variation,
    "weapon_usage_trends": weapon_usage_trends,
    "reporting_vs_occurrence_patterns": reporting_vs_occurrence_patterns,
}
