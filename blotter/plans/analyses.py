"""Analyses over the wide incident table.

Each analysis first reduces the wide table with one partial aggregate to a
small table of counts (or means) by its keys; top lists, semi joins and
matrices are then taken from that small table, so the wide table is scanned
once per analysis.  Null group keys are dropped.  "type" means
``crime_code_description``; "category" is the rule-based offence category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import hour_of_day, report_delay
from blotter.operators.matrix import complete_matrix
from blotter.operators.ranking import top_k, top_n_per_group
from blotter.operators.stats import box_stats_from_counts, density, describe, histogram
from blotter.schemas import NO_WEAPON_DESCRIPTION
from blotter.session import materialize

TYPE = "crime_code_description"
CATEGORY = "category"
COUNT = "incident_count"

# Offence-type prefixes of the common-type hotspot report.
HOTSPOT_PREFIXES = ["AUTO THEFT - VEHICLE", "BURGLARY FROM AUTO", "SIMPLE ASSAULT - BATTERY"]

# A case counts as closed by arrest when its status description names an arrest.
ARREST_PATTERN = "(?i)arrest"

# Upper edges of the reporting-delay bands 1..4 in days; band 5 is above the last.
DELAY_BAND_EDGES = [1, 7, 30, 90]


def _count(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COUNT))


def _not_null(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _count_once(df: DataFrame, keys: list[str]) -> DataFrame:
    """Counts by ``keys`` written once, for analyses that read them more than once.

    A top list is taken from the counts and the counts are then semi joined
    with it; left lazy, the optimizer pushes that semi join below the
    aggregate and the wide table is scanned again for every use.  Written,
    the wide table is scanned once and the later steps read the small table.
    """
    return materialize(_count(df, keys), "counts")


def _top_from_counts(counts: DataFrame, key: str, k: int, ascending_tie: bool = True) -> DataFrame:
    """The ``k`` keys with the largest summed counts in an aggregated table."""
    totals = counts.groupBy(key).agg(F.sum(COUNT).alias("_total"))
    return top_k(totals, "_total", k, [key]).select(key)


def _semi(df: DataFrame, top: DataFrame, key: str) -> DataFrame:
    """Keep rows of ``df`` whose key is in ``top`` (a top list of at most k rows, broadcast)."""
    return df.join(F.broadcast(top), key, "left_semi")


def delay_days(df: DataFrame) -> DataFrame:
    return df.withColumn("delay", report_delay("date_reported", "date_occurred"))


# ---- counts by type and area ---------------------------------------------

def area_counts(wide: DataFrame) -> DataFrame:
    """Incidents per area name, largest first."""
    out = _count(wide.where(_not_null("area_name")), ["area_name"])
    return out.orderBy(F.desc(COUNT), F.asc("area_name"))


def type_counts(wide: DataFrame) -> DataFrame:
    return _count(wide.where(_not_null(TYPE)), [TYPE])


def frequent_types(wide: DataFrame, threshold: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` most frequent types among those with more than ``threshold`` rows."""
    counts = type_counts(wide).where(F.col(COUNT) > threshold)
    return top_k(counts, COUNT, k, [TYPE])


def infrequent_types(wide: DataFrame, threshold: int = 1000, k: int = 10) -> DataFrame:
    """The ``k`` largest types among those with at most ``threshold`` rows."""
    counts = type_counts(wide).where(F.col(COUNT) <= threshold)
    return top_k(counts, COUNT, k, [TYPE])


def top_types_by_top_areas(wide: DataFrame, types: int = 5, areas: int = 10) -> DataFrame:
    """Counts of the top types within the areas where those types are most frequent.

    Cascaded: types are ranked over all rows, areas only over rows of the top types.
    """
    counts = _count_once(wide.where(_not_null(TYPE, "area_name")), ["area_name", TYPE])
    top_types = _top_from_counts(counts, TYPE, types)
    of_types = _semi(counts, top_types, TYPE)
    top_areas = _top_from_counts(of_types, "area_name", areas)
    return _semi(of_types, top_areas, "area_name").select("area_name", TYPE, COUNT)


def common_type_hotspots(wide: DataFrame, prefixes: list[str] = HOTSPOT_PREFIXES,
                         k: int = 20) -> DataFrame:
    """The ``k`` largest (type, area) pairs among types starting with any prefix."""
    starts = F.lit(False)
    for p in prefixes:
        starts = starts | F.col(TYPE).startswith(p)
    counts = _count(wide.where(_not_null(TYPE, "area_name") & starts), [TYPE, "area_name"])
    return top_k(counts, COUNT, k, [TYPE, "area_name"])


def hour_by_type(wide: DataFrame, k: int = 10) -> DataFrame:
    """Hour-by-type counts for the top ``k`` types, zero cells included (long form)."""
    counts = _count_once(wide.where(_not_null(TYPE)).withColumn("hour", hour_of_day("time_occurred")),
                         [TYPE, "hour"])
    top = _top_from_counts(counts, TYPE, k)
    cells = _semi(counts, top, TYPE).where(_not_null("hour"))
    return complete_matrix(cells, "hour", TYPE, COUNT, F.lit(0).cast("long"))


def hour_by_category(wide: DataFrame) -> DataFrame:
    """Hour-by-category counts over every category, zero cells included."""
    hours = wide.withColumn("hour", hour_of_day("time_occurred")).where(_not_null("hour"))
    cells = _count(hours, ["hour", CATEGORY])
    return complete_matrix(cells, "hour", CATEGORY, COUNT, F.lit(0).cast("long"))


# ---- victims ---------------------------------------------------------------

def mean_age_by_type_sex(wide: DataFrame) -> DataFrame:
    """Mean victim age per (type, sex); groups without any age are left out."""
    out = (wide.where(_not_null(TYPE, "victim_sex"))
           .groupBy(TYPE, "victim_sex").agg(F.avg("victim_age").alias("mean_age")))
    return out.where(_not_null("mean_age"))


def mean_age_distribution(wide: DataFrame) -> DataFrame:
    """Histogram per sex of the per-type mean ages, with bin counts chosen from the data."""
    means = mean_age_by_type_sex(wide)
    return histogram(means, "mean_age", None, ["victim_sex"])


def mean_age_density(wide: DataFrame) -> DataFrame:
    """Kernel density per sex of the per-type mean ages; each type counts once."""
    return density(mean_age_by_type_sex(wide), "mean_age", by=["victim_sex"])


def sex_by_top_types(wide: DataFrame, k: int = 10) -> DataFrame:
    """Victim-sex counts for the top ``k`` types, ranked before incomplete rows are dropped."""
    flagged = wide.where(_not_null(TYPE)).withColumn(
        "_complete", _not_null("victim_age", "victim_sex"))
    counts = _count_once(flagged, [TYPE, "victim_sex", "_complete"])
    top = _top_from_counts(counts, TYPE, k)
    kept = _semi(counts, top, TYPE).where("_complete")
    return kept.select(TYPE, "victim_sex", COUNT)


def age_box_by_category_sex(wide: DataFrame, k: int = 10) -> DataFrame:
    """Box statistics of victim age per sex for the ``k`` largest categories.

    One scan counts rows by (category, sex, age), nulls included; categories
    are ranked on those counts and the box statistics use the age counts of
    the top categories' complete rows.
    """
    counts = _count_once(wide, [CATEGORY, "victim_sex", "victim_age"])
    top = _top_from_counts(counts, CATEGORY, k)
    ages = (_semi(counts, top, CATEGORY).where(_not_null("victim_age", "victim_sex"))
            .withColumnRenamed(COUNT, "_count"))
    return box_stats_from_counts(ages, "victim_age", [CATEGORY, "victim_sex"])


# ---- weapons -----------------------------------------------------------------

def unarmed_by_year(wide: DataFrame) -> DataFrame:
    """Yearly counts of incidents with no weapon used."""
    rows = wide.where((F.col("weapon_description") == NO_WEAPON_DESCRIPTION) & _not_null("date_occurred"))
    out = _count(rows.withColumn("year", F.year("date_occurred")), ["year"])
    return out.select("year", F.lit(NO_WEAPON_DESCRIPTION).alias("weapon_description"), COUNT)


def weapon_catalog(wide: DataFrame) -> DataFrame:
    """Distinct (weapon code, description) of dated incidents, sorted by the code as text."""
    rows = wide.where(_not_null("date_occurred", "weapon_code", "weapon_description"))
    pairs = rows.select("weapon_code", "weapon_description").distinct()
    return pairs.orderBy(F.col("weapon_code").cast("string"), "weapon_description")


def top_weapons_per_year(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most used weapons per occurrence year, unarmed excluded, numbered 1..n."""
    rows = wide.where(_not_null("date_occurred", "weapon_code", "weapon_description")
                      & (F.col("weapon_description") != NO_WEAPON_DESCRIPTION))
    counts = _count(rows.withColumn("year", F.year("date_occurred")),
                    ["year", "weapon_code", "weapon_description"])
    ranked = top_n_per_group(counts, ["year"], [F.desc(COUNT), F.asc("weapon_code"),
                                                F.asc("weapon_description")], n, "rank")
    return ranked.select("year", F.col("rank").cast("int"), "weapon_code", "weapon_description", COUNT)


def _weapon_trends(wide: DataFrame, group: str, weapons: int, groups: int) -> DataFrame:
    rows = wide.where(_not_null(group, "weapon_description", "date_occurred"))
    counts = _count_once(rows.withColumn("year", F.year("date_occurred")),
                         ["year", "weapon_description", group])
    top_w = _top_from_counts(counts, "weapon_description", weapons)
    top_g = _top_from_counts(counts, group, groups)
    return _semi(_semi(counts, top_w, "weapon_description"), top_g, group).select(
        "year", "weapon_description", group, COUNT)


def weapon_type_trends(wide: DataFrame, weapons: int = 5, types: int = 10) -> DataFrame:
    """Yearly counts for the top weapons crossed with the top types, each ranked on its own."""
    return _weapon_trends(wide, TYPE, weapons, types)


def weapon_category_trends(wide: DataFrame, weapons: int = 5, categories: int = 10) -> DataFrame:
    """Yearly counts for the top weapons crossed with the top categories."""
    return _weapon_trends(wide, CATEGORY, weapons, categories)


def top_weapons_by_year_pivot(wide: DataFrame, k: int = 3) -> DataFrame:
    """Year-by-weapon counts for the ``k`` most used weapon codes (code 0 included), zero cells filled."""
    rows = wide.where(_not_null("weapon_code", "weapon_description", "date_occurred"))
    counts = _count_once(rows.withColumn("year", F.year("date_occurred")),
                         ["weapon_code", "year", "weapon_description"])
    top = _top_from_counts(counts, "weapon_code", k)
    cells = _semi(counts, top, "weapon_code").groupBy("year", "weapon_description").agg(
        F.sum(COUNT).alias(COUNT))
    return complete_matrix(cells, "year", "weapon_description", COUNT, F.lit(0).cast("long"))


# ---- reporting delay -----------------------------------------------------------

def delay_band(delay: Column, edges: list[int] = DELAY_BAND_EDGES) -> Column:
    """Band 1 for delay <= edges[0], band i+1 for (edges[i-1], edges[i]], last band above."""
    expr = None
    for i, e in enumerate(edges):
        expr = F.when(delay <= e, F.lit(i + 1)) if expr is None else expr.when(delay <= e, F.lit(i + 1))
    return expr.otherwise(F.lit(len(edges) + 1))


def delay_band_leaders(wide: DataFrame, k: int = 10) -> DataFrame:
    """For each delay band, the ``k`` types with the highest mean delay, numbered 1..k."""
    rows = delay_days(wide).where(_not_null("delay", TYPE))
    means = (rows.withColumn("band", delay_band(F.col("delay")))
             .groupBy("band", TYPE).agg(F.avg("delay").alias("mean_delay")))
    ranked = top_n_per_group(means, ["band"], [F.desc("mean_delay"), F.asc(TYPE)], k, "rank")
    return ranked.select(F.col("band").cast("int"), F.col("rank").cast("int"), TYPE, "mean_delay")


def delay_by_year_month(wide: DataFrame) -> DataFrame:
    """Mean delay by occurrence year and month, every observed year x month, null cells."""
    rows = delay_days(wide).where(_not_null("delay"))
    cells = (rows.withColumn("year", F.year("date_occurred")).withColumn("month", F.month("date_occurred"))
             .groupBy("year", "month").agg(F.avg("delay").alias("mean_delay")))
    return complete_matrix(cells, "year", "month", "mean_delay")


def delay_distribution(wide: DataFrame, bins: int = 150) -> DataFrame:
    """Equal-width histogram of the reporting delay."""
    return histogram(delay_days(wide), "delay", bins)


def delay_density(wide: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the reporting delay."""
    return density(delay_days(wide), "delay", points)


def delay_summary(wide: DataFrame) -> DataFrame:
    """n, mean, std, min, quartiles and max of the reporting delay."""
    return describe(delay_days(wide), "delay")


# ---- categories and areas ----------------------------------------------------

def category_counts(wide: DataFrame) -> DataFrame:
    """Incidents per offence category, largest first."""
    return _count(wide, [CATEGORY]).orderBy(F.desc(COUNT), F.asc(CATEGORY))


def top_categories_by_top_areas(wide: DataFrame, k: int = 10) -> DataFrame:
    """Counts for the top areas crossed with the top categories, each ranked on its own."""
    counts = _count_once(wide.where(_not_null("area_name")), ["area_name", CATEGORY])
    top_a = _top_from_counts(counts, "area_name", k)
    top_c = _top_from_counts(counts, CATEGORY, k)
    return _semi(_semi(counts, top_a, "area_name"), top_c, CATEGORY).select("area_name", CATEGORY, COUNT)


def monthly_counts_by_area(wide: DataFrame) -> DataFrame:
    """Incidents per (year, month, area) of occurrence."""
    rows = wide.where(_not_null("area_name", "date_occurred"))
    return _count(rows.withColumn("year", F.year("date_occurred"))
                  .withColumn("month", F.month("date_occurred")), ["year", "month", "area_name"])


def clearance_by_area(wide: DataFrame) -> DataFrame:
    """Per (area, offence category, occurrence year): incidents, those closed by arrest, and their share.

    One partial aggregate counts both, so a hot area or category is combined
    map-side; a row with no status description counts as not closed by arrest.
    """
    rows = wide.where(_not_null("area_name", "date_occurred")).withColumn("year", F.year("date_occurred"))
    arrested = F.coalesce(F.col("status_description").rlike(ARREST_PATTERN), F.lit(False))
    counts = rows.groupBy("area_name", CATEGORY, "year").agg(
        F.count(F.lit(1)).alias(COUNT),
        F.count(F.when(arrested, 1)).alias("arrest_count"))
    return counts.withColumn("arrest_share", F.col("arrest_count") / F.col(COUNT))


def premise_category_counts(wide: DataFrame) -> DataFrame:
    """Incidents per premise description and offence category, with the category's share of the premise.

    The share is taken over the counted table (premises times categories), not
    over incident rows.
    """
    counts = _count(wide.where(_not_null("premise_description")), ["premise_description", CATEGORY])
    premise_total = F.sum(COUNT).over(Window.partitionBy("premise_description"))
    return counts.withColumn("premise_share", F.col(COUNT) / premise_total)


def victim_descent_by_category(wide: DataFrame) -> DataFrame:
    """Incidents per victim descent code and offence category, with the category's share of the descent.

    Rows without a descent code are left out; the share is taken over the
    counted table (descents times categories).
    """
    counts = _count(wide.where(_not_null("victim_descent")), ["victim_descent", CATEGORY])
    descent_total = F.sum(COUNT).over(Window.partitionBy("victim_descent"))
    return counts.withColumn("descent_share", F.col(COUNT) / descent_total)


def area_yearly_change(wide: DataFrame) -> DataFrame:
    """Incidents per area and occurrence year, with the area's previous observed year and the change.

    The previous year is the area's latest earlier year that has incidents
    (null for its first year).  The window runs over the counted table, one
    partition per area, whose size is areas times years.
    """
    rows = wide.where(_not_null("area_name", "date_occurred")).withColumn("year", F.year("date_occurred"))
    counts = _count(rows, ["area_name", "year"])
    w = Window.partitionBy("area_name").orderBy("year")
    prev_n = F.lag(COUNT).over(w)
    out = (counts.withColumn("previous_year", F.lag("year").over(w))
           .withColumn("previous_count", prev_n)
           .withColumn("change", F.col(COUNT) - F.col("previous_count"))
           .withColumn("change_share", F.col("change") / F.col("previous_count")))
    return out.select("area_name", "year", COUNT, "previous_year", "previous_count", "change", "change_share")


def repeat_locations(star: dict[str, DataFrame], min_years: int = 3) -> DataFrame:
    """Yearly incidents of each street text that has incidents in at least ``min_years`` years.

    Incidents are counted per location id before the street texts are joined, so a
    busy address is one row per year in that join.
    """
    dated = star["crime"].where(_not_null("date_occurred", "location_id")).groupBy(
        "location_id", F.year("date_occurred").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    texts = star["location"].where(F.col("location").isNotNull()).select("location_id", "location")
    yearly = dated.join(texts, "location_id").groupBy("location", "year").agg(F.sum("n").cast("long").alias(COUNT))
    years = F.count(F.lit(1)).over(Window.partitionBy("location")).cast("int")
    return yearly.withColumn("year_count", years).where(F.col("year_count") >= min_years)


def reporting_completeness(crime: DataFrame) -> DataFrame:
    """Reported and estimated final incidents per occurrence month (the chain-ladder method).

    The growth factor of age k is how much the months old enough to show it grew
    between k and k + 1 months after the incident.  A month's reported count is
    multiplied by the factors of all ages it has not reached yet.  Everything
    after the first count works on months times lags.
    """
    month_number = lambda c: F.year(c) * 12 + F.month(c) - 1
    month, late = month_number("date_occurred"), month_number("date_reported") - month_number("date_occurred")
    cells = materialize(crime.where(_not_null("date_occurred")).groupBy(
        month.alias("month"), F.greatest(late, F.lit(0)).alias("lag")).agg(F.count(F.lit(1)).alias("n")), "report_lags")
    latest = cells.agg(F.max(F.col("month") + F.col("lag"))).first()[0] or 0
    youngest = F.greatest(F.col("lag") - 1, F.lit(0))
    ages = cells.withColumn("last_age", latest - 1 - F.col("month")).where(F.col("last_age") >= youngest).withColumn(
        "age", F.explode(F.sequence(youngest, "last_age")))
    before = F.sum(F.when(F.col("lag") <= F.col("age"), F.col("n")))
    factors = ages.groupBy("age").agg(F.coalesce(F.sum("n") / before, F.lit(1.0)).alias("factor"))
    months = cells.groupBy("month").agg(F.sum("n").cast("long").alias("reported"))
    grown = (months.join(factors, F.col("age") >= latest - F.col("month"), "left").groupBy("month", "reported")
             .agg((F.col("reported") * F.coalesce(F.product("factor"), F.lit(1.0))).alias("estimated")))
    return grown.select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).alias("month"),
                        "reported", "estimated", (F.col("reported") / F.col("estimated")).alias("completeness"))


__all__ = [n for n in dir() if not n.startswith("_")]
