"""Weekly incidents: weeks far above their usual level, and a forecast for the weeks to come.

Weeks run from Monday to Sunday and are numbered from Monday, 5 January 1970.
Both jobs reduce the incidents once to counts per week; what follows works on
those counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

FIRST_MONDAY = datetime.date(1970, 1, 5)
YEAR = 52


def week_of(day: str | Column) -> Column:
    """The number of a day's week."""
    return F.floor(F.datediff(day, F.lit(FIRST_MONDAY)) / 7).cast("int")


def monday_of(week: str) -> Column:
    """The first day of a numbered week."""
    return F.date_add(F.lit(FIRST_MONDAY), F.col(week) * 7)


def weekly_spikes(crime: DataFrame, least: int = 5, deviations: int = 3) -> DataFrame:
    """Weeks in which an offence exceeds its mean in an area by more than ``deviations`` Poisson deviations.

    The mean is that of the 52 weeks before; the first 52 weeks have none and give
    no spikes.  The comparison is made in integers, so a count exactly at the limit
    is no spike.
    """
    keys = ["area_id", "crime_code"]
    counts = materialize(
        crime.where("area_id is not null and crime_code is not null and date_occurred is not null")
        .groupBy(*keys, week_of("date_occurred").alias("week")).agg(F.count(F.lit(1)).alias("incident_count")),
        "weekly_counts")
    earliest = counts.agg(F.min("week")).first()[0] or 0
    before = Window.partitionBy(*keys).orderBy("week").rangeBetween(-YEAR, -1)
    usual = counts.withColumn("past", F.coalesce(F.sum("incident_count").over(before), F.lit(0)))
    above = YEAR * F.col("incident_count") - F.col("past")
    return usual.where(
        (F.col("week") >= earliest + YEAR) & (F.col("incident_count") >= least) & (above > 0)
        & (above * above > deviations * deviations * YEAR * F.col("past"))
    ).select(*keys, monday_of("week").alias("week_start"), "incident_count",
             (F.col("past") / YEAR).alias("weekly_mean"))


def reported_shares(known: DataFrame, now: int) -> DataFrame:
    """(age, share): how much of a week's incidents is reported ``age`` weeks after its Monday.

    Learned from the weeks that are at least a year old at week ``now``; one row per age from 1 to 52.
    """
    lags = known.where(F.col("week") <= now - YEAR).groupBy(
        F.greatest(week_of("date_reported") - F.col("week") + 1, F.lit(1)).alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    # Lags beyond a year count in the total alone, so at most 53 rows meet the 52 ages.
    lags = lags.groupBy(F.least("lag", F.lit(YEAR + 1)).alias("lag")).agg(F.sum("n").alias("n"))
    in_time = F.sum(F.when(F.col("lag") <= F.col("age"), F.col("n")))
    return lags.withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(YEAR)))).groupBy("age").agg(
        (in_time / F.sum("n")).alias("share"))


def area_week_forecast(crime: DataFrame, start: datetime.date = datetime.date(2024, 10, 7),
                       weeks: int = 12) -> DataFrame:
    """Expected incidents per area and week from ``start``, a Monday, on, beside those that came.

    Learns only from what had occurred and been reported before ``start``.  An
    area's level is its weekly mean over the last 52 weeks, each week raised by the
    share of incidents that is still unreported at its age.  The season is how the
    five weeks around the same week of the year before compare with that year, over
    all areas together.
    """
    now = (start - FIRST_MONDAY).days // 7
    located = crime.where("area_id is not null").withColumn("week", week_of("date_occurred"))
    known = located.where((F.col("date_reported") < F.lit(start)) & (F.col("date_occurred") < F.lit(start)))
    areas = known.select("area_id").distinct()
    counts = known.where(F.col("week") >= now - YEAR - 2).groupBy("area_id", "week").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("age", F.least(now - F.col("week"), F.lit(YEAR)))
    final = materialize(counts.join(reported_shares(known, now), "age", "left").select(
        "area_id", "week", (F.col("n") / F.coalesce("share", F.lit(1.0))).alias("n")), "final_weekly_counts")

    level = final.where(F.col("week") >= now - YEAR).groupBy("area_id").agg((F.sum("n") / YEAR).alias("level"))
    year = level.agg(F.sum("level")).first()[0] or 1.0
    season = final.groupBy("week").agg(F.sum("n").alias("n")).withColumn(
        "week", F.explode(F.sequence(F.col("week") + YEAR - 2, F.col("week") + YEAR + 2))).groupBy("week").agg(
        (F.sum("n") / 5 / year).alias("season"))

    came = located.where(F.col("week").between(now, now + weeks - 1)).groupBy("area_id", "week").agg(
        F.count(F.lit(1)).alias("actual"))
    ahead = areas.withColumn("week", F.explode(F.sequence(F.lit(now), F.lit(now + weeks - 1))))
    return ahead.join(season, "week", "left").join(level, "area_id", "left").join(came, ["area_id", "week"], "left").select(
        "area_id", monday_of("week").alias("week_start"), F.coalesce("actual", F.lit(0)).alias("actual"),
        F.coalesce(F.col("level") * F.col("season"), F.lit(0.0)).alias("predicted"))
