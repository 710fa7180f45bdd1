"""Staged builds of the star, shared by the jobs of one session.

Each stage is written once to the shared work folder and read back, so later
jobs start from finished tables: the clean extract, the staged star and the
loaded star.  A build is keyed by the input folder; within one session every
job reuses it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.classify import classify_values
from blotter.operators.ordering import ORD
from blotter.plans.cleaning import clean_incidents, quarantine_bad_reports
from blotter.plans.star import (
    ATTACHED_KEYS,
    denormalize,
    dim_location,
    dim_victim,
    distinct_incidents,
    keyed_incidents,
    load_star,
    lookups_long,
    split_lookups,
    staged_fact,
)
from blotter.schemas import FACT_COLUMNS, LOCATION_KEYS, VICTIM_KEYS
from blotter.session import materialize
from blotter.sources.tables import read_crime_reports, read_offence_rules, table_path


class StarBuild:
    """Clean extract, staged star, loaded star and wide table for one raw extract."""

    def __init__(self, spark: SparkSession, raw_path: str, rules_path: str | None = None):
        self.spark = spark
        self.raw_path = raw_path
        self.rules_path = rules_path

    @cached_property
    def raw(self) -> DataFrame:
        return read_crime_reports(self.spark, self.raw_path)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean incidents with their file position, written once."""
        return materialize(clean_incidents(self.raw), "clean")

    @property
    def quarantine(self) -> DataFrame:
        return quarantine_bad_reports(self.raw)

    @cached_property
    def victim(self) -> DataFrame:
        return materialize(dim_victim(self.clean), "victim")

    @cached_property
    def location(self) -> DataFrame:
        return materialize(dim_location(self.clean), "location")

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        long = materialize(lookups_long(self.clean), "lookups")
        return split_lookups(long, dict(self.clean.dtypes))

    @cached_property
    def _incidents(self) -> tuple[DataFrame, DataFrame]:
        return distinct_incidents(self.clean)

    @cached_property
    def fact_natural(self) -> DataFrame:
        """The staged fact with its natural columns, read from the clean rows.

        It is not written: jobs that read no location ids shuffle no incidents for them.
        """
        once, again = self._incidents
        keyed = keyed_incidents(once.unionByName(again), self.victim, self.location, keep_place=False)
        return keyed.select(*FACT_COLUMNS, *VICTIM_KEYS, *LOCATION_KEYS, ORD)

    def write_facts(self) -> None:
        """Write the staged fact once, for runs that read its ids several times."""
        self.fact_natural = materialize(self.fact_natural, "staged_fact")

    @property
    def staged(self) -> dict[str, DataFrame]:
        """The eight staged tables, each with its first position ``_ord``."""
        out = {"crime": staged_fact(self.fact_natural), "victim": self.victim,
               "location": self.location}
        out.update(self.lookups)
        return out

    @cached_property
    def _loaded(self) -> tuple[dict[str, DataFrame], DataFrame]:
        # The fact's victim and location ids were looked up in these same dimensions.
        # Only cases that occur more than once among the clean rows can have several facts.
        tables, rejects = load_star(self.staged, keep=materialize, attached=ATTACHED_KEYS, several=self._incidents[1])
        return dict(tables), materialize(rejects, "rejects")

    @property
    def loaded(self) -> dict[str, DataFrame]:
        return self._loaded[0]

    @property
    def rejects(self) -> DataFrame:
        return self._loaded[1]

    @property
    def wide(self) -> DataFrame:
        """The wide analysis table (with ``_ord`` columns for ordering)."""
        return denormalize(self.fact_natural, self.lookups)

    @property
    def rules(self) -> DataFrame:
        if self.rules_path is None:
            raise ValueError("no offence rule table given")
        return read_offence_rules(self.spark, self.rules_path)

    def wide_with_category(self) -> DataFrame:
        """The wide table plus ``category``; null descriptions get 'Other'."""
        wide = self.wide
        cats = classify_values(self.lookups["crime_code"], "crime_code_description", self.rules)
        out = wide.join(cats, "crime_code_description", "left")
        return out.withColumn("category", F.coalesce(F.col("category"), F.lit("Other")))

    def incidents(self) -> DataFrame:
        """The loaded star as one row per stored case, with its labels, victim and ``category``."""
        star = self.loaded
        cats = classify_values(star["crime_code"], "crime_code_description", self.rules)
        labels = star["crime_code"].join(cats, "crime_code_description", "left")
        out = star["crime"].join(labels, "crime_code", "left")
        for table, key in (("premise", "premise_code"), ("weapon", "weapon_code"), ("status", "status"),
                           ("area", "area_id"), ("victim", "victim_id")):
            out = out.join(star[table], key, "left")
        return out.withColumn("category", F.coalesce("category", F.lit("Other")))


_BUILDS: dict[tuple[int, str], tuple[int, StarBuild]] = {}


def input_state(spark: SparkSession, paths: list[str]) -> int:
    """A number that changes when a file under ``paths`` is added, removed or rewritten."""
    conf, seen = spark._jsc.hadoopConfiguration(), []
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        system = place.getFileSystem(conf)
        if not system.exists(place):
            continue
        files = system.listFiles(place, True)
        while files.hasNext():
            f = files.next()
            seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hash(tuple(sorted(seen)))


def star_build(spark: SparkSession, data_dir: str) -> StarBuild:
    """The shared build for the tables in ``data_dir`` within this session, made anew when their files change."""
    key = (id(spark._jsparkSession), data_dir)
    paths = [table_path(data_dir, name) for name in ("crime_reports", "offence_rules")]
    state = input_state(spark, paths)
    known = _BUILDS.get(key)
    if known is None or known[0] != state:
        _BUILDS[key] = known = (state, StarBuild(spark, *paths))
    return known[1]


__all__ = ["StarBuild", "star_build", "ORD"]
