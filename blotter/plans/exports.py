"""The daily job on complete CSV exports: one run per export, all onto one lasting store.

A run reads the export's lines by the headers of their files, gives each line one
fate, and adds the cases the store does not have.  What it writes for the day
(quarantine, fates and new star rows) counts only once the whole batch is listed, so
a stopped run leaves nothing behind and is simply run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD, keys_present
from blotter.plans.cleaning import drop_reason
from blotter.plans.feed import apply_clean, clean_days
from blotter.plans.pipeline import export_reports
from blotter.plans.published import PublishedTables
from blotter.plans.star import stage_star
from blotter.plans.store import StarStore
from blotter.schemas import RAW_COLUMNS, STAR_TABLES
from blotter.session import materialize
from blotter.sources.lines import parse_export_lines

FATES = ["skipped", "unreadable", "missing_required", "bad_date", "known_case", "repeated_case", "stored"]
FATES_SCHEMA = ", ".join(["export_date date", "line_count long", *[f"{fate} long" for fate in FATES]])

CHANGES_SCHEMA = "export_date date, table_name string, row_count long, added long, removed long"


def export_position() -> F.Column:
    """(file, line) of an export's line as one ascending number, above those of all earlier days."""
    day = F.datediff("export_date", F.lit("1970-01-01").cast("date")).cast("long")
    return F.shiftleft(day, 48) + F.shiftleft(F.col("file_rank").cast("long"), 32) + F.col("line_no")


def read_export(lines: DataFrame) -> DataFrame:
    """The parsed lines of exports with their position and ``fate``; readable, complete lines have none yet."""
    fate = (F.when(F.col("kind") != "data", "skipped").when(F.col("reason").isNotNull(), "unreadable")
            .otherwise(drop_reason()))
    return parse_export_lines(lines).withColumn("fate", fate).withColumn(ORD, export_position())


def clean_export(read: DataFrame) -> DataFrame:
    """The clean rows of parsed exports with their day and position, written once."""
    rows = read.where("fate is null").select(*RAW_COLUMNS, F.col("export_date").alias("feed_date"), ORD)
    return materialize(clean_days(rows), "export-clean")


def publish_exports(published: PublishedTables, lines: DataFrame) -> DataFrame:
    """Replace the eight staged tables with each export in turn, then tell what every publication changed.

    Exports published before are left out.  Returns export_date, table_name, row_count,
    and the rows added and removed since the publication before.
    """
    done = {v["label"] for v in published.versions()}
    days = lines.select("export_date").where("export_date is not null").distinct().orderBy("export_date").collect()
    for day in [d for d, in days if str(d) not in done]:
        read = materialize(read_export(lines.where(F.col("export_date") == F.lit(day))), "export-lines")
        published.publish(stage_star(clean_export(read)), str(day))
    versions = published.versions()
    changes = [table_changes(published, name, before, now) for before, now in zip([None, *versions], versions)
               for name in STAR_TABLES]
    return reduce(DataFrame.unionByName, changes) if changes else published.spark.createDataFrame([], CHANGES_SCHEMA)


def table_changes(published: PublishedTables, name: str, before, now) -> DataFrame:
    """One row: how many rows a publication's table has, and how many came and went since ``before``.

    Ids of victims and places are numbered anew each time, so rows are compared by what they stand for.
    """
    def rows(version, side: int) -> DataFrame:
        table = published.table(name, version["folder"])
        if name == "crime":
            for other in ("victim", "location"):
                table = table.join(published.table(other, version["folder"]), f"{other}_id", "left")
        return table.drop("victim_id", "location_id").withColumn("_side", F.lit(side))

    both = rows(now, 1).unionByName(rows(before, -1)) if before else rows(now, 1)
    equal = both.groupBy(*[c for c in both.columns if c != "_side"]).agg(
        F.sum("_side").alias("_more"), F.count_if(F.col("_side") == 1).alias("_now"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return equal.agg(total("_now").alias("row_count"), total(F.greatest("_more", F.lit(0))).alias("added"),
                     total(F.greatest(-F.col("_more"), F.lit(0))).alias("removed")).select(
        F.lit(now["label"]).cast("date").alias("export_date"), F.lit(name).alias("table_name"),
        "row_count", "added", "removed")


class ExportRuns:
    """The lasting outputs of the daily job under one folder.

    ``store`` holds the loaded star, ``staged`` the eight staged tables of the last
    export, and ``reports/<day>`` the five reports as CSV after each run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = StarStore(spark, f"{self.root}/store")
        self.staged = PublishedTables(spark, f"{self.root}/staged")

    def run(self, lines: DataFrame, day) -> None:
        """Run the job for the export of ``day``, unless it was loaded before."""
        loaded = self.store.loaded_days()
        if day not in loaded:
            self._load(lines.where(F.col("export_date") == F.lit(day)), day)
            loaded.append(day)
        # A run stopped between loading and reporting still owes its reports.
        reports = f"{self.root}/reports/{day}"
        place = self.spark._jvm.org.apache.hadoop.fs.Path(f"{reports}/done/_SUCCESS")
        if day == loaded[-1] and not place.getFileSystem(
                self.spark._jsc.hadoopConfiguration()).exists(place):
            export_reports(self.store.tables(), reports).write.mode("overwrite").parquet(f"{reports}/done")

    def _load(self, lines: DataFrame, day) -> None:
        read = materialize(read_export(lines), "export-lines")
        clean = clean_export(read)
        self.staged.publish(stage_star(clean), str(day))
        stored = self.store.tables()
        new = apply_clean(stored, clean)
        new["crime"] = materialize(new["crime"], "export-crime")
        known = keys_present(stored["crime"], clean, ["case_number"])
        usable = clean.join(known.withColumn("known", F.lit("known_case")), "case_number", "left").select(
            F.coalesce("known", F.lit("repeated_case")).alias("fate"))
        counts = dict(read.where("fate is not null").select("fate").unionByName(usable).groupBy("fate").count().collect())
        counts["stored"] = new["crime"].count()
        total = sum(counts.values()) - counts["stored"]
        counts["repeated_case"] = counts.get("repeated_case", 0) - counts["stored"]
        new["fates"] = self.spark.createDataFrame([(day, total, *[counts.get(fate, 0) for fate in FATES])], FATES_SCHEMA)
        new["quarantine"] = read.where("fate in ('unreadable', 'missing_required', 'bad_date')").select(
            "export_date", "file_name", "line_no", F.coalesce("reason", "fate").alias("reason"), "line")
        self.store.add_star(new, [day])

    def run_all(self, lines: DataFrame) -> DataFrame:
        """Run every export in order; how many lines of each had which fate, over all runs so far."""
        for (day,) in lines.select("export_date").where("export_date is not null").distinct().orderBy("export_date").collect():
            self.run(lines, day)
        if not self.store.exists():
            return self.spark.createDataFrame([], FATES_SCHEMA)
        return self.store.table("fates")
