"""The daily job in one go, and the export of the five reports.

``run_daily`` reads the raw extract, cleans it, builds and loads the star,
logs rejects and runs the reports, writing every output under one folder; a
failed step raises and stops the run.  Outputs are replaced on every run, so
running it again on the same input gives the same outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import reports
from blotter.plans.build import StarBuild
from blotter.plans.star import drop_internal
from blotter.schemas import CLEAN_COLUMNS, FACT_COLUMNS, LOOKUPS, star_schema
from blotter.session import release_work, work_mark
from blotter.sources.csv_files import read_csv, write_csv, write_star_csv
from blotter.sources.jdbc import load_star_jdbc


def export_reports(star: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each report as a header CSV folder under ``out_dir``; returns (report_name, row_count).

    Row counts are read back from the written files.  The first failing report
    raises, and nothing after it is written.
    """
    spark = next(iter(star.values())).sparkSession
    counts = []
    for name in reports.REPORT_NAMES:
        df = reports.REPORTS[name](star)
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        back = read_csv(spark, path, df.schema)
        counts.append((name, back.count()))
    return spark.createDataFrame(counts, "report_name string, row_count long")


def _write(df: DataFrame, path: str) -> int:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def run_daily(spark: SparkSession, raw_path: str, out_dir: str,
              jdbc_url: str | None = None, jdbc_properties: dict[str, str] | None = None,
              star_csv_dir: str | None = None) -> DataFrame:
    """Run clean, dimensions, lookups, stage, load, rejects and the five reports.

    Every output is written under ``out_dir`` as Parquet; with ``star_csv_dir``
    the eight staged tables are also written there as ``normalized_<table>``
    header CSV folders; with ``jdbc_url`` the loaded star is also loaded into
    that database.  Returns (output_name, row_count) for every written output.
    The intermediate tables the run writes to the work folder are removed once
    every output is written.
    """
    out = out_dir.rstrip("/")
    mark = work_mark(spark)
    build = StarBuild(spark, raw_path)
    written: list[tuple[str, int]] = []
    written.append(("clean", _write(build.clean.select(*CLEAN_COLUMNS), f"{out}/clean")))
    written.append(("quarantine", _write(drop_internal(build.quarantine), f"{out}/quarantine")))
    build.write_facts()
    loaded = build.loaded
    for name in ["victim", "location"] + [n for n, _, _ in LOOKUPS]:
        written.append((name, _write(drop_internal(loaded[name]), f"{out}/{name}")))
    written.append(("staged_crime", _write(drop_internal(build.staged["crime"]), f"{out}/staged_crime")))
    if star_csv_dir:
        staged = {name: drop_internal(t) for name, t in build.staged.items()}
        for name, path in write_star_csv(staged, star_csv_dir, prefix="normalized_").items():
            written.append((f"normalized_{name}", read_csv(spark, path, star_schema(name)).count()))
    written.append(("crime", _write(loaded["crime"].select(*FACT_COLUMNS), f"{out}/crime")))
    written.append(("rejects", _write(build.rejects, f"{out}/rejects")))
    for name in reports.REPORT_NAMES:
        written.append((name, _write(reports.REPORTS[name](loaded), f"{out}/reports/{name}")))
    if jdbc_url:
        load_star_jdbc(spark, loaded, jdbc_url, jdbc_properties or {})
    # The intermediate tables of this run are all written out by now.
    release_work(spark, mark)
    return spark.createDataFrame(written, "output_name string, row_count long")


__all__ = ["export_reports", "run_daily", "F"]
