"""Job entry points: each takes a session and a folder of input tables.

Every job reads the tables it needs from ``data_dir`` (``<name>.parquet``) and
returns a DataFrame; nothing is collected.  Jobs that share the clean extract
or the star reuse one staged build per session (see ``plans.build``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import streaming as _st
from blotter.functions.classify import classify_values
from blotter.operators.ordering import ORD, attach_keys, positions_among, rows_with_keys
from blotter.plans import analyses as _an
from blotter.plans import approx as _ap
from blotter.plans import feed as _feed
from blotter.plans import models as _md
from blotter.plans import patterns as _pt
from blotter.plans import pipeline as _pl
from blotter.plans import quality as _qa
from blotter.plans import reports
from blotter.plans import weekly as _wk
from blotter.plans.addresses import clean_addresses as _clean_addresses
from blotter.plans.build import star_build
from blotter.plans.cleaning import clean_before_imputation
from blotter.plans.star import drop_internal, lookup_dimensions_long, wide_from_star
from blotter.plans.exports import ExportRuns, publish_exports
from blotter.plans.history import CaseHistory
from blotter.plans.published import PublishedTables
from blotter.plans.snapshot import CaseSnapshot
from blotter.plans.store import StarStore
from blotter.plans.sync import SyncedIncidents
from blotter.schemas import CLEAN_COLUMNS, EXPORT_HEADERS, FACT_COLUMNS, LOCATION_KEYS, RAW_COLUMNS, WIDE_COLUMNS
from blotter.session import work_path
from blotter.sources import csv_files as _csv
from blotter.sources import lines as _lines
from blotter.sources.jdbc import load_star_jdbc, read_table
from blotter.sources.tables import read_export_lines, read_report_feed, read_report_lines, read_written, table_path
from blotter.streaming import feed_streams as _fs


# ---- cleaning -------------------------------------------------------------

def clean_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-column clean incident table, one row per kept raw row."""
    return star_build(spark, data_dir).clean.select(*CLEAN_COLUMNS)


def quarantine_bad_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, with the reason."""
    return drop_internal(star_build(spark, data_dir).quarantine)


# ---- star schema ----------------------------------------------------------

def dim_victim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim profiles numbered 1..n by first appearance."""
    return drop_internal(star_build(spark, data_dir).victim)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location triples numbered 1..n by first appearance."""
    return drop_internal(star_build(spark, data_dir).location)


def lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five staged code-to-label lookups, with the 1-based clean-row position of each pair's first row."""
    b = star_build(spark, data_dir)
    long = lookup_dimensions_long(b.lookups)
    ranked = positions_among(b.clean, long, out="first_seen")
    return ranked.select("dimension", "code", "label", F.col("first_seen").cast("long"))


def stage_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged fact table (the eight staged tables are written by the build)."""
    return drop_internal(star_build(spark, data_dir).staged["crime"])


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded crime table: one row per case number, orphans skipped."""
    return star_build(spark, data_dir).loaded["crime"].select(*FACT_COLUMNS)


def star_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged row the load did not store, and stored rows with oversize or null text."""
    return star_build(spark, data_dir).rejects


def denormalize_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-column wide analysis table."""
    return star_build(spark, data_dir).wide.select(*WIDE_COLUMNS)


def first_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` wide rows by first appearance in file order; location ids are looked up for these alone."""
    b = star_build(spark, data_dir)
    order = [F.asc_nulls_last(c) for c in (
        ORD, "_ord_crime_code", "_ord_premise", "_ord_weapon", "_ord_status", "_ord_area")]
    cols = ["case_number", "date_reported", "date_occurred", "time_occurred", "area_id",
            "area_name", "crime_code", "crime_code_description", "victim_id", "location_id"]
    first = b.wide.orderBy(*order).limit(n).drop("location_id")
    places = rows_with_keys(b.location, first, LOCATION_KEYS)
    return attach_keys(first, places, LOCATION_KEYS, "location_id").orderBy(*order).select(*cols)


# ---- reports on the loaded store -----------------------------------------

def most_common_crimes_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_common_crimes_by_area(star_build(spark, data_dir).loaded)


def time_of_day_vs_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_of_day_vs_crime_types(star_build(spark, data_dir).loaded)


def victim_age_gender_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.victim_age_gender_variation(star_build(spark, data_dir).loaded)


def weapon_usage_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weapon_usage_trends(star_build(spark, data_dir).loaded)


def reporting_vs_occurrence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reporting_vs_occurrence_patterns(star_build(spark, data_dir).loaded)


# ---- analyses of the wide table ------------------------------------------


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_build(spark, data_dir).wide


def _wide_cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_build(spark, data_dir).wide_with_category()


def area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.area_counts(_wide(spark, data_dir))


def frequent_types(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    return _an.frequent_types(_wide(spark, data_dir), threshold)


def infrequent_types(spark: SparkSession, data_dir: str, threshold: int = 1000) -> DataFrame:
    return _an.infrequent_types(_wide(spark, data_dir), threshold)


def top_types_by_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.top_types_by_top_areas(_wide(spark, data_dir))


def common_type_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.common_type_hotspots(_wide(spark, data_dir))


def hour_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.hour_by_type(_wide(spark, data_dir))


def mean_age_by_type_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.mean_age_by_type_sex(_wide(spark, data_dir))


def mean_age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.mean_age_distribution(_wide(spark, data_dir))


def sex_by_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.sex_by_top_types(_wide(spark, data_dir))


def unarmed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.unarmed_by_year(_wide(spark, data_dir))


def weapon_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.weapon_catalog(_wide(spark, data_dir))


def top_weapons_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.top_weapons_per_year(_wide(spark, data_dir))


def weapon_type_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.weapon_type_trends(_wide(spark, data_dir))


def top_weapons_by_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.top_weapons_by_year_pivot(_wide(spark, data_dir))


def delay_band_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.delay_band_leaders(_wide(spark, data_dir))


def delay_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.delay_by_year_month(_wide(spark, data_dir))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.delay_distribution(_wide(spark, data_dir))


def delay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.delay_density(_wide(spark, data_dir))


def mean_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density, per victim sex, of the mean victim ages of the offence types."""
    return _an.mean_age_density(_wide(spark, data_dir))


def reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per occurrence month with the share of them expected to be reported by now."""
    return _an.reporting_completeness(star_build(spark, data_dir).loaded["crime"])


def delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.delay_summary(_wide(spark, data_dir))


def monthly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.monthly_counts_by_area(_wide(spark, data_dir))


def top_categories_by_top_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.top_categories_by_top_areas(_wide_cat(spark, data_dir))


def hour_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.hour_by_category(_wide_cat(spark, data_dir))


def age_box_by_category_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.age_box_by_category_sex(_wide_cat(spark, data_dir))


def weapon_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.weapon_category_trends(_wide_cat(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _an.category_counts(_wide_cat(spark, data_dir))


def clearance_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and arrests per area, offence category and occurrence year."""
    return _an.clearance_by_area(star_build(spark, data_dir).incidents())


def victim_descent_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per victim descent and offence category, with the category's share of the descent."""
    return _an.victim_descent_by_category(star_build(spark, data_dir).incidents())


def area_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and year, with the change from the area's previous year."""
    return _an.area_yearly_change(star_build(spark, data_dir).incidents())


def premise_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premise and offence category, with the category's share of the premise."""
    return _an.premise_category_counts(star_build(spark, data_dir).incidents())


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly incidents of the street texts where incidents recur in at least three years."""
    return _an.repeat_locations(star_build(spark, data_dir).loaded)


def classify_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every distinct offence description in the raw extract."""
    b = star_build(spark, data_dir)
    descs = b.raw.where(F.col("crm_cd_desc").isNotNull()).select(F.col("crm_cd_desc").alias("description"))
    return classify_values(descs, "description", b.rules)


# ---- raw-data quality -------------------------------------------------------

def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_build(spark, data_dir).raw.drop(ORD)


def duplicate_case_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _qa.duplicate_case_conflicts(_raw(spark, data_dir))


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _qa.label_conflicts(_raw(spark, data_dir))


def location_coordinate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _qa.location_coordinate_conflicts(_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _qa.raw_column_profile(_raw(spark, data_dir))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _qa.validation_summary(_raw(spark, data_dir))


def star_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, distinct and null counts per column of each staged star table."""
    staged = star_build(spark, data_dir).staged
    parts = [_qa.column_profile(drop_internal(staged[name]), name, lengths=False)
             for name in ["crime", "victim", "location", "crime_code", "premise", "weapon", "status", "area"]]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "column_name", "column_position", "row_count", "distinct_count", "null_count")


# ---- delivery feed ------------------------------------------------------------


def _feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_report_feed(spark, table_path(data_dir, "report_feed"))


def feed_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery day: lines, new cases, exact repeats and amendments."""
    return _feed.feed_day_summary(_feed_rows(spark, data_dir), _raw(spark, data_dir))


def current_case_snapshot(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """The latest raw version of every case across the extract and the feed.

    The snapshot is kept under ``store_root`` (a new work folder by default); days it has are not applied again.
    """
    snapshot = CaseSnapshot(spark, store_root or work_path(spark, "snapshot"))
    if not snapshot.exists():
        snapshot.initialize(star_build(spark, data_dir).raw)
    snapshot.apply_feed(_feed_rows(spark, data_dir))
    return snapshot.current()


def incremental_feed_load(spark: SparkSession, data_dir: str, store_root: str | None = None,
                          days_per_batch: int | None = None) -> DataFrame:
    """Load the full extract, then apply the delivery days in order; the final crime table.

    The store lives under ``store_root`` (a new work folder by default).  With
    ``days_per_batch`` None all pending days are one batch; smaller batches give the
    same rows and leave less to repeat after a stop, but cost more jobs.
    """
    store = StarStore(spark, store_root or work_path(spark, "store"))
    if not store.exists():
        store.initialize(star_build(spark, data_dir).loaded)
    store.load_feed(_feed_rows(spark, data_dir), days_per_batch)
    return store.table("crime").select(*FACT_COLUMNS)


def case_history(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every state each case went through, with its days of validity and the columns that changed.

    The history is kept under ``store_root`` (a new work folder by default); days it has are not applied again.
    """
    history = CaseHistory(spark, store_root or work_path(spark, "history"))
    if not history.exists():
        history.initialize(star_build(spark, data_dir).raw)
    history.apply_feed(_feed_rows(spark, data_dir))
    return history.intervals()


# ---- complete exports, day after day ------------------------------------------------


def daily_run_from_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the daily job on every complete CSV export in turn; the fate of each export's lines.

    Store, staged tables and reports are kept under ``root`` (a new work folder by
    default); an export loaded before is not loaded again.
    """
    lines = read_export_lines(spark, table_path(data_dir, "export_lines"))
    return ExportRuns(spark, root or work_path(spark, "exports")).run_all(lines)


def sync_with_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One incident table in step with every complete CSV export: corrected, withdrawn and returned cases.

    The table is kept under ``root`` (a new work folder by default); an export applied before is not applied again.
    """
    lines = read_export_lines(spark, table_path(data_dir, "export_lines"))
    return SyncedIncidents(spark, root or work_path(spark, "synced")).apply_all(lines)


def publish_staged_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the eight staged tables with every complete CSV export in turn; what each publication changed.

    The tables are published under ``root`` (a new work folder by default); readers find
    one whole export there at any time.
    """
    lines = read_export_lines(spark, table_path(data_dir, "export_lines"))
    return publish_exports(PublishedTables(spark, root or work_path(spark, "published")), lines)


# ---- streaming over the delivery feed -------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = work_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows cleaning would drop, written by a streaming job and read back."""
    out, ck = _stream_dirs(spark, "stream_quarantine")
    stream = _st.read_feed_stream(spark, table_path(data_dir, "report_feed"))
    _fs.run_available(_st.quarantine_feed_stream(stream, out, ck))
    return read_written(spark, out, _fs.QUARANTINE_SCHEMA)


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered reports with their lag, split into a timely and a late table; both read back."""
    out, ck = _stream_dirs(spark, "stream_late")
    stream = _st.read_feed_stream(spark, table_path(data_dir, "report_feed"))
    _fs.run_available(_st.late_reports_stream(stream, f"{out}/timely", f"{out}/late", ck))
    timely, late = (read_written(spark, f"{out}/{part}", _fs.LATE_SCHEMA) for part in ("timely", "late"))
    return timely.unionByName(late)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First feed row of every case absent from the extract, ingested by a streaming job."""
    out, ck = _stream_dirs(spark, "stream_ingest")
    stream = _st.read_feed_stream(spark, table_path(data_dir, "report_feed"))
    extract = _st.read_extract_stream(spark, table_path(data_dir, "crime_reports"))
    _fs.run_available(_st.feed_ingest_stream(stream, extract, out, ck))
    return _fs.ingested_cases(spark, out)


def stream_daily_area_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct cases per arrival day and area, kept by a stateful streaming job."""
    out, ck = _stream_dirs(spark, "stream_area_counts")
    stream = _st.read_feed_stream(spark, table_path(data_dir, "report_feed"))
    _fs.run_available(_st.daily_area_counts_stream(stream, out, ck))
    return _fs.daily_area_counts(spark, out)


def stream_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per area and status before the deliveries and now, kept by a stateful streaming job."""
    out, ck = _stream_dirs(spark, "stream_status")
    stream = _st.read_feed_stream(spark, table_path(data_dir, "report_feed"))
    _fs.run_available(_st.case_status_stream(stream, out, ck))
    return _fs.status_board(star_build(spark, data_dir).raw, out)


# ---- approximate answers, patterns and models ------------------------------------


def approx_distinct_locations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ap.approx_distinct_locations_by_area(_wide(spark, data_dir))


def approx_delay_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ap.approx_delay_quantiles_by_type(_wide(spark, data_dir))


def approx_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ap.approx_top_locations(_wide(spark, data_dir))


def sampled_category_shares(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return _ap.sampled_category_shares(_wide_cat(spark, data_dir), 0.01, seed)


def offence_code_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pt.offence_code_components(_raw(spark, data_dir))


def location_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pt.location_hotspot_clusters(star_build(spark, data_dir).clean)


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents that follow an earlier one of the same offence within 200 metres and 14 days."""
    return _pt.near_repeats(star_build(spark, data_dir).loaded)


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident with one clean address and the point most incidents there have."""
    return _clean_addresses(star_build(spark, data_dir).loaded)


def weekly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which an offence rose far above its level of the year before in an area."""
    return _wk.weekly_spikes(star_build(spark, data_dir).loaded["crime"])


def area_week_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected and actual incidents of every area in the twelve weeks from 7 October 2024."""
    return _wk.area_week_forecast(star_build(spark, data_dir).loaded["crime"])


def weapon_use_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _md.weapon_use_model(star_build(spark, data_dir).clean)


def age_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _md.age_imputation_model(clean_before_imputation(star_build(spark, data_dir).raw))


# ---- files, databases and the daily run ---------------------------------------------


def parse_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw rows parsed from CSV export lines; unreadable lines are written to quarantine."""
    return _lines.parse_report_lines(read_report_lines(spark, table_path(data_dir, "report_lines")))[0]


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five reports on the loaded store, written as header CSV folders; row counts read back."""
    return _pl.export_reports(star_build(spark, data_dir).loaded, out_dir or work_path(spark, "reports"))


def star_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension written as header CSV and read back with its schema."""
    loc = dim_location(spark, data_dir)
    path = work_path(spark, "location_csv")
    _csv.write_csv(loc, path)
    return _csv.read_csv(spark, path, loc.schema)


def extract_csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full extract written as CSV files under the export's column titles, and read back by those titles."""
    folder = out_dir or work_path(spark, "extract_csv")
    raw = star_build(spark, data_dir).raw
    _csv.write_csv(raw.select(*[F.col(name).alias(title) for title, name in zip(EXPORT_HEADERS, RAW_COLUMNS)]), folder)
    return _csv.read_raw_csv(spark, folder, multi_line=True).select(*RAW_COLUMNS)


def wide_table_from_saved_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the staged star as eight CSV tables and build the wide analysis table from those files alone."""
    folder = out_dir or work_path(spark, "star_csv")
    _csv.write_star_csv(star_build(spark, data_dir).staged, folder)
    return wide_from_star(_csv.read_star_csv(spark, folder))


def relational_store_load(spark: SparkSession, data_dir: str, url: str | None = None,
                          properties: dict[str, str] | None = None) -> DataFrame:
    """Load the star into a relational database and read the crime table back.

    Without ``url`` an embedded Derby database is created in the work folder;
    it is only reachable from this process, so it suits single-machine runs.
    """
    if url is None:
        root = work_path(spark, "derby").replace("file:", "")
        url = f"jdbc:derby:{root};create=true"
        properties = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    props = properties or {}
    load_star_jdbc(spark, star_build(spark, data_dir).loaded, url, props)
    crime = read_table(spark, url, "crime", props)
    return crime.select(*[F.col(c.upper()).alias(c) for c in FACT_COLUMNS])


def daily_etl_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole daily job on the raw extract; one row per written output with its row count."""
    return _pl.run_daily(spark, table_path(data_dir, "crime_reports"), out_dir or work_path(spark, "daily"))


# ---- all analyses in one run ---------------------------------------------------------

ANALYSES = (
    frequent_types, infrequent_types, area_counts, top_types_by_top_areas, common_type_hotspots, hour_by_type,
    mean_age_by_type_sex, mean_age_distribution, mean_age_density, sex_by_top_types, unarmed_by_year, weapon_catalog,
    top_weapons_per_year, weapon_type_trends, top_weapons_by_year_pivot, delay_band_leaders, delay_by_year_month,
    top_categories_by_top_areas, hour_by_category, age_box_by_category_sex, delay_distribution, delay_density,
    delay_summary, weapon_category_trends,
)


def notebook_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every analysis written as a table under its name, all at once; the rows read back from each.

    The tables are published under ``root`` (a new work folder by default).  An analysis
    that fails ends the run and leaves the tables of the run before in place.
    """
    published = PublishedTables(spark, root or work_path(spark, "analyses"))
    published.publish({job.__name__: job(spark, data_dir) for job in ANALYSES}, data_dir)
    folder = published.versions()[-1]["folder"]
    return reduce(DataFrame.unionByName, [
        published.table(job.__name__, folder).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(job.__name__).alias("analysis_name"), "row_count") for job in ANALYSES])
