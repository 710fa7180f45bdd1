"""Delivery feed jobs: snapshot, day summary laws, incremental loading and the streams."""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.plans.reference_sql import STREAM_FEED_INGEST_SQL
from blotter.plans.feed import apply_feed, clean_feed_rows
from blotter.plans.store import StarStore
from blotter.plans.build import StarBuild
from blotter.schemas import RAW_COLUMNS
from blotter.sources.tables import read_report_feed, table_path
from blotter.streaming import feed_streams as fs
from tests.brute_force import read_rows
from tests.conftest import as_bag, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_keeps_last_version(spark, folder):
    sf001 = str(data_root() / folder)
    extract = read_rows(f"{sf001}/crime_reports.parquet")
    feed = sorted(read_rows(f"{sf001}/report_feed.parquet"), key=lambda r: (r["feed_date"], r["line_no"]))
    last, counts = {}, {}
    for r in extract:
        last[r["dr_no"]] = tuple(r[c] for c in RAW_COLUMNS) + ("extract", None, None)
        counts[r["dr_no"]] = counts.get(r["dr_no"], 0) + 1
    for r in feed:
        last[r["dr_no"]] = tuple(r[c] for c in RAW_COLUMNS) + ("feed", r["feed_date"], r["line_no"])
        counts[r["dr_no"]] = counts.get(r["dr_no"], 0) + 1
    expected = [v[:28] + (counts[k],) + v[28:] for k, v in last.items()]
    got = [tuple(r) for r in jobs.current_case_snapshot(spark, sf001).collect()]
    assert as_bag(got) == as_bag(expected)


def test_day_summary_laws(spark, sf01):
    rows = jobs.feed_day_summary(spark, sf01).collect()
    feed = read_rows(f"{sf01}/report_feed.parquet")
    extract_ids = {r["dr_no"] for r in read_rows(f"{sf01}/crime_reports.parquet")}
    assert sum(r.lines for r in rows) == len(feed)
    assert all(r.new_cases <= r.lines for r in rows)
    assert sum(r.new_cases for r in rows) == len({r["dr_no"] for r in feed} - extract_ids)


def _store(spark, data_dir):
    store = StarStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    store.initialize(StarBuild(spark, table_path(data_dir, "crime_reports")).loaded)
    return store


def test_incremental_load_day_by_day_equals_one_batch(spark, sf001):
    all_feed = read_report_feed(spark, table_path(sf001, "report_feed"))
    first_days = [r[0] for r in all_feed.select("feed_date").distinct().orderBy("feed_date").limit(6).collect()]
    feed = all_feed.where(F.col("feed_date").isin(first_days))
    daily = _store(spark, sf001)
    days = daily.load_feed(feed, days_per_batch=1)
    assert daily.loaded_days() == days == first_days
    at_once = _store(spark, sf001)
    at_once.load_feed(feed, days_per_batch=None)
    for table in ["crime", "victim", "location", "crime_code", "weapon"]:
        a = as_bag(tuple(r) for r in daily.table(table).drop("_ord").collect())
        b = as_bag(tuple(r) for r in at_once.table(table).drop("_ord").collect())
        assert a == b, table
    crime = daily.table("crime")
    assert crime.count() == crime.select("case_number").distinct().count()
    victims = [r[0] for r in daily.table("victim").select("victim_id").collect()]
    assert sorted(victims) == list(range(1, len(victims) + 1))


def test_incremental_load_resumes_and_reruns_change_nothing(spark, sf001):
    feed = read_report_feed(spark, table_path(sf001, "report_feed"))
    store = _store(spark, sf001)
    days = [r[0] for r in feed.select("feed_date").distinct().orderBy("feed_date").collect()]
    store.load_batch(feed.where(F.col("feed_date").isin(days[:3])), days[:3])
    before = as_bag(tuple(r) for r in store.table("crime").collect())
    store.load_batch(feed.where(F.col("feed_date").isin(days[:3])), days[:3])
    assert as_bag(tuple(r) for r in store.table("crime").collect()) == before
    resumed = store.load_feed(feed, days_per_batch=None)
    assert resumed == days[3:]
    full = _store(spark, sf001)
    full.load_feed(feed, days_per_batch=None)
    assert as_bag(tuple(r) for r in store.table("crime").drop("_ord").collect()) == \
        as_bag(tuple(r) for r in full.table("crime").drop("_ord").collect())


def test_store_resumes_after_a_stop_at_any_table(spark, sf001, monkeypatch):
    """A two-day batch that stops while writing, then the days one by one: as if it had never stopped."""
    feed = read_report_feed(spark, table_path(sf001, "report_feed"))
    days = [r[0] for r in feed.select("feed_date").distinct().orderBy("feed_date").limit(2).collect()]
    two = feed.where(F.col("feed_date").isin(days))
    whole = _store(spark, sf001)
    whole.load_feed(two)
    store = _store(spark, sf001)

    def stop(*_):
        raise RuntimeError("stopped")

    new = apply_feed(store.tables(), two)
    with pytest.raises(KeyError):  # the facts are missing, so the batch stops after its seven dimensions
        store._add({name: table for name, table in new.items() if name != "crime"}, days)
    with monkeypatch.context() as patch:  # stops after the last table, before the batch is listed
        patch.setattr(type(spark), "createDataFrame", stop)
        with pytest.raises(RuntimeError):
            store._add(new, days)
    assert store.loaded_days() == []
    assert store.load_feed(two) == days
    for table in ["crime", "victim", "location", "crime_code", "weapon"]:
        assert as_bag(tuple(r) for r in store.table(table).collect()) == \
            as_bag(tuple(r) for r in whole.table(table).collect()), table
    # First rows of new cases, by an independent reading of the cleaned days.
    known = {r[0] for r in jobs.load_star_schema(spark, sf001).select("case_number").collect()}
    added = {r[0] for r in store.table("crime").select("case_number").collect()} - known
    delivered = {r[0] for r in clean_feed_rows(two).select("case_number").collect()}
    assert added == delivered - known


def test_streams_without_a_new_case_give_no_rows(spark, sf001, tmp_path):
    feed = pq.read_table(f"{sf001}/report_feed.parquet")
    pq.write_table(feed.slice(0, 0), tmp_path / "report_feed.parquet")
    for name in ("crime_reports", "offence_rules"):
        pq.write_table(pq.read_table(f"{sf001}/{name}.parquet"), tmp_path / f"{name}.parquet")
    for job in (jobs.stream_feed_ingest, jobs.stream_daily_area_counts, jobs.stream_late_reports,
                jobs.stream_quarantine_feed):
        empty, full = job(spark, str(tmp_path)), job(spark, sf001)
        assert empty.count() == 0 and empty.dtypes == full.dtypes


def _split_feed_by_day(sf_dir: str) -> str:
    """Copy the feed into one file per delivery day, so a stream sees several files."""
    folder = tempfile.mkdtemp(prefix="feed-days-", dir="/tmp")
    table = pq.read_table(f"{sf_dir}/report_feed.parquet")
    days = sorted(set(table.column("feed_date").to_pylist()))
    import pyarrow.compute as pc

    for i, d in enumerate(days):
        pq.write_table(table.filter(pc.equal(table.column("feed_date"), d)), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_ingest_stream_independent_of_batches_and_restart(spark, sf001):
    folder = _split_feed_by_day(sf001)
    known = fs.read_extract_stream(spark, table_path(sf001, "crime_reports"))
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp") + "/out"
    ck = out + "-ck"
    # First run sees a few files, second run (restart from checkpoint) the rest.
    first = fs.read_feed_stream(spark, folder, max_files_per_trigger=2)
    q = fs.feed_ingest_stream(first, known, out, ck).trigger(processingTime="0 seconds").start()
    q.processAllAvailable()
    q.stop()
    second = fs.read_feed_stream(spark, folder, max_files_per_trigger=5)
    fs.run_available(fs.feed_ingest_stream(second, known, out, ck))
    got = [tuple(r) for r in fs.ingested_cases(spark, out).collect()]
    _, expected = duck(sf001, STREAM_FEED_INGEST_SQL)
    assert as_bag(got) == as_bag(expected)


def test_ingest_reads_the_extract_once_and_follows_what_it_gains(spark, sf001, tmp_path):
    """A later delivery reads no case of the extract again; a case that the extract gains is no new case any more."""
    feed, extract = (pq.read_table(f"{sf001}/{name}.parquet") for name in ("report_feed", "crime_reports"))
    days = sorted(set(feed.column("feed_date").to_pylist()))
    half = feed.column("feed_date").to_pandas() <= days[len(days) // 2]
    for name in ("feed", "extract"):
        (tmp_path / name).mkdir()
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def deliver() -> int:
        """Run what is new; returns the number of rows read."""
        query = fs.feed_ingest_stream(fs.read_feed_stream(spark, str(tmp_path / "feed")),
                                      fs.read_extract_stream(spark, str(tmp_path / "extract")), out, ck)
        query = query.trigger(availableNow=True).start()
        query.awaitTermination()
        return sum(p["numInputRows"] for p in query.recentProgress)

    pq.write_table(extract, tmp_path / "extract" / "a.parquet")
    pq.write_table(feed.filter(half.to_numpy()), tmp_path / "feed" / "a.parquet")
    assert deliver() == len(extract) + half.sum()
    pq.write_table(feed.filter(~half.to_numpy()), tmp_path / "feed" / "b.parquet")
    assert deliver() == (~half).sum()
    new = {r.dr_no for r in fs.ingested_cases(spark, out).collect()}
    assert new == set(feed.column("dr_no").to_pylist()) - set(extract.column("dr_no").to_pylist())
    gained = min(new)
    rows = feed.filter([no == gained for no in feed.column("dr_no").to_pylist()])
    pq.write_table(rows.select(RAW_COLUMNS).slice(0, 1), tmp_path / "extract" / "b.parquet")
    assert deliver() == 1
    assert {r.dr_no for r in fs.ingested_cases(spark, out).collect()} == new - {gained}


def test_area_count_stream_independent_of_batches(spark, sf001):
    folder = _split_feed_by_day(sf001)
    out = tempfile.mkdtemp(prefix="counts-", dir="/tmp") + "/out"
    stream = fs.read_feed_stream(spark, folder, max_files_per_trigger=3)
    fs.run_available(fs.daily_area_counts_stream(stream, out, out + "-ck"))
    got = as_bag(tuple(r) for r in fs.daily_area_counts(spark, out).collect())
    assert got == as_bag(tuple(r) for r in jobs.stream_daily_area_counts(spark, sf001).collect())
    assert sum(k[2] * n for k, n in got.items()) == len(read_rows(f"{sf001}/report_feed.parquet"))


def test_quarantine_stream_replay_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="quar-", dir="/tmp") + "/out"
    for _ in range(2):
        stream = fs.read_feed_stream(spark, table_path(sf001, "report_feed"))
        fs.run_available(fs.quarantine_feed_stream(stream, out, out + "-ck"))
    once = as_bag(tuple(r) for r in jobs.stream_quarantine_feed(spark, sf001).collect())
    assert as_bag(tuple(r) for r in spark.read.parquet(out).collect()) == once
