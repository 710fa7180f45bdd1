"""Dimensions, staging, loading and the five reports against a plain-Python model."""

from __future__ import annotations

import pytest

from blotter import jobs
from tests.brute_force import FACT, LOOKUPS, Star, read_rows
from tests.conftest import as_bag, data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf01(request):
    """Each test here runs on the sf0.01 tables and on the odd tables (nulls, repeats)."""
    return str(data_root() / request.param)


@pytest.fixture(scope="module")
def model(sf01):
    return Star(read_rows(f"{sf01}/crime_reports.parquet"))


def test_clean_row_count_and_order_free_content(spark, sf01, model):
    got = jobs.clean_incidents(spark, sf01)
    assert as_bag(tuple(r) for r in got.collect()) == as_bag(tuple(r.values()) for r in model.clean)


def test_victim_ids_follow_first_appearance(spark, sf01, model):
    got = {tuple(r)[1:]: r[0] for r in jobs.dim_victim(spark, sf01).collect()}
    assert got == dict(model.victims)
    assert sorted(got.values()) == list(range(1, len(got) + 1))


def test_location_ids_follow_first_appearance(spark, sf01, model):
    got = {tuple(r)[1:]: r[0] for r in jobs.dim_location(spark, sf01).collect()}
    assert got == dict(model.locations)


def test_lookup_dimensions_first_seen(spark, sf01, model):
    got = {(r.dimension, r.code, r.label): r.first_seen for r in jobs.lookup_dimensions(spark, sf01).collect()}
    expected = {}
    for name, _, _ in LOOKUPS:
        for (code, label), pos in model.lookups[name].items():
            expected[(name, None if code is None else str(code), label)] = pos
    assert got == expected


def test_staged_fact_is_distinct_clean_tuples(spark, sf01, model):
    got = [tuple(r) for r in jobs.stage_star_schema(spark, sf01).collect()]
    assert as_bag(got) == as_bag(model.staged)
    assert all(r[FACT.index("victim_id")] is not None and r[FACT.index("location_id")] is not None for r in got)


def test_loaded_fact_keeps_first_staged_row(spark, sf01, model):
    got = [tuple(r) for r in jobs.load_star_schema(spark, sf01).collect()]
    assert as_bag(got) == as_bag(model.loaded)
    assert len({r[0] for r in got}) == len(got)


def test_rejects_account_for_every_unstored_fact(spark, sf01, model):
    rejects = jobs.star_load_rejects(spark, sf01)
    crime = [r for r in rejects.collect() if r.table_name == "crime" and r.reason in ("duplicate_key", "orphan_key")]
    assert len(crime) == len(model.staged) - len(model.loaded)


@pytest.mark.parametrize("name", ["most_common_crimes_by_area", "time_of_day_vs_crime_types",
                                  "victim_age_gender_variation", "weapon_usage_trends",
                                  "reporting_vs_occurrence_patterns"])
def test_reports_on_loaded_store(spark, sf01, model, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, sf01).collect()]
    assert as_bag(got) == as_bag(model.report_rows(name))
    counts = [r[-1] for r in got]
    if name in ("most_common_crimes_by_area", "victim_age_gender_variation", "reporting_vs_occurrence_patterns"):
        assert counts == sorted(counts, reverse=True)


def test_wide_rows_multiply_by_label_count(spark, sf01, model):
    labels = {name: {} for name, _, _ in LOOKUPS}
    for name, _, _ in LOOKUPS:
        for (code, _label) in model.lookups[name]:
            if code is not None:
                labels[name][code] = labels[name].get(code, 0) + 1
    idx = {c: i for i, c in enumerate(FACT)}
    expected = 0
    for f in model.staged:
        n = 1
        for name, code, _ in LOOKUPS:
            n *= max(labels[name].get(f[idx[code]], 0), 1)
        expected += n
    assert jobs.denormalize_wide(spark, sf01).count() == expected


def test_first_rows_are_earliest_facts(spark, sf01, model):
    got = jobs.first_rows(spark, sf01).collect()
    assert len(got) == 5
    assert got[0].case_number == model.staged[0][0]
    firsts = [f[0] for f in model.staged[:5]]
    assert [r.case_number for r in got] == sorted([r.case_number for r in got], key=firsts.index)


def test_second_load_of_same_input_is_identical(spark, sf01):
    from blotter.plans.build import StarBuild
    from blotter.sources.tables import table_path

    a = StarBuild(spark, table_path(sf01, "crime_reports")).loaded["crime"].drop("_ord")
    b = jobs.load_star_schema(spark, sf01)
    assert as_bag(tuple(r) for r in a.collect()) == as_bag(tuple(r) for r in b.collect())


def test_star_table_profile_matches_pandas(spark, sf01):
    from blotter.plans.build import star_build
    from blotter.plans.star import drop_internal

    prof = {(r.table_name, r.column_name): r for r in jobs.star_table_profile(spark, sf01).collect()}
    staged = star_build(spark, sf01).staged
    assert {t for t, _ in prof} == set(staged)
    for name, table in staged.items():
        pdf = drop_internal(table).toPandas()
        assert len([k for k in prof if k[0] == name]) == len(pdf.columns)
        for pos, col in enumerate(pdf.columns, start=1):
            r = prof[(name, col)]
            assert (r.column_position, r.row_count, r.distinct_count, r.null_count) == \
                (pos, len(pdf), int(pdf[col].dropna().nunique()), int(pdf[col].isna().sum()))


def test_partitioning_changes_no_result(spark, sf01):
    from blotter.plans.build import StarBuild
    from blotter.plans.star import drop_internal
    from blotter.schemas import FACT_COLUMNS

    def build(partitions: int, split_bytes: str):
        old = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.files.maxPartitionBytes"))
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            b = StarBuild(spark, f"{sf01}/crime_reports.parquet")
            return {
                "victim": as_bag(tuple(r) for r in drop_internal(b.victim).collect()),
                "location": as_bag(tuple(r) for r in drop_internal(b.location).collect()),
                "staged": as_bag(tuple(r) for r in drop_internal(b.staged["crime"]).collect()),
                "loaded": as_bag(tuple(r) for r in b.loaded["crime"].select(*FACT_COLUMNS).collect()),
            }
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old[0])
            spark.conf.set("spark.sql.files.maxPartitionBytes", old[1])

    assert build(3, "128m") == build(17, "64k")
