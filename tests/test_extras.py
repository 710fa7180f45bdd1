"""Approximate answers, sampling, code components, hotspots, models, parsing and I/O jobs."""

from __future__ import annotations

import csv
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions import report_delay
from blotter.plans.build import star_build
from blotter.plans.cleaning import clean_before_imputation
from blotter.plans.models import mode_baseline_error
from blotter.plans.pipeline import run_daily
from blotter.schemas import EXPORT_HEADERS, RAW_COLUMNS
from tests.brute_force import read_rows
from tests.conftest import as_bag


def test_approx_distinct_locations_within_five_percent(spark, sf01):
    wide = star_build(spark, sf01).wide
    exact = {r.area_name: (r.d, r.n) for r in wide.where("area_name IS NOT NULL AND location IS NOT NULL")
             .groupBy("area_name").agg(F.countDistinct("location").alias("d"), F.count("*").alias("n")).collect()}
    got = jobs.approx_distinct_locations_by_area(spark, sf01).collect()
    assert {r.area_name for r in got} == set(exact)
    for r in got:
        d, n = exact[r.area_name]
        assert abs(r.distinct_locations - d) <= 0.05 * d and r.incident_count == n


def test_approx_quartiles_rank_bound(spark, sf01):
    wide = star_build(spark, sf01).wide.withColumn("delay", report_delay("date_reported", "date_occurred"))
    values = {}
    for r in wide.where("delay IS NOT NULL AND crime_code_description IS NOT NULL").select(
            "crime_code_description", "delay").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_delay_quantiles_by_type(spark, sf01).collect():
        v = sorted(values[r.crime_code_description])
        n = len(v)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf01):
    wide = star_build(spark, sf01).wide
    n = wide.count()
    exact = {r[0]: r[1] for r in wide.where("location IS NOT NULL").groupBy("location").count().collect()}
    got = {r.location: r.approx_count for r in jobs.approx_top_locations(spark, sf01).collect()}
    for loc, c in exact.items():
        if c > 0.01 * n:
            assert loc in got
        if c < 0.009 * n:
            assert loc not in got
    for loc, est in got.items():
        assert abs(est - exact[loc]) <= 0.001 * n


def test_sample_is_seeded_and_accurate(spark):
    from tests.conftest import data_root

    sf1 = str(data_root() / "sf0.1")
    a = as_bag(tuple(r) for r in jobs.sampled_category_shares(spark, sf1, seed=7).collect())
    b = as_bag(tuple(r) for r in jobs.sampled_category_shares(spark, sf1, seed=7).collect())
    assert a == b
    wide = star_build(spark, sf1).wide_with_category()
    total = wide.count()
    assert total >= 100_000
    true = {r[0]: r[1] / total for r in wide.groupBy("category").count().collect()}
    est = {r.category: r.share for r in jobs.sampled_category_shares(spark, sf1, seed=7).collect()}
    assert abs(sum(est.values()) - 1) < 1e-9
    for cat, share in true.items():
        if share >= 0.05:
            assert abs(est.get(cat, 0.0) - share) <= 0.01, cat


def test_code_components_match_union_find(spark, sf01):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in read_rows(f"{sf01}/crime_reports.parquet"):
        codes = [r[c] for c in ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4") if r[c] is not None]
        for c in codes:
            parent.setdefault(c, c)
        for a in codes:
            for b in codes:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = [(c, min(g), len(g)) for g in groups.values() for c in g]
    got = [tuple(r) for r in jobs.offence_code_components(spark, sf01).collect()]
    assert as_bag(got) == as_bag(expected)


def _kmeans_reference(points: np.ndarray, weights: np.ndarray, start: np.ndarray, rounds: int = 50):
    centres = start.copy()
    prev = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        assign = d.argmin(1)
        if prev is not None and (assign == prev).all():
            break
        for k in range(len(centres)):
            m = assign == k
            if m.any():
                centres[k] = (points[m] * weights[m, None]).sum(0) / weights[m].sum()
        prev = assign
    return centres


def test_hotspots_match_direct_kmeans(spark, sf001):
    clean = star_build(spark, sf001).clean
    pts = (clean.where("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)")
           .groupBy("latitude", "longitude").count().toPandas())
    pts = pts.sort_values(["count", "latitude", "longitude"], ascending=[False, True, True])
    xy = pts[["latitude", "longitude"]].to_numpy()
    w = pts["count"].to_numpy().astype(float)
    centres = _kmeans_reference(xy, w, xy[:20].copy())
    got = jobs.location_hotspot_clusters(spark, sf001).orderBy("cluster_id").toPandas()
    assert np.allclose(got[["center_lat", "center_lon"]].to_numpy(), centres, atol=1e-9)
    assert got.incident_count.sum() == w.sum()


def _auc(labels, scores):
    labels = np.asarray(labels, bool)
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    s = np.asarray(scores)[order]
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    pos = labels.sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * (len(labels) - pos))


def test_weapon_model_auc(spark, sf01):
    got = jobs.weapon_use_model(spark, sf01).toPandas()
    assert got.probability.between(0, 1).all()
    assert _auc(got.armed, got.probability) >= 0.65


def test_age_model_beats_code_mode(spark, sf01):
    got = jobs.age_imputation_model(spark, sf01).toPandas()
    held = got[got.held_out]
    assert got.predicted_age.between(1, 120).all()
    assert got[~got.held_out].true_age.isna().all()
    mae = (held.true_age - held.predicted_age).abs().mean()
    base = mode_baseline_error(clean_before_imputation(star_build(spark, sf01).raw)).collect()[0].mae
    assert mae <= base


def test_parse_lines_matches_csv_module(spark, sf01):
    ints = {"dr_no", "time_occ", "area", "rpt_dist_no", "part_1_2", "crm_cd", "vict_age", "premis_cd",
            "weapon_used_cd", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"}
    tokens = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>"}
    header = ",".join(EXPORT_HEADERS)
    expected = []
    for r in read_rows(f"{sf01}/report_lines.parquet"):
        text = r["line"].lstrip("﻿")
        if text == header or not r["line"].strip():
            continue
        fields = next(csv.reader([text]))
        if len(fields) != 28:
            continue
        vals, ok = [], True
        for name, f in zip(RAW_COLUMNS, fields):
            v = None if f in tokens else f
            if v is not None and name in ints | {"lat", "lon"}:
                try:
                    v = int(v) if name in ints else float(v)
                except ValueError:
                    ok = False
            vals.append(v)
        if ok:
            expected.append((r["file_name"], r["line_no"], *vals))
    got = [tuple(r) for r in jobs.parse_report_lines(spark, sf01).collect()]
    assert as_bag(got) == as_bag(expected)


def test_exports_and_daily_run_counts(spark, sf001):
    counts = {r.report_name: r.row_count for r in jobs.export_reports(spark, sf001).collect()}
    for name, n in counts.items():
        assert n == getattr(jobs, name)(spark, sf001).count()
    outputs = {r.output_name: r.row_count for r in jobs.daily_etl_run(spark, sf001).collect()}
    assert outputs["clean"] == jobs.clean_incidents(spark, sf001).count()
    assert outputs["crime"] == jobs.load_star_schema(spark, sf001).count()
    assert outputs["clean"] + outputs["quarantine"] == len(read_rows(f"{sf001}/crime_reports.parquet"))
    assert len(outputs) == 17
    from blotter.session import work_path

    csv_dir = work_path(spark, "normalized")
    with_csv = {r.output_name: r.row_count for r in
                run_daily(spark, f"{sf001}/crime_reports.parquet", work_path(spark, "daily"),
                          star_csv_dir=csv_dir).collect()}
    assert len(with_csv) == 25
    import os
    from pathlib import Path

    from blotter.session import checkpoint_location

    # A daily run keeps its outputs and removes the intermediate tables it wrote.
    root = Path(checkpoint_location(spark).replace("file:", "")) / "blotter"
    before = set(os.listdir(root))
    out = work_path(spark, "daily")
    run_daily(spark, f"{sf001}/crime_reports.parquet", out)
    assert set(os.listdir(root)) - before == {Path(out).name}
    assert (Path(out.replace("file:", "")) / "crime").is_dir()
    staged = star_build(spark, sf001).staged
    for name, table in staged.items():
        assert with_csv[f"normalized_{name}"] == table.count()


def test_frequent_items_error_bound_over_many_tasks(spark):
    from collections import Counter

    from blotter.operators.sketches import frequent_items

    # A skewed column over many tasks: one hot value, a tail of ties, nulls.
    values = ["hot"] * 400 + [f"v{i % 60}" for i in range(900)] + [None] * 50 + ["warm"] * 120
    df = spark.createDataFrame([(v,) for v in values], "x string").repartition(7)
    exact = Counter(v for v in values if v is not None)
    n = len(values)
    for k in (1, 5, 20, 200):
        got = {r.value: (r.estimate, r.total_rows) for r in frequent_items(df, "x", k).collect()}
        assert len(got) <= k
        assert all(total == n for _, total in got.values())
        for v, c in exact.items():
            est = got.get(v, (0, n))[0]
            assert c - n / (k + 1) <= est <= c
    assert frequent_items(df.where("x IS NULL"), "x", 5).count() == 0


def test_components_of_a_long_chain_match_union_find(spark):
    from blotter.operators.graph import connected_components

    # A made-up graph: a 12-node chain numbered against its order, a triangle
    # with a repeated edge, a self loop, and a node with no edges.
    chain = [(100 - i, 100 - i - 1) for i in range(11)]
    edges = chain + [(5, 6), (6, 7), (7, 5), (6, 5), (40, 40)]
    nodes = sorted({n for e in edges for n in e} | {99_999})
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}

    node_df = spark.createDataFrame([(n,) for n in nodes], "node long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: (r.component, r.component_size) for r in connected_components(node_df, edge_df).collect()}
    assert got == want
    with pytest.raises(RuntimeError):
        connected_components(node_df, edge_df, max_rounds=2)
