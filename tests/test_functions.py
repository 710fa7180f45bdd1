"""Edge cases of the scalar rules and generic operators, on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from blotter.functions import (
    classify_values,
    coerce_date,
    coerce_time,
    hhmm_to_time,
    hour_of_day,
    keep_allowed,
    letters_only,
    null_nonpositive,
    ordered_rules,
    parse_report_date,
)
from blotter.operators.matrix import complete_matrix
from blotter.operators.ordering import attach_keys, dense_ids, first_per_key, positions_among
from blotter.plans.analyses import delay_band
from blotter.plans.cleaning import impute_group_mode


def _col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_times(spark):
    rows = _col(spark, [0, 5, 45, 930, 2359, 2400, 1275, 12345, -5, None, 2460], "int")
    got = [r[0] for r in rows.select(hhmm_to_time("v")).collect()]
    assert got == ["00:00:00", "00:05:00", "00:45:00", "09:30:00", "23:59:00"] + [None] * 6


def test_dates(spark):
    rows = _col(spark, ["03/01/2020 12:00:00 AM", "3/1/2020 1:00:00 PM", "00/00/0000 12:00:00 AM",
                        "2021-13-40", "N/A", "", None, "02/30/2021 12:00:00 AM"], "string")
    got = [r[0] for r in rows.select(parse_report_date("v")).collect()]
    assert got == [dt.date(2020, 3, 1), dt.date(2020, 3, 1)] + [None] * 6


def test_ages_sexes_descents(spark):
    ages = [r[0] for r in _col(spark, [-2, 0, 1, 120], "int").select(null_nonpositive("v")).collect()]
    assert ages == [None, None, 1, 120]
    sexes = [r[0] for r in _col(spark, ["M", "F", "X", "m", None], "string")
             .select(keep_allowed("v", ["M", "F"])).collect()]
    assert sexes == ["M", "F", None, None, None]
    descents = [r[0] for r in _col(spark, ["W", "w", "-", "W-", None], "string").select(letters_only("v")).collect()]
    assert descents == ["W", "w", None, None, None]


def test_coerce_date_and_time(spark):
    dates = _col(spark, ["2020-03-01", "2021-02-30", "03/01/2020", "", None], "string")
    assert [r[0] for r in dates.select(coerce_date("v")).collect()] == [dt.date(2020, 3, 1)] + [None] * 4
    times = _col(spark, ["09:30:00", "23:59:59", "24:00:00", "12:60:00", "9:30:00", "09:30", None], "string")
    assert [r[0] for r in times.select(coerce_time("v")).collect()] == ["09:30:00", "23:59:59"] + [None] * 5


def test_strict_date_coercion_fails_on_bad_text(spark):
    import pytest

    good = _col(spark, ["2020-03-01", None], "string").select(coerce_date("v", strict=True))
    assert [r[0] for r in good.collect()] == [dt.date(2020, 3, 1), None]
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(Exception):
            _col(spark, ["not a date"], "string").select(coerce_date("v", strict=True)).collect()


def test_hours(spark):
    got = [r[0] for r in _col(spark, ["00:05:00", "23:59:00", "24:60:00", None, "9:30:00"], "string")
           .select(hour_of_day("v")).collect()]
    assert got == [0, 23, None, None, None]


def test_mode_fill_ties_to_smallest_and_empty_group_stays_null(spark):
    df = spark.createDataFrame(
        [(1, 30), (1, 20), (1, 30), (1, 20), (1, None), (2, None), (2, None), (None, None)],
        "code int, age int")
    got = sorted((r.code or -1, r.age or -1) for r in impute_group_mode(df, "age", "code").collect())
    assert got == sorted([(1, 30), (1, 20), (1, 30), (1, 20), (1, 20), (2, -1), (2, -1), (-1, -1)])


def test_dense_ids_follow_order(spark):
    df = spark.createDataFrame([(k, o) for k, o in [("b", 10), ("a", 3), ("c", 1 << 41), ("d", 7)]],
                               "k string, _ord long")
    got = {r.k: r.id for r in dense_ids(df, "id", bucket_bits=2).collect()}
    assert got == {"a": 1, "d": 2, "b": 3, "c": 4}


def test_positions_among(spark):
    rows = spark.createDataFrame([(o,) for o in [2, 5, 9, 40, 41, 100]], "_ord long")
    targets = spark.createDataFrame([(5,), (41,), (100,)], "_ord long")
    got = {r._ord: r._position for r in positions_among(rows, targets, bucket_bits=3).collect()}
    assert got == {5: 2, 41: 5, 100: 6}


def test_first_per_key_keeps_earliest_including_null_key(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 2, "y"), (None, 9, "z"), (None, 3, "w")],
                               "k int, _ord long, v string")
    assert sorted(r.v for r in first_per_key(df, "k").collect()) == ["w", "y"]


def test_attach_keys_matches_null_to_null(spark):
    left = spark.createDataFrame([(None, None), (None, None), (1, "a")], "x int, y string")
    dim = spark.createDataFrame([(7, None, None), (8, 1, "a")], "id long, x int, y string")
    assert sorted(r.id for r in attach_keys(left, dim, ["x", "y"], "id").collect()) == [7, 7, 8]


def test_delay_bands(spark):
    rows = _col(spark, [-1, 1, 2, 7, 8, 30, 31, 90, 91], "int")
    assert [r[0] for r in rows.select(delay_band(F.col("v"))).collect()] == [1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_matrix_fills_missing_cells(spark):
    cells = spark.createDataFrame([(0, "a", 2), (1, "b", 3)], "h int, t string, n long")
    got = sorted(tuple(r) for r in complete_matrix(cells, "h", "t", "n", F.lit(0).cast("long")).collect())
    assert got == [(0, "a", 2), (0, "b", 0), (1, "a", 0), (1, "b", 3)]


def test_first_matching_rule_wins_ignoring_case(spark):
    # Rules and descriptions made up for the test.
    rules = [("BURGLARY FROM AUTO", "Burglary from Vehicle"), ("BURGLARY", "Burglary"),
             ("ROBBERY", "Robbery"), ("ATTEMPTED ROBBERY", "Attempted Robbery"), ("PICK.POCKET", "Pickpocketing"),
             ("daño", "Damage")]
    texts = ["ATTEMPTED ROBBERY", "BURGLARY, ATTEMPTED", "burglary from auto", "PICK-POCKET", "DAÑO A PROPIEDAD",
             "OFFENCE 20", None]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rules)], "rule_order int, pattern string, label string")
    got = dict(tuple(r) for r in classify_values(_col(spark, texts, "string"), "v", table).collect())
    assert [got[t] for t in texts] == [
        "Robbery", "Burglary", "Burglary from Vehicle", "Pickpocketing", "Damage", "Other", "Other"]


def test_rule_table_duplicates_keep_first_position_last_label(spark):
    rules = spark.createDataFrame([(1, "A", "first"), (2, "B", "b"), (3, "A", "last")],
                                  "rule_order int, pattern string, label string")
    got = [(r.pattern, r.label) for r in ordered_rules(rules).orderBy("position").collect()]
    assert got == [("A", "last"), ("B", "b")]
