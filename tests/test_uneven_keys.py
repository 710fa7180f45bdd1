"""Keys that lie or repeat unevenly: busy dimension keys, and key ranges of stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from blotter.operators.ordering import attach_busy_keys, attach_keys, distinct_rows, first_seen, split_repeated
from blotter.plans import models
from blotter.plans.build import star_build
from blotter.plans.cleaning import impute_group_mode
from blotter.plans.star import keyed_incidents, staged_fact_natural
from blotter.schemas import FACT_COLUMNS, LOCATION_KEYS, VICTIM_KEYS
from tests.conftest import as_bag


def test_busy_address_is_spread_over_tasks(spark):
    """One address and one null address hold two thirds of the rows; one address is unknown."""
    n = 30_000
    place = (F.when(F.col("id") % 3 == 0, F.lit("busy street")).when(F.col("id") % 3 == 1, F.lit(None))
             .otherwise(F.concat(F.lit("street "), (F.col("id") % 5000).cast("string"))))
    rows = spark.range(n).select(F.col("id").alias("_ord"), place.alias("location"))
    dim = (rows.select("location").distinct().where("location is null or location <> 'street 2'")
           .withColumn("location_id", F.coalesce(F.abs(F.hash("location")), F.lit(-1)).cast("long")))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = attach_busy_keys(rows, dim, ["location"], "location_id")
        tasks = [r[1] for r in got.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == n and max(tasks) < n / 4
        plain = attach_keys(rows, dim, ["location"], "location_id")
        assert got.columns == plain.columns
        assert as_bag(map(tuple, got.collect())) == as_bag(map(tuple, plain.collect()))
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_filling_ages_leaves_the_incidents_in_place(spark):
    """Only the counts per offence are shuffled, also when Spark would not send the modes by itself."""
    rows = spark.range(100).select((F.col("id") % 3).alias("code"), (F.col("id") % 7).alias("age"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffles(impute_group_mode(rows, "age", "code")) == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_facts_are_shuffled_once(spark):
    """Made-up incidents, each twice, some at no or at two spellings of zero: ids and first places, in one shuffle."""
    n = F.col("id") % 500
    own = {"latitude": F.when(n % 5 > 0, F.when(F.col("id") < 500, F.lit(-0.0)).otherwise(F.lit(0.0))), "longitude": n % 9 + 0.5,
           "location": F.when(n % 4 > 0, F.concat(F.lit("street "), (n % 50).cast("string"))),
           "victim_age": (n % 80).cast("int"), "victim_sex": F.lit("F"), "victim_descent": F.lit(None).cast("string")}
    clean = spark.range(1000).select(
        F.col("id").alias("_ord"), *[c.alias(name) for name, c in own.items()],
        *[n.alias(c) for c in FACT_COLUMNS if c not in ("victim_id", "location_id")]).localCheckpoint()
    victim, location = (first_seen(clean, keys).withColumnRenamed("_ord", name).localCheckpoint()
                        for keys, name in ((VICTIM_KEYS, "victim_id"), (LOCATION_KEYS, "location_id")))
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = staged_fact_natural(keyed_incidents(clean, F.broadcast(victim), location))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "victim_id" in line
                    and "_placed_by" not in line.split("hashpartitioning(")[1][:12]]
        assert sum("Exchange hashpartitioning(_placed_by" in line for line in plan.splitlines()) == 1
        got = fact.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    assert sorted(r["_ord"] for r in got) == list(range(500))
    places = {(r["location"], r["latitude"], r["longitude"]): r["location_id"] for r in location.collect()}
    assert all(r["location_id"] == places[r["location"], r["latitude"], r["longitude"]] for r in got)


def test_only_rows_of_repeated_keys_are_set_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d")], "k long, v string")
    once, again = (sorted(r["v"] for r in part.collect()) for part in split_repeated(rows, "k"))
    assert (once, again) == (["a", "d"], ["b", "c"])


def test_training_rows_are_dealt_over_enough_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    rows = spark.range(0, 3000, 1, 1)
    assert models.spread_rows(rows, "id", 3000).rdd.getNumPartitions() == 30
    assert models.spread_rows(rows, "id", 90).rdd.getNumPartitions() == 1


def test_jobs_without_location_ids_leave_the_incidents_in_place(spark, sf001):
    """Location ids are looked up only where they are read, and are right there."""
    build = star_build(spark, sf001)
    wide = build.wide
    used = wide.groupBy("area_id").count()
    assert "_placed_by" not in used._jdf.queryExecution().optimizedPlan().toString()
    ids = {tuple(r) for r in build.location.select(*LOCATION_KEYS, "location_id").collect()}
    assert {tuple(r) for r in wide.select(*LOCATION_KEYS, "location_id").collect()} == ids


def test_distinct_rows_compare_repeated_keys_alone(spark):
    """Made-up rows: a repeat, two versions of one key, and rows without a key."""
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (2, "b", 2), (3, "c", 3), (3, "d", 4), (None, "e", 5), (None, "e", 6)],
                                 "k long, v string, _ord long")
    once, again = ([tuple(r) for r in part.orderBy("_ord").collect()] for part in distinct_rows(rows, "k", ["k", "v"]))
    assert once == [(1, "a", 0)]
    assert again == [(2, "b", 1), (3, "c", 3), (3, "d", 4), (None, "e", 5)]
