"""Data-quality jobs on the raw extract: conflicts, profiles and rule violations.

All of them are aggregations: rows are first reduced to distinct values with
counts (a partial aggregate), and conflicts are found on that reduced table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_report_date
from blotter.schemas import ALLOWED_SEXES, RAW_COLUMNS, RAW_SCHEMA, REQUIRED_RAW

# Raw (code, label) pairs checked for labels that disagree.
LABEL_PAIRS = [
    ("crime_code", "crm_cd", "crm_cd_desc"),
    ("premise", "premis_cd", "premis_desc"),
    ("weapon", "weapon_used_cd", "weapon_desc"),
    ("status", "status", "status_desc"),
    ("area", "area", "area_name"),
]


def duplicate_case_conflicts(raw: DataFrame) -> DataFrame:
    """Case numbers on more than one row, with how many distinct versions they have.

    Case numbers alone are counted first; whole rows are compared for repeated cases only.
    """
    repeated = raw.groupBy("dr_no").count().where("count > 1").select(F.col("dr_no").alias("_case"))
    rows = raw.join(repeated, F.col("dr_no").eqNullSafe(F.col("_case")), "left_semi")
    versions = rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_case = versions.groupBy("dr_no").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("long").alias("version_count"))
    return (per_case.where(F.col("row_count") > 1)
            .withColumn("exact_repeats", F.col("row_count") - F.col("version_count")))


def label_conflicts(raw: DataFrame) -> DataFrame:
    """Codes carrying two or more distinct label texts, per lookup.

    Each raw row is unpivoted into its five (dimension, code, label) pairs in
    one scan and reduced to distinct pairs with counts (a partial aggregate);
    only that reduced table is grouped per code.
    """
    entries = [F.struct(F.lit(name).alias("dimension"), F.col(code).cast("string").alias("code"),
                        F.col(label).alias("label"))
               for name, code, label in LABEL_PAIRS]
    pairs = (raw.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
             .where(F.col("code").isNotNull() & F.col("label").isNotNull())
             .groupBy("dimension", "code", "label").agg(F.count(F.lit(1)).alias("_n")))
    per_code = pairs.groupBy("dimension", "code").agg(
        F.array_sort(F.collect_list("label")).alias("labels"),
        F.sum("_n").cast("long").alias("row_count"))
    return per_code.where(F.size("labels") >= 2).select("dimension", "code", "labels", "row_count")


def location_coordinate_conflicts(raw: DataFrame) -> DataFrame:
    """Street texts recorded at two or more coordinate pairs."""
    triples = (raw.where(F.col("location").isNotNull())
               .groupBy("location", "lat", "lon").agg(F.count(F.lit(1)).alias("_n")))
    pair = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    per_loc = triples.groupBy("location").agg(
        F.count(F.when(pair, F.lit(1))).cast("long").alias("coordinate_count"),
        F.sum("_n").cast("long").alias("row_count"),
        F.sum(F.when((F.col("lat") == 0) & (F.col("lon") == 0), F.col("_n")).otherwise(0))
        .cast("long").alias("zero_rows"))
    return per_loc.where(F.col("coordinate_count") >= 2)


def column_profile(df: DataFrame, table_name: str | None = None,
                   lengths: bool = True) -> DataFrame:
    """Per column: row count, nulls, distinct non-null values and text length range.

    The table is unpivoted to (column, value as text) and reduced to distinct
    values per column with a partial aggregate; every statistic comes from that
    reduced table, in one scan of the input.
    """
    fields = df.schema.fields
    entries = []
    for pos, f in enumerate(fields, start=1):
        is_text = isinstance(f.dataType, T.StringType)
        entries.append(F.struct(
            F.lit(pos).alias("p"),
            F.col(f"`{f.name}`").cast("string").alias("v"),
            (F.char_length(F.col(f"`{f.name}`")) if is_text else F.lit(None).cast("int")).alias("l")))
    long = df.select(F.explode(F.array(*entries)).alias("e")).select("e.p", "e.v", "e.l")
    distinct = long.groupBy("p", "v", "l").agg(F.count(F.lit(1)).alias("_n"))
    per_col = distinct.groupBy("p").agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_count"),
        F.count("v").cast("long").alias("distinct_count"),
        F.min("l").alias("min_length"), F.max("l").alias("max_length"))
    names = df.sparkSession.createDataFrame(
        [(i, f.name) for i, f in enumerate(fields, start=1)], "p int, column_name string")
    out = F.broadcast(names).join(per_col, "p", "left").select(
        *([F.lit(table_name).alias("table_name")] if table_name else []),
        "column_name", F.col("p").alias("column_position"),
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("null_count", F.lit(0)).cast("long").alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        *(["min_length", "max_length"] if lengths else []))
    return out


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Profile of every raw column, positions 1..28 in schema order."""
    prof = column_profile(raw.select(*RAW_COLUMNS))
    return prof.select("column_name", "column_position", "row_count", "null_count",
                       "distinct_count", F.col("min_length").cast("int"), F.col("max_length").cast("int"))


# Names of the raw-data rules, in report order.
VALIDATION_RULES = [
    "missing_required", "bad_date", "impossible_time", "nonpositive_age", "invalid_sex",
    "invalid_descent", "weapon_without_description", "zero_coordinates",
    "reported_before_occurred", "repeated_case_number",
]


def validation_summary(raw: DataFrame) -> DataFrame:
    """Rows breaking each raw-data rule, with the smallest offending case number.

    Nine rules are row flags summed in one pass; repeated case numbers come
    from the per-case row counts (a partial aggregate), with no join back.
    """
    rptd, occ = parse_report_date("date_rptd"), parse_report_date("date_occ")
    t = F.col("time_occ")
    flags = {
        "missing_required": reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_RAW]),
        "bad_date": ((F.col("date_rptd").isNotNull() & rptd.isNull())
                     | (F.col("date_occ").isNotNull() & occ.isNull())),
        "impossible_time": t.isNotNull() & ~(t.between(0, 2359) & ((t % 100) < 60)),
        "nonpositive_age": F.col("vict_age") <= 0,
        "invalid_sex": F.col("vict_sex").isNotNull() & ~F.col("vict_sex").isin(ALLOWED_SEXES),
        "invalid_descent": F.col("vict_descent").rlike("[^A-Za-z]"),
        "weapon_without_description": F.col("weapon_used_cd").isNotNull() & F.col("weapon_desc").isNull(),
        "zero_coordinates": (F.col("lat") == 0) & (F.col("lon") == 0),
        "reported_before_occurred": rptd < occ,
    }
    aggs = []
    for name, flag in flags.items():
        hit = F.coalesce(flag, F.lit(False))
        aggs.append(F.struct(F.lit(name).alias("rule"),
                             F.coalesce(F.sum(F.when(hit, 1).otherwise(0)), F.lit(0)).cast("long").alias("violations"),
                             F.min(F.when(hit, F.col("dr_no"))).alias("example_dr_no")))
    row_rules = raw.agg(F.array(*aggs).alias("r")).select(F.explode("r").alias("r")).select("r.*")
    per_case = raw.groupBy("dr_no").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeated = per_case.agg(
        F.lit("repeated_case_number").alias("rule"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"),
        F.min("dr_no").alias("example_dr_no"))
    return row_rules.unionByName(repeated)


__all__ = [
    "duplicate_case_conflicts", "label_conflicts", "location_coordinate_conflicts",
    "column_profile", "raw_column_profile", "validation_summary", "VALIDATION_RULES",
    "LABEL_PAIRS", "RAW_SCHEMA",
]
