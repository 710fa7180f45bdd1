"""Cleaning of the raw extract into the 23-column incident table.

Steps, in order: drop rows missing a required field; drop rows whose report or
occurrence date does not parse (they are listed by ``quarantine_bad_reports``);
turn the HHMM time into ``HH:MM:00`` text; null non-positive ages and fill
missing ages with the most frequent age of the same offence code; default a
missing weapon to code 0 / 'No weapon used'; keep only M and F as sexes and
only all-letter descent codes; rename to the clean names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import (
    hhmm_to_time,
    keep_allowed,
    letters_only,
    null_nonpositive,
    parse_report_date,
)
from blotter.schemas import (
    ALLOWED_SEXES,
    CLEAN_COLUMNS,
    CLEAN_RENAMES,
    NO_WEAPON_CODE,
    NO_WEAPON_DESCRIPTION,
    REQUIRED_RAW,
)

ORD = "_ord"

MISSING_REQUIRED = "missing_required"
BAD_DATE = "bad_date"


def has_required(required: list[str] = REQUIRED_RAW) -> Column:
    """True when every required raw column is present."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])


def has_valid_dates() -> Column:
    """True when both report and occurrence dates parse."""
    return (parse_report_date("date_rptd").isNotNull()
            & parse_report_date("date_occ").isNotNull())


def drop_reason() -> Column:
    """Why cleaning drops a raw row, or null when it keeps it."""
    return (F.when(~has_required(), F.lit(MISSING_REQUIRED))
            .when(~has_valid_dates(), F.lit(BAD_DATE)))


def impute_group_mode(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls in ``column`` with its most frequent value among rows of the same ``by``.

    Ties go to the smallest value; a group with no value stays null, and rows
    whose ``by`` is null are not filled.  Counting runs as a partial aggregate
    over (group, value), so a group holding a large share of the rows is
    combined map-side; the mode table has one row per group and is sent to the
    rows, which stay where they are.
    """
    counts = (df.where(F.col(column).isNotNull() & F.col(by).isNotNull())
              .groupBy(by, column).agg(F.count(F.lit(1)).alias("_n")))
    modes = counts.groupBy(by).agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(column).alias("_v")))["_v"].alias("_mode")
    )
    out = df.join(F.broadcast(modes), by, "left")
    return out.withColumn(column, F.coalesce(F.col(column), F.col("_mode"))).drop("_mode")


def clean_before_imputation(raw: DataFrame, keep: tuple[str, ...] = (ORD,)) -> DataFrame:
    """Kept raw rows, converted and renamed, with non-positive ages nulled but not yet filled.

    Columns named in ``keep`` that the input has are passed through.
    """
    kept = raw.where(has_required() & has_valid_dates())
    converted = {
        "date_rptd": parse_report_date("date_rptd"),
        "date_occ": parse_report_date("date_occ"),
        "time_occ": hhmm_to_time("time_occ"),
        "vict_age": null_nonpositive("vict_age"),
        "vict_sex": keep_allowed("vict_sex", ALLOWED_SEXES),
        "vict_descent": letters_only("vict_descent"),
        "weapon_used_cd": F.coalesce(F.col("weapon_used_cd"), F.lit(NO_WEAPON_CODE)),
        "weapon_desc": F.coalesce(F.col("weapon_desc"), F.lit(NO_WEAPON_DESCRIPTION)),
    }
    return kept.select(
        *[converted.get(src, F.col(src)).alias(dst) for src, dst in CLEAN_RENAMES],
        *[c for c in keep if c in raw.columns],
    )


def clean_incidents(raw: DataFrame) -> DataFrame:
    """The clean incident table (23 columns, plus ``_ord`` when the input has it).

    One output row per kept input row: repeats stay, and repeats vote in the
    age mode.
    """
    staged = clean_before_imputation(raw)
    filled = impute_group_mode(staged, "victim_age", "crime_code")
    return filled.select(*CLEAN_COLUMNS, *([ORD] if ORD in raw.columns else []))


def quarantine_bad_reports(raw: DataFrame) -> DataFrame:
    """Raw rows that cleaning drops, with the reason; repeats stay.

    A row with both a missing field and a bad date is reported as missing.
    """
    flagged = raw.withColumn("reason", drop_reason())
    return flagged.where(F.col("reason").isNotNull()).select(
        "dr_no", "reason", "date_rptd", "date_occ", "premis_cd", "status", "crm_cd_1",
        *([ORD] if ORD in raw.columns else []),
    )
