"""Daily delivery feed: day summaries, the current case snapshot and incremental loads.

A feed row's position is (feed_date, line_no), packed into one long:
days since 1970 in the high 32 bits and the line number in the low bits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD, attach_keys, dense_ids, first_seen, keys_present, rows_with_keys
from blotter.plans.cleaning import clean_before_imputation
from blotter.plans.star import ATTACHED_KEYS, _flag_first, _flag_orphans, split_lookups, stack_lookups
from blotter.schemas import (
    FACT_COLUMNS,
    LOCATION_KEYS,
    LOOKUPS,
    RAW_COLUMNS,
    VICTIM_KEYS,
)
from blotter.session import materialize

LINE_BITS = 32


def feed_position(feed_date: Column | str = "feed_date", line_no: Column | str = "line_no") -> Column:
    """(feed_date, line_no) packed into one ordered long."""
    d = F.col(feed_date) if isinstance(feed_date, str) else feed_date
    n = F.col(line_no) if isinstance(line_no, str) else line_no
    days = F.datediff(d, F.lit("1970-01-01").cast("date")).cast("long")
    return F.shiftleft(days, LINE_BITS) + n


def _null_safe_on(cols: list[str], left: str, right: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def flag_first_copy(df: DataFrame, cols: list[str], pos: str, out: str = "_first_copy") -> DataFrame:
    """Add ``out``: the row is the earliest (by ``pos``) of the rows equal to it on ``cols``.

    Earliest positions per value tuple come from a partial aggregate; the join
    back matches on the tuple and the position together, so the copies of one
    hot tuple are spread over tasks by position.
    """
    firsts = df.groupBy(*cols).agg(F.min(pos).alias("_fc"))
    cond = _null_safe_on(cols, "_l", "_r") & (F.col(f"_l.{pos}") == F.col("_r._fc"))
    joined = df.alias("_l").join(firsts.alias("_r"), cond, "left")
    return joined.select("_l.*", F.col("_r._fc").isNotNull().alias(out))


def feed_day_summary(feed: DataFrame, extract: DataFrame) -> DataFrame:
    """Per delivery day: lines, new cases, exact repeats and amendments of known cases."""
    rows = feed.withColumn("_pos", feed_position())
    known_ids = keys_present(extract, feed, ["dr_no"]).withColumn("_in_extract", F.lit(True))
    # A case's first feed line is found by joining its first position back on
    # (case, position), so the lines of a busy case do not meet in one task.
    firsts = rows.groupBy(F.col("dr_no").alias("_fdr")).agg(F.min("_pos").alias("_first_pos"))
    at_first = (F.col("dr_no") == F.col("_fdr")) & (F.col("_pos") == F.col("_first_pos"))
    rows = (rows.join(known_ids, "dr_no", "left").join(firsts, at_first, "left")
            .withColumn("_in_extract", F.coalesce(F.col("_in_extract"), F.lit(False)))
            .withColumn("_is_first_line", F.col("_first_pos").isNotNull())
            .drop("_fdr", "_first_pos"))
    rows = flag_first_copy(rows, RAW_COLUMNS, "_pos")
    known = F.col("_in_extract") | ~F.col("_is_first_line")
    new_case = ~F.col("_in_extract") & F.col("_is_first_line")
    repeat = ~F.col("_first_copy")
    as_int = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("long")
    return rows.groupBy("feed_date").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        as_int(new_case).alias("new_cases"),
        as_int(repeat).alias("repeat_lines"),
        as_int(known & ~repeat).alias("amendment_lines"),
    )


# ---- incremental loading ----------------------------------------------------

def clean_feed_rows(feed: DataFrame) -> DataFrame:
    """Clean feed rows; ``_ord`` is the feed position, so first appearance follows (day, line)."""
    return clean_days(feed.withColumn(ORD, feed_position()))


def clean_days(rows: DataFrame) -> DataFrame:
    """Clean raw rows with ``feed_date`` and ``_ord`` as a batch per day: age modes are taken per day."""
    rows = rows.select(*RAW_COLUMNS, "feed_date", ORD)
    staged = clean_before_imputation(rows, keep=(ORD, "feed_date"))
    counts = (staged.where(F.col("victim_age").isNotNull() & F.col("crime_code").isNotNull())
              .groupBy("feed_date", "crime_code", "victim_age").agg(F.count(F.lit(1)).alias("_n")))
    modes = counts.groupBy("feed_date", "crime_code").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("victim_age").alias("_v")))["_v"].alias("_mode"))
    filled = staged.join(modes, ["feed_date", "crime_code"], "left").withColumn(
        "victim_age", F.coalesce(F.col("victim_age"), F.col("_mode"))).drop("_mode")
    return filled


def _new_profiles(clean: DataFrame, stored: DataFrame, keys: list[str], id_col: str,
                  max_id: int) -> DataFrame:
    """Profiles of ``clean`` absent from ``stored`` (null-safe), numbered from max_id + 1."""
    firsts = first_seen(clean, keys)
    cond = _null_safe_on(keys, "_n", "_s")
    known = keys_present(stored, firsts, keys)
    fresh = firsts.alias("_n").join(known.alias("_s"), cond, "left_anti")
    numbered = dense_ids(fresh, id_col)
    return numbered.select((F.col(id_col) + F.lit(max_id)).alias(id_col), *keys, ORD)


def apply_feed(store: dict[str, DataFrame], feed: DataFrame) -> dict[str, DataFrame]:
    """New rows for each store table after loading ``feed`` (one or more delivery days, in order)."""
    # The cleaned rows and the new profiles feed all eight tables: write them
    # once so each table's write starts from finished rows.
    return apply_clean(store, materialize(clean_feed_rows(feed), "feed_clean"))


def apply_clean(store: dict[str, DataFrame], clean: DataFrame) -> dict[str, DataFrame]:
    """New rows for each store table after loading the written rows ``clean`` of ``clean_days``.

    Per day the rows are cleaned with that day's age modes; existing victim and
    location profiles keep their ids and new ones are numbered on from the
    largest stored id in order of first appearance; lookups gain only new
    codes (first label seen); a stored case is never changed, the first row of
    a new case wins and orphan facts are skipped.  Loading several days at once
    gives the same rows as loading them one by one.
    """
    new: dict[str, DataFrame] = {}
    dims: dict[str, DataFrame] = {}
    for name, keys, id_col in (("victim", VICTIM_KEYS, "victim_id"), ("location", LOCATION_KEYS, "location_id")):
        max_id = store[name].agg(F.max(id_col)).collect()[0][0] or 0
        # Of the stored profiles only those that the new rows name take part from here on.
        named = materialize(rows_with_keys(store[name], clean, keys), f"feed_stored_{name}")
        new[name] = materialize(_new_profiles(clean, named, keys, id_col, int(max_id)), f"feed_{name}")
        dims[name] = named.select(*new[name].columns).unionByName(new[name])
    fresh_codes = {}
    for name, code, label in LOOKUPS:
        pairs = first_seen(clean.where(F.col(code).isNotNull()), [code, label])
        firsts = _flag_first(pairs, code).where("_is_first").drop("_is_first")
        known = keys_present(store[name], firsts, [code])
        fresh_codes[name] = firsts.join(known, code, "left_anti").select(code, label, ORD)
    # The new codes of all five lookups are few: one written table, split again.
    new.update(split_lookups(materialize(stack_lookups(fresh_codes), "feed_lookups"),
                             dict(clean.dtypes)))
    parents = dict(dims)
    for name, code, label in LOOKUPS:
        parents[name] = store[name].select(code, label).unionByName(new[name].select(code, label))
    keyed = attach_keys(attach_keys(clean, dims["victim"], VICTIM_KEYS, "victim_id"),
                        dims["location"], LOCATION_KEYS, "location_id")
    facts = first_seen(keyed, FACT_COLUMNS)
    # Victim and location ids were just looked up in ``dims``, the parents given.
    checked = _flag_orphans(facts, parents, ATTACHED_KEYS).where(~F.col("_orphan")).drop("_orphan")
    firsts = _flag_first(checked, "case_number").where("_is_first").drop("_is_first")
    stored_cases = keys_present(store["crime"], firsts, ["case_number"])
    new["crime"] = firsts.join(stored_cases, "case_number", "left_anti").select(*FACT_COLUMNS, ORD)
    return new
