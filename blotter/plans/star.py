"""The star schema: dimensions with stable ids, the staged fact, loading and rejects.

There are two versions of the star.  The *staged* star keeps every distinct
row: a case number can repeat when its rows differ, and a code can carry two
labels.  The *loaded* star is what a keyed store holds: dimensions first, one
label per code (its first appearance), facts with a missing parent skipped,
then one fact per case number (its first staged row).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD, PLACED_BY, attach_busy_keys, attach_keys, dense_ids, distinct_rows, first_seen, sent_if_few
from blotter.schemas import (
    FACT_COLUMNS,
    FACT_FOREIGN_KEYS,
    LOCATION_KEYS,
    LOOKUPS,
    PRIMARY_KEYS,
    TEXT_LIMITS,
    VICTIM_KEYS,
    WIDE_COLUMNS,
)
from blotter.session import materialize

ORPHAN_KEY = "orphan_key"
DUPLICATE_KEY = "duplicate_key"
TOO_LONG = "too_long"
NULL_LABEL = "null_label"
NULL_KEY = "null_key"


def build_dimension(clean: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Distinct natural-key tuples (null equals null) numbered 1..n by first appearance."""
    firsts = first_seen(clean, keys)
    return dense_ids(firsts, id_col).select(id_col, *keys, ORD)


def dim_victim(clean: DataFrame) -> DataFrame:
    """Victim profiles (age, sex, descent) with gap-free ids in order of first appearance."""
    return build_dimension(clean, VICTIM_KEYS, "victim_id")


def dim_location(clean: DataFrame) -> DataFrame:
    """Location triples (street text, latitude, longitude) with gap-free ids."""
    return build_dimension(clean, LOCATION_KEYS, "location_id")


def lookup_table(clean: DataFrame, code: str, label: str) -> DataFrame:
    """Distinct (code, label) pairs with the position of their first row."""
    return first_seen(clean, [code, label]).select(code, label, ORD)


def lookups_long(clean: DataFrame) -> DataFrame:
    """All five lookups in one pass: (dimension, code_int, code_text, label, _ord).

    Each clean row is expanded into its five (code, label) pairs and reduced
    with one partial aggregate; integer codes fill ``code_int`` and the status
    code fills ``code_text``.
    """
    types = dict(clean.dtypes)
    entries = []
    for name, code, label in LOOKUPS:
        is_text = types[code] == "string"
        entries.append(F.struct(
            F.lit(name).alias("dimension"),
            (F.lit(None).cast("int") if is_text else F.col(code).cast("int")).alias("code_int"),
            (F.col(code) if is_text else F.lit(None).cast("string")).alias("code_text"),
            F.col(label).alias("label")))
    pairs = clean.select(F.explode(F.array(*entries)).alias("e"), ORD).select("e.*", ORD)
    return first_seen(pairs, ["dimension", "code_int", "code_text", "label"])


def stack_lookups(lookups: dict[str, DataFrame]) -> DataFrame:
    """The five (code, label, _ord) lookups in the long form ``split_lookups`` reads."""
    parts = []
    for name, code, label in LOOKUPS:
        t = lookups[name]
        is_text = dict(t.dtypes)[code] == "string"
        parts.append(t.select(
            F.lit(name).alias("dimension"),
            (F.lit(None).cast("int") if is_text else F.col(code).cast("int")).alias("code_int"),
            (F.col(code) if is_text else F.lit(None).cast("string")).alias("code_text"),
            F.col(label).alias("label"), ORD))
    return reduce(DataFrame.unionByName, parts)


def split_lookups(long: DataFrame, dtypes: dict[str, str]) -> dict[str, DataFrame]:
    """The five lookups as (code, label, _ord) tables, from their long form."""
    out = {}
    for name, code, label in LOOKUPS:
        src = "code_text" if dtypes[code] == "string" else "code_int"
        out[name] = long.where(F.col("dimension") == name).select(
            F.col(src).alias(code), F.col("label").alias(label), ORD)
    return out


def lookup_dimensions_long(lookups: dict[str, DataFrame]) -> DataFrame:
    """All five lookups stacked as (dimension, code text, label, first_seen 1-based)."""
    parts = []
    for name, code, label in LOOKUPS:
        t = lookups[name]
        parts.append(t.select(
            F.lit(name).alias("dimension"),
            F.col(code).cast("string").alias("code"),
            F.col(label).alias("label"),
            F.col(ORD).alias(ORD),
        ))
    return reduce(DataFrame.unionByName, parts)


def keyed_incidents(clean: DataFrame, victim: DataFrame, location: DataFrame, keep_place: bool = True) -> DataFrame:
    """The fact columns of clean rows with their victim and location ids attached (null-safe natural keys).

    With ``keep_place`` equal rows lie in one task, as ``staged_fact_natural`` needs them;
    without it location ids are looked up only where they are read.
    """
    own = [c for c in FACT_COLUMNS if c in clean.columns]
    with_victim = attach_keys(clean.select(*own, *VICTIM_KEYS, *LOCATION_KEYS, ORD), victim, VICTIM_KEYS, "victim_id")
    return attach_busy_keys(with_victim, location, LOCATION_KEYS, "location_id",
                            keep_place=keep_place, if_read=not keep_place)


def staged_fact_natural(keyed: DataFrame) -> DataFrame:
    """Distinct fact tuples with their natural victim and location columns.

    Ids and natural columns determine each other, so distinct rows over these
    20 columns are exactly the distinct 14-column fact tuples; carrying the
    natural columns lets the wide table skip two dimension joins.  Equal rows
    lie in one task since their location was looked up.
    """
    cols = FACT_COLUMNS + VICTIM_KEYS + LOCATION_KEYS
    return first_seen(keyed, [PLACED_BY, *cols]).drop(PLACED_BY)


def distinct_incidents(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows without exact repeats, as (rows of cases that occur once, rows of all other cases).

    Rows are compared over the fact columns, with the natural columns in place of the
    victim and location ids.
    """
    cols = [c for c in FACT_COLUMNS if c in clean.columns] + VICTIM_KEYS + LOCATION_KEYS
    return distinct_rows(clean, "case_number", cols)


def staged_fact(fact_natural: DataFrame) -> DataFrame:
    """The staged fact: 14 columns plus its first position."""
    return fact_natural.select(*FACT_COLUMNS, ORD)


def stage_star(clean: DataFrame) -> dict[str, DataFrame]:
    """The eight staged tables of written clean rows, without positions; victims and locations are written once."""
    victim, location = (materialize(own, "staged-dimension") for own in (dim_victim(clean), dim_location(clean)))
    fact = staged_fact(staged_fact_natural(keyed_incidents(clean, victim, location)))
    lookups = split_lookups(materialize(lookups_long(clean), "staged-lookups"), dict(clean.dtypes))
    return {name: drop_internal(t) for name, t in
            {"crime": fact, "victim": victim, "location": location, **lookups}.items()}


def denormalize(fact_natural: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """The 25-column wide table: the staged fact left-joined to its dimensions.

    Victim and location columns ride along from staging; the five lookups are
    joined on equal codes, so a code with two staged labels gives two rows and
    a code with no match gives null labels.  Each lookup's first position is
    kept as ``_ord_<table>`` for ordering ties.
    """
    wide = fact_natural
    for name, code, label in LOOKUPS:
        lk = lookups[name].select(
            F.col(code).alias("_lk_code"), F.col(label), F.col(ORD).alias(f"_ord_{name}")
        )
        wide = wide.join(lk, F.col(code) == F.col("_lk_code"), "left").drop("_lk_code")
    return wide.select(*WIDE_COLUMNS, ORD, *[f"_ord_{n}" for n, _, _ in LOOKUPS])


def wide_from_star(star: dict[str, DataFrame]) -> DataFrame:
    """The 25-column wide table of eight star tables, such as those read back from files."""
    wide = star["crime"]
    for table in ["victim", "location"] + [name for name, _, _ in LOOKUPS]:
        wide = wide.join(star[table], PRIMARY_KEYS[table], "left")
    return wide.select(*WIDE_COLUMNS)


def _flag_first(df: DataFrame, key: str) -> DataFrame:
    """Add ``_is_first``: the row holds the smallest position of its key.

    The first positions come from a partial aggregate and are joined back on
    (key, position), so the rows of a hot key are spread over tasks by their
    positions instead of meeting in one.
    """
    firsts = df.groupBy(F.col(key).alias("_fkey")).agg(F.min(ORD).alias("_first"))
    cond = F.col(key).eqNullSafe(F.col("_fkey")) & (F.col(ORD) == F.col("_first"))
    out = df.join(firsts, cond, "left")
    return out.withColumn("_is_first", F.col("_first").isNotNull()).drop("_fkey", "_first")


# Fact keys that staging attaches from the victim and location dimensions.
ATTACHED_KEYS = ("victim_id", "location_id")


def _flag_orphans(fact: DataFrame, parents: dict[str, DataFrame],
                  attached: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_orphan``: some non-null foreign key has no parent row.

    Keys named in ``attached`` were looked up in the very parent tables
    given, so each non-null one has a parent and is not checked; for the
    location dimension, which grows with the data, that saves a shuffle of
    the whole fact table.
    """
    out = fact
    flags: list[Column] = [F.lit(False)]
    for fk, table, pk in FACT_FOREIGN_KEYS:
        if fk in attached:
            continue
        ok = f"_has_{fk}"
        keys = parents[table].select(F.col(pk).alias(f"_pk_{fk}")).distinct().withColumn(ok, F.lit(True))
        out = out.join(keys, F.col(fk) == F.col(f"_pk_{fk}"), "left").drop(f"_pk_{fk}")
        flags.append(F.col(fk).isNotNull() & F.col(ok).isNull())
    out = out.withColumn("_orphan", reduce(lambda a, b: a | b, flags))
    return out.drop(*[f"_has_{fk}" for fk, _, _ in FACT_FOREIGN_KEYS if fk not in attached])


def load_lookup(staged: DataFrame, code: str) -> tuple[DataFrame, DataFrame]:
    """One label per code, the first seen; returns (stored rows, rows not stored + reason)."""
    has_code = staged.where(F.col(code).isNotNull())
    flagged = _flag_first(has_code, code)
    stored = flagged.where("_is_first").drop("_is_first")
    dup = flagged.where(~F.col("_is_first")).withColumn("reason", F.lit(DUPLICATE_KEY))
    nulls = staged.where(F.col(code).isNull()).withColumn("reason", F.lit(NULL_KEY))
    return stored, dup.drop("_is_first").unionByName(nulls)


def flag_facts(fact: DataFrame, parents: dict[str, DataFrame],
               attached: tuple[str, ...] = (), several: DataFrame | None = None) -> DataFrame:
    """Staged facts with ``_orphan`` and ``_is_first`` (the first non-orphan row of its case).

    ``attached`` names keys looked up in the given parents (see ``_flag_orphans``).
    ``several`` has the facts of all cases with more than one, if they are known.
    """
    flagged = _flag_orphans(fact, parents, attached)
    rivals = flagged if several is None else _flag_orphans(several, parents, attached)
    # Few cases have more than one fact: only theirs are looked up, and the facts stay where they are.
    repeated = sent_if_few(materialize(
        rivals.where(~F.col("_orphan")).groupBy(F.col("case_number").alias("_fkey"))
        .agg(F.min(ORD).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"), "repeated_cases"))
    out = flagged.join(repeated, F.col("case_number") == F.col("_fkey"), "left")
    return (out.withColumn("_is_first", ~F.col("_orphan") & F.col("case_number").isNotNull()
                           & F.coalesce(F.col(ORD) == F.col("_first"), F.lit(True)))
            .drop("_fkey", "_first"))


def load_star(staged: dict[str, DataFrame],
              keep=lambda df, label: df,
              attached: tuple[str, ...] = (),
              several: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the staged star into an empty keyed store.

    Dimensions load first; a fact with an orphan key is skipped; then the first
    staged row per case number is stored.  Returns the stored tables (each with
    ``_ord``) and the reject log (table_name, row_key, reason).  ``keep`` may
    write the stored lookups once; the facts are not written again, as what tells
    the stored ones from the rejects is small.  ``attached`` names fact keys that staging
    looked up in the staged victim and location tables themselves (as
    ``staged_fact`` does), which therefore need no parent check.  ``several`` has
    the facts of all cases with more than one, if they are known.
    """
    loaded: dict[str, DataFrame] = {}
    rejects: list[DataFrame] = []
    for name, code, label in LOOKUPS:
        stored, refused = load_lookup(staged[name], code)
        loaded[name] = stored
        rejects.append(refused.select(
            F.lit(name).alias("table_name"), F.col(code).cast("string").alias("row_key"), "reason"))
        rejects.append(stored.where(F.col(label).isNull()).select(
            F.lit(name).alias("table_name"), F.col(code).cast("string").alias("row_key"),
            F.lit(NULL_LABEL).alias("reason")))
    # The stored lookups are small and every fact is checked against them:
    # ``keep`` may write them once (stacked) before the facts are flagged.
    code_types = {code: dict(staged[name].dtypes)[code] for name, code, _ in LOOKUPS}
    stacked = keep(stack_lookups({name: loaded[name] for name, _, _ in LOOKUPS}), "loaded_lookups")
    loaded.update(split_lookups(stacked, code_types))
    loaded["victim"] = staged["victim"]
    loaded["location"] = staged["location"]

    fact = flag_facts(staged["crime"], loaded, attached, several)
    loaded["crime"] = fact.where("_is_first").select(*FACT_COLUMNS, ORD)
    rejects.append(fact.where(~F.col("_is_first")).select(
        F.lit("crime").alias("table_name"), F.col("case_number").cast("string").alias("row_key"),
        F.when(F.col("_orphan"), F.lit(ORPHAN_KEY)).otherwise(F.lit(DUPLICATE_KEY)).alias("reason")))
    for table, column, limit in TEXT_LIMITS:
        t = loaded[table]
        rejects.append(t.where(F.char_length(F.col(column)) > limit).select(
            F.lit(table).alias("table_name"),
            F.col(PRIMARY_KEYS[table]).cast("string").alias("row_key"),
            F.lit(TOO_LONG).alias("reason")))
    return loaded, reduce(DataFrame.unionByName, rejects)


def drop_internal(df: DataFrame) -> DataFrame:
    """Remove the internal position columns."""
    return df.drop(*[c for c in df.columns if c.startswith("_ord")])
