"""Order-aware operators: first appearance, gap-free ids and key lookups.

Row order of the input is carried as a numeric column (``_ord``), so these
operators never depend on how Spark happens to partition the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import materialize

ORD = "_ord"

# Rows per numbering bucket: each bucket is numbered by one task.
BUCKET_BITS = 20

# Keys whose ids are broadcast, and the share of rows read to find the busiest.
BUSY_KEYS = 1000
BUSY_SAMPLE = 0.01

# The number by which ``attach_busy_keys`` spreads rows over tasks.
PLACED_BY = "_placed_by"

# Keys that are sent to every task at most; more are joined by a shuffle.
FEW_KEYS = 5_000_000


def first_seen(df: DataFrame, keys: list[str], order: str = ORD) -> DataFrame:
    """One row per distinct key tuple (nulls equal) with its first position.

    A hash aggregate with map-side partial aggregation, so a key holding a
    large share of the rows costs no more than any other.
    """
    return df.groupBy(*keys).agg(F.min(order).alias(order))


def first_per_key(df: DataFrame, key: str | list[str], order: str = ORD) -> DataFrame:
    """The first row of each key by ``order``; rows with a null key are kept once per key too.

    Takes the minimum position per key with a partial aggregate and joins back
    on (key, position), which is unique, so a hot key never lands in one task
    as a whole group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    l, r = df.alias("_l"), firsts.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    cond.append(F.col(f"_l.{order}") == F.col("_r._first"))
    return l.join(r, reduce(lambda a, b: a & b, cond), "left_semi")


def dense_ids(df: DataFrame, id_col: str, order: str = ORD,
              bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Number rows 1..n by ``order`` (unique, non-null), with no global sort.

    Rows are cut into ordered buckets of the position value; each bucket is
    numbered by its own window task and shifted by the row count of all
    earlier buckets.  Only the table of bucket sizes, one row per bucket, is
    ordered globally, and it is broadcast because its size is bounded by the
    position range divided by the bucket width.
    """
    bucket = "_bucket"
    staged = df.withColumn(bucket, F.shiftright(F.col(order), bucket_bits)).repartition(bucket)
    sizes = staged.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        bucket,
        (F.sum("_n").over(Window.orderBy(bucket)) - F.col("_n")).alias("_offset"),
    )
    within = F.row_number().over(Window.partitionBy(bucket).orderBy(order))
    numbered = staged.withColumn("_within", within)
    out = numbered.join(F.broadcast(offsets), bucket, "inner")
    out = out.withColumn(id_col, (F.col("_offset") + F.col("_within")).cast("long"))
    return out.drop(bucket, "_within", "_offset")


def attach_keys(df: DataFrame, dim: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Left join ``dim``'s id onto ``df`` by its natural columns, null matching null."""
    l = df.alias("_a")
    r = dim.select(*keys, id_col).alias("_b")
    cond = reduce(lambda a, b: a & b, [F.col(f"_a.{k}").eqNullSafe(F.col(f"_b.{k}")) for k in keys])
    return l.join(r, cond, "left").select("_a.*", F.col(f"_b.{id_col}").alias(id_col))


def attach_busy_keys(df: DataFrame, dim: DataFrame, keys: list[str], id_col: str,
                     fraction: float = BUSY_SAMPLE, keep_place: bool = False,
                     if_read: bool = False) -> DataFrame:
    """``attach_keys`` for a large dimension some of whose keys hold a large share of the rows.

    A sample of the rows tells which keys are busy.  The ids of at most ``BUSY_KEYS``
    of them are broadcast, and their rows are spread over all tasks of the shuffled
    join that looks up the others.  The sample only decides which way a row takes:
    each row gets its id either way.  With ``keep_place`` the column ``PLACED_BY`` stays:
    rows equal in all but their position are equal in it, and grouping by it too needs no
    further shuffle.  With ``if_read`` Spark leaves both joins and the shuffle out where the
    id is not read, as they cannot change the number of rows.
    """
    rows = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    busy = rows.orderBy(F.desc("_rows"), *keys).limit(BUSY_KEYS).alias("_k")
    cond = reduce(lambda a, b: a & b, [F.col(f"_k.{k}").eqNullSafe(F.col(f"_d.{k}")) for k in keys])
    ids = dim.alias("_d").join(F.broadcast(busy), cond).select("_d.*")

    # Keys that share a number lie in one row and are told apart by their columns.
    def numbered(table: DataFrame, number: str, same: str) -> DataFrame:
        return table.groupBy(_key_number(keys).alias(number)).agg(F.collect_list(F.struct(*keys, id_col)).alias(same))

    def own_id(same: str) -> Column:
        match = lambda e: reduce(lambda a, b: a & b, [e[k].eqNullSafe(F.col(k)) for k in keys])
        return F.get(F.filter(same, match), F.lit(0))[id_col]

    known = df.withColumn("_number", _key_number(keys)).join(
        F.broadcast(numbered(ids, "_number", "_busy")), "_number", "left").withColumn("_busy_id", own_id("_busy"))
    # One number decides where a row goes: its place's, or its own if the id is known already.
    own = F.xxhash64(*[c for c in df.columns if not (keep_place and c == ORD)])
    known = known.withColumn(PLACED_BY, F.when(F.col("_busy_id").isNull(), F.col("_number")).otherwise(own)).drop("_busy")
    placed = known if if_read else known.repartition(PLACED_BY)
    found = placed.join(numbered(dim, PLACED_BY, "_same"), PLACED_BY, "left").withColumn(
        id_col, F.coalesce("_busy_id", own_id("_same")))
    return found.select(*df.columns, id_col, *([PLACED_BY] if keep_place else []))


def _key_number(keys: list[str]) -> Column:
    """A number for a key tuple; nulls count by their column."""
    return F.xxhash64(*[c for k in keys for c in (F.col(k), F.isnull(k))])


def positions_among(rows: DataFrame, targets: DataFrame, order: str = ORD,
                    out: str = "_position", bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """For each target position, its 1-based rank among the positions in ``rows``.

    ``targets`` holds positions that occur in ``rows``.  The rank is the row
    count of all earlier buckets (a small table of bucket sizes) plus the rows
    of the target's own bucket up to it, found by a running count over that
    bucket alone.  Only the buckets that hold a target are shuffled, and each
    is at most 2**bucket_bits positions wide.
    """
    bucket = "_bucket"
    pos = rows.select(F.col(order).alias("_p")).withColumn(bucket, F.shiftright("_p", bucket_bits))
    sizes = pos.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select(
        bucket, (F.sum("_n").over(Window.orderBy(bucket)) - F.col("_n")).alias("_before"))
    tgt = (targets.select(F.col(order).alias("_p")).distinct()
           .withColumn(bucket, F.shiftright("_p", bucket_bits)))
    # The set of target buckets is bounded by the number of buckets.
    wanted = F.broadcast(tgt.select(bucket).distinct())
    merged = (pos.join(wanted, bucket, "left_semi").withColumn("_t", F.lit(0))
              .unionByName(tgt.withColumn("_t", F.lit(1))))
    running = F.sum(1 - F.col("_t")).over(
        Window.partitionBy(bucket).orderBy("_p", "_t").rowsBetween(Window.unboundedPreceding, 0))
    inside = merged.withColumn("_k", running).where(F.col("_t") == 1)
    ranked = inside.join(F.broadcast(before), bucket).select(
        F.col("_p").alias(order), (F.col("_before") + F.col("_k")).alias(out))
    return targets.join(ranked, order, "left")


def sent_if_few(keys: DataFrame) -> DataFrame:
    """A written table of keys, marked to be sent to all tasks when it has at most ``FEW_KEYS`` rows."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose non-null ``key`` occurs once, rows whose key repeats).

    Only the keys are shuffled, so what has to bring the rows of a key together
    moves those of repeated keys alone.  With very many repeated keys all rows are
    in the second table.
    """
    keys = materialize(df.groupBy(F.col(key).alias("_again")).count().where("count > 1").select("_again"), "repeated-keys")
    if keys.count() > FEW_KEYS:
        return df.where(F.lit(False)), df
    again = F.col(key) == F.col("_again")
    return df.join(F.broadcast(keys), again, "left_anti"), df.join(F.broadcast(keys), again, "left_semi")


def distinct_rows(df: DataFrame, key: str, columns: list[str], order: str = ORD) -> tuple[DataFrame, DataFrame]:
    """The distinct rows over ``columns``, ``key`` among them, with their first position, in two tables.

    The first has the rows whose key occurs once, where they lie: they equal no other.  The
    second, which is written, has those of all other keys; only their rows are shuffled.
    """
    once, again = split_repeated(df.select(*columns, order).where(F.col(key).isNotNull()), key)
    others = again.unionByName(df.select(*columns, order).where(F.col(key).isNull()))
    return once, materialize(first_seen(others, columns, order), "repeated-rows")


def rows_with_keys(table: DataFrame, probe: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``table`` whose key tuple also occurs in ``probe`` (nulls equal).

    ``table`` is large and ``probe`` small (a day's delivery, a batch): the
    large side is only scanned and probed against the probe keys, which Spark
    broadcasts when their measured size allows, instead of shuffling the
    large side.
    """
    small = probe.select(*keys).distinct()
    cond = reduce(lambda a, b: a & b, [F.col(f"_t.{k}").eqNullSafe(F.col(f"_s.{k}")) for k in keys])
    return table.alias("_t").join(small.alias("_s"), cond, "left_semi")


def keys_present(table: DataFrame, probe: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct key tuples of the small ``probe`` that also occur in the large ``table`` (nulls equal)."""
    return rows_with_keys(table.select(*keys), probe, keys).distinct()
