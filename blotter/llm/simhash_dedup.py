"""Near-duplicate groups by SimHash, with pigeonring filtering.

A fingerprint's 64 bits lie on a ring of ``max_bits + 1`` segments.  If two
fingerprints differ in at most ``max_bits`` bits, there is a segment from which
every chain of consecutive segments stays within its proportional budget: ``k``
segments differ in at most ``k * max_bits / segments`` bits.  The first segment
of such a chain is equal and the first two differ in one bit at most, which is
an equality join: one side lists its two segments as they are, the other also
with each bit of the second segment flipped.  Longer chains and then the full
distance are checked inside that join.

Two segments are too short a key for very many fingerprints: chance meetings grow
with the square of their number.  From ``LONG_KEYS_FROM`` on the key has three
segments, which differ in two bits at most, and both sides list theirs with each bit
of the last two flipped.  Both keys find the same pairs.

Only different fingerprints are compared.  Copies meet once, in the aggregate
that lists the fingerprints.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from blotter.llm.components import linked_groups
from blotter.llm.text import map_texts
from blotter.session import materialize
from blotter.sources.tables import table_path

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Distinct fingerprints from which on chance meetings cost more than the rows of longer keys.
LONG_KEYS_FROM = 100_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned number; 0 without words.

    A bit is set if more than half of the shingles' XXH64 values have it.  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, HASH_SEED)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
    starts = [0, *(gaps[: len(words) - shingle_words] + 1).tolist()]
    ends = [*gaps[shingle_words - 1:].tolist(), len(line)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    # Bits are counted in blocks, as a long text's bits would take 64 times its shingles.
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text_col: str, keep: list[str], shingle_words: int = SHINGLE_WORDS,
                 out: str = "fingerprint") -> DataFrame:
    """The ``keep`` columns and each text's fingerprint as a signed 64-bit number; null counts as empty."""
    def compute(texts):
        return [np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)]

    return map_texts(df, text_col, keep, [StructField(out, LongType())], compute)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, key_segments: int = 2) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in ``prints`` (fp) that differ in at most ``max_bits`` bits.

    The join key is a chain of ``key_segments``, 2 or 3; the pairs do not depend on it.
    """
    segments = max_bits + 1
    key_segments = min(key_segments, segments)
    cuts = [64 * i // segments for i in range(segments + 1)]
    width = [b - a for a, b in zip(cuts, cuts[1:])]

    def signed(bits: int) -> int:
        return bits - (1 << 64) if bits >> 63 else bits

    def chain(i: int, length: int) -> int:
        """The bits of ``length`` segments from segment i on."""
        out = 0
        for k in range(i, i + length):
            k %= segments
            out |= ((1 << width[k]) - 1) << cuts[k]
        return signed(out)

    def keys(flips: bool) -> F.Column:
        found = []
        for i in range(segments):
            own = F.col("fp").bitwiseAND(F.lit(chain(i, key_segments)))
            later = [(i + k) % segments for k in range(1, key_segments)] if flips else []
            turned = [bit for k in later for bit in range(cuts[k], cuts[k + 1])]
            for value in (own, *(own.bitwiseXOR(F.lit(signed(1 << bit))) for bit in turned)):
                found.append(F.struct(F.lit(i).cast("byte").alias("start"), value.alias("key")))
        return F.explode(F.array(*found))

    left = prints.select(F.col("fp").alias("a"), keys(True).alias("k")).select("a", "k.start", "k.key")
    right = prints.select(F.col("fp").alias("b"), keys(key_segments > 2).alias("k")).select("b", "k.start", "k.key")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differ) <= max_bits
    for length in range(segments - 1, 2, -1):
        masks = F.array(*[F.lit(chain(i, length)) for i in range(segments)])
        budget = length * max_bits // segments
        within = (F.bit_count(differ.bitwiseAND(masks[F.col("l.start").cast("int")])) <= budget) & within
    # Each pair is found from both ends, as a bit flipped on one side may be flipped on the other.
    near = left.alias("l").join(right.alias("r"), (F.col("l.start") == F.col("r.start")) &
                                (F.col("l.key") == F.col("r.key")) & (F.col("a") < F.col("b")) & within)
    return near.select("a", "b").distinct()


def near_duplicate_groups(df: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row; the component is the smallest id reachable over links.

    Texts without words share fingerprint 0 and are linked like any others.  A
    null id is never a component's name unless all ids of the group are null.
    """
    marked = materialize(fingerprints(df.select(F.col(id_col).alias("id"), text_col), text_col, ["id"],
                                      shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first")), "distinct")
    groups = linked_groups(near_fingerprints(distinct, max_bits, 3 if distinct.count() >= LONG_KEYS_FROM else 2))
    joined = distinct.join(groups.withColumnRenamed("node", "fp"), "fp")
    smallest = joined.groupBy("group").agg(F.min("first").alias("smallest"))
    linked = joined.join(smallest, "group").select("fp", "smallest")
    names = materialize(distinct.join(linked, "fp", "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("smallest", "first").alias("component_id")), "components")
    return marked.join(names, "fingerprint").select("id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and the smallest doc_id of its near-duplicate group."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicate_groups(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    Rows without a doc_id cannot be named in a group and stay; rows that share
    a doc_id stay or go together.
    """
    groups = near_duplicate_groups(docs, "doc_id", "text")
    dropped = materialize(groups.where(F.col("id") != F.col("component_id")).select(
        F.col("id").alias("doc_id")).distinct(), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
