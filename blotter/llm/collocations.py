"""Phrases whose words occur together far more often than apart, by dynamic itemset counting.

Every word is hashed once.  The texts, as hashed words, are dealt into shards, which
are scanned one after another, round and round.  Each scan counts phrases of all lengths side by side.  Single words count
from the first scan on.  A longer phrase joins as soon as the phrase without its
last word and the one without its first word have both reached the threshold, in
whichever shard that happens, and is counted in exactly one full cycle of shards.

A phrase is counted at the place its hash gives it, and which places have reached
the threshold is passed to the next scan as a set of bits.  A place shared by several
phrases only lets more phrases be counted, for a last pass counts those that may be
frequent once more, by their text, and all figures come from that count.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import length_slices, located_words, utf8
from blotter.session import materialize, work_path
from blotter.sources.tables import table_path

LONGEST = 4
SHARDS = 4
SLICE_BYTES, CODES_BYTES = 1 << 20, 1 << 17
SUPPORT = 30
CONTAINED_SHARE = 80
TOP = 2000
SCALE = 2_000_000
# There is about one place per word of the texts, within these bounds (a set of 2**30 bits is 128 MB).
FEWEST_PLACES, MOST_PLACES = 1 << 16, 1 << 30
# The counts of so many neighbouring places travel as one row; a place within them has 16 bits.
BLOCK = 1 << 16
COUNTS_AT_ONCE = 1 << 22
# A task's last counts are sent on early at so many phrases (about 200 MB).
PHRASES_AT_ONCE = 1 << 20

PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
BREAKS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
NEXT_WORD, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC4CEB9FE1A85EC53)


class Words:
    """The words of a slice of texts in order, with a gap wherever a piece of text ends.

    ``hashes`` tell words of different languages apart and are 0 in gaps; ``codes`` are their upper halves.
    """

    def __init__(self, texts: list[bytes], langs: list[str]):
        self.data = b"\n".join(texts).lower()
        hashes, starts, ends = located_words(self.data, BREAKS)
        self.first = np.cumsum([0] + [len(t) + 1 for t in texts])
        before = np.searchsorted(starts, self.first)
        self.number = np.diff(before)
        own = {lang: located_words(f"lang:{lang}".encode(), np.zeros(256, bool))[0][0] for lang in set(langs)}
        hashes ^= np.repeat(np.array([own[lang] for lang in langs], np.uint64), self.number)
        piece = np.cumsum(PIECE_ENDS[np.frombuffer(self.data, np.uint8)], dtype=np.int32)[starts]
        gaps = np.flatnonzero(piece[1:] != piece[:-1]) + 1
        # One bit is always set, so that no word looks like a gap.
        self.hashes = np.insert(hashes | np.uint64(1 << 32), gaps, 0)
        self.codes = (self.hashes >> np.uint64(32)).astype(np.uint32)
        self.starts, self.ends = np.insert(starts, gaps, 0), np.insert(ends, gaps, 0)
        self.bounds = before + np.searchsorted(gaps, before, "right")

    def text_codes(self) -> list[bytes]:
        """The codes of each text."""
        return [self.codes[a:b].tobytes() for a, b in zip(self.bounds[:-1], self.bounds[1:])]

    def phrase(self, at: int, length: int) -> str:
        """The phrase of ``length`` words from position ``at`` on, joined by single spaces."""
        return b" ".join(self.data[self.starts[at]:self.ends[at + length - 1]].split()).decode("utf-8", "replace")


def phrase_keys(words: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """For phrases of one word, of two and so on: the hash of the phrase from each position on."""
    keys = words.astype(np.uint64)
    for length in range(1, longest + 1):
        yield keys
        keys = keys[:-1] * NEXT_WORD + words[length:]


def phrase_places(codes: np.ndarray, longest: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, of two and so on: their places among ``size``, and whether they are free of gaps.

    The longest phrases have the upper half of the places.
    """
    whole = codes != 0
    for length, keys in enumerate(phrase_keys(codes, longest), 1):
        places = (keys * SPREAD) >> np.uint64(66 - size.bit_length())
        yield places + np.uint64(size // 2 if length == longest else 0), whole
        whole = whole[:-1] & whole[1:]


def holds(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bit at each place is set."""
    return (bits[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def both(shorter: np.ndarray) -> np.ndarray:
    """Whether the two shorter phrases within each phrase are marked."""
    return shorter[:-1] & shorter[1:]


def marked(at: np.ndarray, size: int) -> np.ndarray:
    out = np.zeros(size, bool)
    out[at] = True
    return out


def slices_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str]]]:
    """The words of slices of texts and each text's language; the columns are text and language."""
    for batch in batches:
        texts, langs = batch.column(0), batch.column(1).to_pylist()
        for a, b in length_slices(pc.binary_length(texts).fill_null(0).to_pylist(), SLICE_BYTES):
            yield Words(utf8(texts.slice(a, b - a)), langs[a:b]), langs[a:b]


def coded_texts(texts: DataFrame) -> DataFrame:
    """Every text as the codes of its words."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in slices_of_words(batches):
            yield pa.RecordBatch.from_arrays([pa.array(words.text_codes(), pa.binary())], names=["codes"])

    return texts.select("text", "lang").mapInArrow(code, "codes binary")


def joined_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The codes of many texts at once, with gaps between them."""
    for batch in batches:
        codes = batch.column(0)
        for a, b in length_slices(pc.binary_length(codes).to_pylist(), CODES_BYTES):
            yield np.frombuffer(bytes(4).join(codes.slice(a, b - a).to_pylist()), np.uint32)


def scan_shard(shard: DataFrame, now, before, support: int, longest: int) -> DataFrame:
    """Counts, in parts, of the phrases active by the set of bits ``now`` whose cycle had not begun by ``before``.

    A phrase is active if both shorter phrases within it are in the set.  Both are broadcast sets;
    ``before`` is None in the first cycle, when single words count too.
    Places that are in ``now`` have reached the threshold and are counted no further.  A row holds
    the ``places`` met in one ``block`` and how often (``times``, at most ``support``).
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []

        def counted() -> pa.RecordBatch:
            places, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            times = np.minimum(times, support).astype(np.min_scalar_type(support))
            blocks, first = np.unique(places // BLOCK, return_index=True)
            places = (places % BLOCK).astype(np.uint16)
            return pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int32()), *(pa.array([part.tobytes() for part in np.split(values, first[1:])], pa.binary())
                                                 for values in (places, times))], names=["block", "places", "times"])

        for codes in joined_codes(batches):
            active = counted_before = None
            for places, whole in phrase_places(codes, longest, len(now.value) * 64):
                active = whole if active is None else both(active)
                at = np.flatnonzero(active)
                reached = holds(now.value, places[at])
                if before is not None:
                    counted_before = whole if counted_before is None else both(counted_before)
                    old = counted_before[at]
                    counted_before = marked(at[old][holds(before.value, places[at[old]])], len(places))
                    waiting.append(places[at[~reached & ~old]].astype(np.uint32))
                else:
                    waiting.append(places[at[~reached]].astype(np.uint32))
                active = marked(at[reached], len(places))
            if sum(map(len, waiting)) >= COUNTS_AT_ONCE:
                yield counted()
        if any(map(len, waiting)):
            yield counted()

    return shard.select("codes").mapInArrow(count, "block int, places binary, times binary")


def add_counts(parts: DataFrame, support: int) -> DataFrame:
    """One row per block: the counts below ``support``, and as bits (``reached``) which places are not below it."""
    kind = np.min_scalar_type(support)

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for places, times in zip(rows["places"].to_pylist(), rows["times"].to_pylist()):
            total[np.frombuffer(places, np.uint16)] += np.frombuffer(times, kind)
        below = np.flatnonzero((total > 0) & (total < support))
        return pa.table({
            "block": rows["block"].slice(0, 1),
            "places": pa.array([below.astype(np.uint16).tobytes()], pa.binary()),
            "times": pa.array([total[below].astype(kind).tobytes()], pa.binary()),
            "reached": pa.array([np.packbits(total >= support, bitorder="little").tobytes()], pa.binary())})

    return parts.groupBy("block").applyInArrow(add, "block int, places binary, times binary, reached binary")


def frequent_places(shards: list[DataFrame], words: int, support: int, longest: int) -> np.ndarray:
    """A set of bits with those of every phrase that occurs at least ``support`` times in its language."""
    context = shards[0].sparkSession.sparkContext
    size = min(max(1 << words.bit_length(), FEWEST_PLACES), MOST_PLACES)
    # The sets before each scan of the last cycle, and the current one.
    reached = deque([np.zeros(size // 64, np.uint64)], maxlen=len(shards) + 1)
    shorter = slice(size // 128)
    totals, scan = None, 0
    while scan < len(shards) or (reached[-1][shorter] != reached[0][shorter]).any():
        # Equal sets a cycle apart mean that no phrase is left whose cycle has not ended.
        now = context.broadcast(reached[-1])
        before = context.broadcast(reached[0]) if scan >= len(shards) else None
        parts = scan_shard(shards[scan % len(shards)], now, before, support, longest)
        if totals is not None:
            parts = totals.select(parts.columns).unionAll(parts)
        totals = materialize(add_counts(parts, support), "phrase-counts")
        # The number of places bounds what is collected.
        found = totals.select("block", "reached").toArrow()
        bits = reached[-1].copy()
        for block, own in zip(found["block"].to_pylist(), found["reached"].to_pylist()):
            bits[block * BLOCK // 64:(block + 1) * BLOCK // 64] |= np.frombuffer(own, np.uint64)
        reached.append(bits)
        now.destroy()
        if before:
            before.destroy()
        scan += 1
    return reached[-1]


def phrase_parts(texts: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """(lang, phrase, words, n), in parts, of the phrases in the set of bits, and each language's words under length 0.

    A task adds up its texts, so that a phrase leaves it once and not with every slice.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts by key, and in the same order what each key stands for: its text is made once for many slices.
        times, found = {}, ([], [], [])

        def meet(*phrase) -> None:
            for own, value in zip(found, phrase):
                own.append(value)

        def counted() -> pa.RecordBatch:
            kinds = pa.string(), pa.string(), pa.int8(), pa.int64()
            out = pa.RecordBatch.from_arrays([pa.array(own, kind) for own, kind in zip((*found, times.values()), kinds)],
                                             names=["lang", "phrase", "words", "n"])
            for own in (times, *found):
                own.clear()
            return out

        for words, langs in slices_of_words(batches):
            for lang, n in zip(langs, words.number.tolist()):
                if lang not in times:
                    times[lang] = 0
                    meet(lang, "", 0)
                times[lang] += n
            every = zip(phrase_keys(words.hashes, longest), phrase_places(words.codes, longest, len(shared.value) * 64))
            active = None
            for length, (keys, (places, whole)) in enumerate(every, 1):
                wanted = np.flatnonzero(whole if active is None else both(active))
                wanted = wanted[holds(shared.value, places[wanted])]
                active = marked(wanted, len(places))
                keys, first, own = np.unique(keys[wanted], return_index=True, return_counts=True)
                first = wanted[first]
                text = np.searchsorted(words.first, words.starts[first], "right") - 1
                for key, at, n, i in zip(keys.tolist(), first.tolist(), own.tolist(), text.tolist()):
                    if key in times:
                        times[key] += n
                    else:
                        times[key] = n
                        meet(langs[i], words.phrase(at, length), length)
            if len(times) >= PHRASES_AT_ONCE:
                yield counted()
        if times:
            yield counted()

    return texts.select("text", "lang").mapInArrow(count, "lang string, phrase string, words byte, n long")


def count_phrases(texts: DataFrame, frequent: np.ndarray, longest: int) -> DataFrame:
    """``phrase_parts`` with one row per phrase."""
    return phrase_parts(texts, frequent, longest).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def score_phrases(counts: DataFrame, support: int, contained_share: int) -> DataFrame:
    """Every candidate's weakest cut, without those that mostly occur inside a longer candidate: lang, phrase, a, l, r, score."""
    def words_from(first, number):
        return F.concat_ws(" ", F.slice("parts", first, number))

    candidates = counts.where((F.col("words") >= 2) & (F.col("n") >= support)).withColumnRenamed("n", "a")
    candidates = candidates.withColumn("parts", F.split("phrase", " ")).withColumn("words", F.col("words").cast("int"))
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "cut", words_from(F.lit(1), F.col("cut")).alias("left"),
        words_from(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"cast(cast(a as decimal(20,0)) * {SCALE} div (l + r) as long)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    spans = F.expr("""flatten(transform(sequence(2, words - 1), k ->
        transform(sequence(1, words - k + 1), i -> array_join(slice(parts, i, k), ' '))))""")
    inner = candidates.where("words > 2").select("lang", F.explode(spans).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return weakest.join(inner, ["lang", "phrase"], "left") \
        .where(F.expr(f"longer is null or cast(longer as decimal(20,0)) * 100 < cast(a as decimal(20,0)) * {contained_share}")) \
        .select("lang", "phrase", "a", "best.l", "best.r", "best.score")


def mine_phrases(df: DataFrame, text_col: str, lang_col: str, support: int = SUPPORT, longest: int = LONGEST,
                 contained_share: int = CONTAINED_SHARE, top: int = TOP, shards: int = SHARDS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to ``longest`` words, all within a piece of text without punctuation
    or line break; only A-Z are lower-cased.  ``a`` counts the phrase, ``l`` and ``r`` the
    parts of its weakest cut, ``n`` all words of the language.  A phrase goes if a longer
    candidate around it has at least ``contained_share`` percent of its count.  Null texts
    are empty, a null language is ``und``, repeated rows count each time; an empty table
    gives no phrases.
    """
    spark = df.sparkSession
    texts = df.select(F.col(text_col).cast("string").alias("text"),
                      F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    path = work_path(spark, "phrase-shards")
    coded_texts(texts).withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")) \
        .write.partitionBy("shard").option("compression", "zstd").parquet(path)
    coded = spark.read.schema("codes binary, shard int").parquet(path)
    words = (coded.select(F.sum(F.octet_length("codes"))).first()[0] or 0) // 4
    frequent = frequent_places([coded.where(F.col("shard") == s) for s in range(shards)], words, support, longest)
    counts = materialize(count_phrases(texts, frequent, longest), "frequent-phrases")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts, support, contained_share).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return mine_phrases(spark.read.parquet(table_path(data_dir, "documents")), "text", "lang")
