"""Text scores from a Brown class-based bigram model.

1. Exchange clustering sorts the most frequent words into classes: each word in turn
   moves to the class that most raises the likelihood of the corpus' class bigrams.
2. Every other word joins the class that most raises that likelihood, by how often
   it stands after and before words of each class.  Spark sums these counts per word.
3. All texts are read as classes, and the class bigrams of the learning texts counted.

A token's probability is that of its class after the class before it, times that of
the word in its class.  A word never met may be of any class.  The end of a text has
a class of its own.

The classes and counts of the ``FREQUENT_WORDS`` most frequent words go to every
task; the rarer words of each text meet theirs in a join, so the vocabulary may
outgrow any machine.  Words are known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField

from blotter.llm.text import hashed_words, map_texts, text_slices, utf8
from blotter.session import materialize
from blotter.sources.tables import table_path

FREQUENT_WORDS = 200_000
CLASSED_WORDS = 1000
CLASSES = 48
SWEEPS = 8
SMOOTHING = 0.1
# The end of a text as a token; no word's hash is looked up under it.
END = np.uint64(0)
HELD_TOKENS = 4_000_000
HELD_NEIGHBOURS = 500_000
# After the classes of words come that of a text's end, and one for words without a class (yet).
END_KIND = CLASSES
NO_KIND = CLASSES + 1
KINDS = CLASSES + 2


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the lower-cased words with an END after each text, text of each token)."""
    words, first = hashed_words([t.lower() for t in texts])
    words[words == END] = np.uint64(1)
    ends = first[1:] + np.arange(len(texts))
    out = np.zeros(len(words) + len(texts), np.uint64)
    keep = np.ones(len(out), bool)
    keep[ends] = False
    out[keep] = words
    return out, np.repeat(np.arange(len(texts)), np.diff(first) + 1)


def count_tokens(texts: DataFrame, text_col: str) -> DataFrame:
    """(word, count): how often each token occurs in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def flush():
            word, times = np.unique(np.concatenate(found), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(times)], names=["word", "count"])

        for batch in batches:
            own = utf8(batch.column(0))
            for a, b in text_slices(own):
                found.append(tokens(own[a:b])[0])
                held += len(found[-1])
                if held > HELD_TOKENS:
                    yield flush()
                    found, held = [], 0
        if held:
            yield flush()

    parts = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


class WordTable:
    """Numbers of known words, by hash; ``size`` for all others."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.sorted = words[self.order]
        self.size = len(words)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[words >> np.uint64(42)] = True

    def numbers(self, words: np.ndarray) -> np.ndarray:
        out = np.full(len(words), self.size)
        if self.size:
            maybe = np.flatnonzero(self.seen[words >> np.uint64(42)])
            at = np.minimum(np.searchsorted(self.sorted, words[maybe]), self.size - 1)
            right = self.sorted[at] == words[maybe]
            out[maybe[right]] = self.order[at[right]]
        return out


def count_bigrams(texts: DataFrame, text_col: str, words: np.ndarray) -> np.ndarray:
    """Counts of neighbouring tokens among ``words``, all other words as one more; a text starts after an END."""
    size = len(words) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = WordTable(words), np.zeros(size * size, np.int64)
        for batch in batches:
            own = utf8(batch.column(0))
            for a, b in text_slices(own):
                number = table.numbers(np.concatenate([[END], tokens(own[a:b])[0]]))
                held += np.bincount(number[:-1] * size + number[1:], minlength=size * size)
        cell = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(held[cell])], names=["cell", "count"])

    cells = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "cell long, count long").groupBy(
        "cell").agg(F.sum("count").alias("count")).toPandas()
    out = np.zeros(size * size, np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["count"].to_numpy(np.int64)
    return out.reshape(size, size)


def _weight(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(bigrams: np.ndarray, fixed: list[int], classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each word, from the counts of neighbouring words; ``fixed`` words have a class each.

    A word moves to the class with the largest sum of n * log(n) over class
    bigrams, less that over the classes' own counts: the corpus' log likelihood.
    """
    size = len(bigrams)
    own = np.arange(size) % classes
    own[fixed] = classes + np.arange(len(fixed))
    total = classes + len(fixed)
    member = np.eye(total, dtype=np.int64)[own]
    pairs = member.T @ bigrams @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(size):
            if w in fixed:
                continue
            now = own[w]
            self_count = bigrams[w, w]
            after = np.bincount(own, bigrams[w], total).astype(np.int64)
            before = np.bincount(own, bigrams[:, w], total).astype(np.int64)
            after[now] -= self_count
            before[now] -= self_count
            pairs[now] -= after
            pairs[:, now] -= before
            pairs[now, now] -= self_count
            count = bigrams[w].sum()
            left, right = pairs.sum(1), pairs.sum(0)
            # The gain of each class c: its row, its column and the cell both share, less its own counts.
            rows = (_weight(pairs + after) - _weight(pairs)).sum(1)
            columns = (_weight(pairs + before[:, None]) - _weight(pairs)).sum(0)
            cell = np.diag(pairs)
            shared = (_weight(cell + after + before + self_count) - _weight(cell + after) - _weight(cell + before)
                      + _weight(cell))
            gain = rows + columns + shared - (_weight(left + count) - _weight(left)) - (
                _weight(right + bigrams[:, w].sum()) - _weight(right))
            best = int(np.argmax(gain[:classes]))
            if gain[best] <= gain[now] + 1e-9:
                best = now
            moved += best != now
            own[w] = best
            pairs[best] += after
            pairs[:, best] += before
            pairs[best, best] += self_count
        if not moved:
            break
    return own


def count_neighbours(texts: DataFrame, text_col: str, words: np.ndarray, own: np.ndarray) -> DataFrame:
    """(word, cells) of all words but ``words``, whose classes are ``own``: how often each class stands beside them.

    A cell is count * 2 * KINDS + class, plus KINDS if the class comes after the
    word.  A word has a row per group of ``HELD_NEIGHBOURS`` tokens that holds it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds, found, held = WordTable(words), own.astype(np.uint8), [], 0

        def flush():
            token, before, after = (np.concatenate(c) for c in zip(*found))
            word, number = np.unique(token, return_inverse=True)
            number = number.astype(np.int32) * (2 * KINDS)
            cell, times = np.unique(np.concatenate([number + before, number + KINDS + after]), return_counts=True)
            first = np.searchsorted(cell, np.arange(len(word) + 1) * 2 * KINDS).astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(first), pa.array(
                (times * 2 * KINDS + cell % (2 * KINDS)).astype(np.int32)))
            for i in range(0, len(word), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(word[i:i + 10_000].view(np.int64)), cells[i:i + 10_000]],
                                                 names=["word", "cells"])

        for batch in batches:
            own_texts = utf8(batch.column(0))
            for a, b in text_slices(own_texts):
                token = np.concatenate([[END], tokens(own_texts[a:b])[0]])
                kind = kinds[table.numbers(token)]
                at = np.flatnonzero(kind == NO_KIND)
                found.append((token[at], kind[at - 1], kind[at + 1]))
                held += len(at)
                if held > HELD_NEIGHBOURS:
                    yield from flush()
                    found, held = [], 0
        if held:
            yield from flush()

    return texts.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, cells array<int>")


def best_classes(pairs: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The class each word joins, from its counts of classes before and after it (a row per word).

    The gain is that of ``exchange_classes``, against the class bigrams ``pairs``.
    Only classes that hold a word already are joined.
    """
    def joined(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
        word, kind = np.nonzero(counts)
        # Few different counts occur, so each is weighed once.
        pair, which = np.unique(counts[word, kind] * KINDS + kind, return_inverse=True)
        now = cells[:, pair % KINDS]
        gain = (_weight(now + pair // KINDS) - _weight(now)).T
        return np.add.reduceat(gain[which], np.flatnonzero(np.diff(word, prepend=-1)), axis=0)

    own, times = pairs[:CLASSES], before.sum(1)
    gain = joined(own, after) + joined(pairs[:, :CLASSES].T, before)
    word, kind = np.nonzero(before[:, :CLASSES] * after[:, :CLASSES])
    cell, left, right = pairs[kind, kind], before[word, kind], after[word, kind]
    gain[word, kind] += _weight(cell + left + right) - _weight(cell + left) - _weight(cell + right) + _weight(cell)
    count, which = np.unique(times, return_inverse=True)
    for total in (own.sum(1), pairs.sum(0)[:CLASSES]):
        gain -= (_weight(total + count[:, None]) - _weight(total))[which]
    gain[:, own.sum(1) == 0] = -np.inf
    return np.argmax(gain, axis=1)


def class_words(neighbours: DataFrame, pairs: np.ndarray) -> DataFrame:
    """(word, kind, count): the class and count of each word of ``count_neighbours``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def classed(word, size, cells):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            number = np.repeat(np.cumsum(np.append(False, word[1:] != word[:-1])), size)
            counts = np.bincount(number * 2 * KINDS + cells % (2 * KINDS), cells // (2 * KINDS),
                                 len(starts) * 2 * KINDS).astype(np.int64).reshape(-1, 2 * KINDS)
            before, after = counts[:, :KINDS], counts[:, KINDS:]
            return pa.RecordBatch.from_arrays(
                [pa.array(word[starts]), pa.array(best_classes(pairs, before, after)), pa.array(before.sum(1))],
                names=["word", "kind", "count"])

        rest = [np.empty(0, np.int64)] * 3
        for batch in (b.slice(i, 2000) for b in batches for i in range(0, b.num_rows, 2000)):
            new = [batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy(),
                   batch.column(1).flatten().to_numpy()]
            word, size, cells = (np.concatenate(c) for c in zip(rest, new))
            # The last word may go on in the next batch.
            cut = int(np.argmax(word == word[-1]))
            if cut:
                yield classed(word[:cut], size[:cut], cells[:size[:cut].sum()])
            rest = [word[cut:], size[cut:], cells[size[:cut].sum():]]
        if len(rest[0]):
            yield classed(*rest)

    return neighbours.repartition("word").sortWithinPartitions("word").mapInArrow(
        join, "word long, kind long, count long")


def class_steps(pairs: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """log10 of what a token's probability is, over its word's count and one: by the class before it and its own.

    ``distinct`` is the number of words in each class.  One is added to the count of
    each, and one to the class for all words never met, whose row and column are last.
    """
    known = pairs[:NO_KIND, :NO_KIND]
    rows = np.vstack([known, known.sum(0)]) + SMOOTHING
    chance = rows / rows.sum(1, keepdims=True)
    share = chance / (known.sum(0) + distinct + 1)
    return np.log10(np.column_stack([share, share[:, :CLASSES].sum(1)]))


def _class_bigrams(kinds: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(cell of each token's class after the one before it, text of each token)."""
    kind = np.frombuffer(b"".join(kinds), np.uint8).astype(np.int64)
    return np.append(END_KIND, kind[:-1])[:len(kind)] * KINDS + kind, np.repeat(np.arange(len(kinds)), [*map(len, kinds)])


def count_class_bigrams(texts: DataFrame) -> np.ndarray:
    """Counts of neighbouring classes in the ``kinds`` of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(KINDS * KINDS, np.int64)
        for batch in batches:
            held += np.bincount(_class_bigrams(utf8(batch.column(0)))[0], minlength=KINDS * KINDS)
        cell = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(held[cell])], names=["cell", "count"])

    cells = texts.select("kinds").mapInArrow(count, "cell long, count long").groupBy("cell").agg(
        F.sum("count").alias("count")).toPandas()
    out = np.zeros(KINDS * KINDS, np.int64)
    out[cells["cell"].to_numpy(np.int64)] = cells["count"].to_numpy(np.int64)
    return out.reshape(KINDS, KINDS)


def _fill_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the classes ``found`` (place among the words without a class * 256 + class) into ``kinds``, the last columns."""
    for batch in batches:
        kinds, found = utf8(batch.column(batch.num_columns - 2)), batch.column(batch.num_columns - 1)
        data = np.frombuffer(b"".join(kinds), np.uint8).copy()
        ends = np.cumsum([0, *map(len, kinds)])
        open_ = np.flatnonzero(data == NO_KIND)
        value = found.flatten().to_numpy()
        at = np.repeat(np.searchsorted(open_, ends[:-1]), found.value_lengths().to_numpy()) + (value >> 8)
        data[open_[at]] = value & 255
        whole = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array([whole[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary())],
            names=batch.schema.names[:-1])


def score_texts(df: DataFrame, text_col: str, learn: Column, keep: list[str], classed_words: int = CLASSED_WORDS,
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """The ``keep`` columns, then n_tokens, n_known, train_tokens, base_score and score of each whole text.

    The model learns from the rows where ``learn`` is true.  ``score`` is its log10
    probability of the text, ``base_score`` that of single words with one added to
    each count.  Null counts as an empty text, which is its end alone.  The classes
    start from the ``classed_words`` most frequent words.
    """
    spark = df.sparkSession
    work = df.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)], F.col(text_col).alias("_text"),
                     F.coalesce(learn, F.lit(False)).alias("_learn"))
    training = df.where(learn)
    counts = materialize(count_tokens(training, text_col), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("count"), "word").limit(classed_words + 1).toPandas()["word"].to_numpy(np.int64)
    top = top.view(np.uint64)

    classed = np.append(top[top != END][:classed_words], END)
    bigrams = count_bigrams(training, text_col, classed)
    own = exchange_classes(bigrams, [len(classed) - 1, len(classed)])
    member = np.eye(KINDS, dtype=np.int64)[own]
    first = [(int(w), int(k), int(n)) for w, k, n in zip(classed.view(np.int64), own, bigrams.sum(0)) if n]
    words = materialize(class_words(count_neighbours(training, text_col, classed, own), member.T @ bigrams @ member).union(
        spark.createDataFrame(first, "word long, kind long, count long")), "word-classes")

    inside = words.where(F.col("kind") < CLASSES)
    top = most_frequent(inside, frequent_words)
    # The end of a text comes after the frequent words, and all other words last.
    times = np.concatenate([top["count"].to_numpy(np.int64), [bigrams[:, len(classed) - 1].sum(), 0]])
    shared = spark.sparkContext.broadcast((
        np.append(top["word"].to_numpy(np.int64).view(np.uint64), END), np.log10(times + 1.0),
        np.concatenate([top["kind"].to_numpy(np.int64), [END_KIND, NO_KIND]]).astype(np.uint8)))

    def prepare():
        known, weight, kind_of = shared.value
        frequent = WordTable(known)

        def read(texts):
            token, text = tokens(texts)
            number = frequent.numbers(token)
            rare, n = number == frequent.size, len(texts)
            size, whole = np.bincount(text, minlength=n), kind_of[number].tobytes()
            ends = np.cumsum(size)
            cuts = np.cumsum(np.bincount(text[rare], minlength=n))[:-1]
            return [size, np.bincount(text[weight[number] > 0], minlength=n), np.bincount(text, weight[number], n),
                    [whole[a:b] for a, b in zip(ends - size, ends)], np.split(token[rare].view(np.int64), cuts)]

        return read

    fields = [StructField("n_tokens", LongType()), StructField("known", LongType()), StructField("base", DoubleType()),
              StructField("kinds", BinaryType()), StructField("rare", ArrayType(LongType()))]
    kept = [c for c in work.columns if c != "_text"]
    read = materialize(map_texts(work, "_text", kept, fields, None, prepare).withColumn(
        "_row", F.monotonically_increasing_id()), "frequent-classes")
    rare = read.select("_row", F.posexplode("rare").alias("place", "word")).join(words, "word").groupBy("_row").agg(
        F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain"),
        F.collect_list(F.col("place").cast("long") * 256 + F.col("kind")).alias("found"))
    joined = read.join(rare, "_row", "left").select(
        *kept, "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base"), "kinds",
        F.coalesce("found", F.array().cast("array<long>")).alias("found"))
    whole = materialize(joined.mapInArrow(_fill_kinds, joined.drop("found").schema), "text-classes")

    distinct_of = np.zeros(NO_KIND)
    for kind, n in inside.groupBy("kind").count().collect():
        distinct_of[kind] = n
    steps = class_steps(count_class_bigrams(whole.where("_learn")), distinct_of).ravel()

    def fit(kinds):
        cell, text = _class_bigrams(kinds)
        return [np.bincount(text, steps[cell], len(kinds))]

    return map_texts(whole, "kinds", whole.drop("kinds", "_learn").columns, [StructField("fit", DoubleType())], fit).select(
        *[F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)], "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("base") + F.col("fit")).alias("score"))


def most_frequent(words: DataFrame, size: int) -> pd.DataFrame:
    """The words with the highest counts, at most ``size``; words with the same count come all or not at all.

    The least count is found from how many words have each, so no task or driver gets
    more than ``size`` words.  A corpus has few different counts: n of them need n * n / 2 tokens.
    """
    having = words.groupBy("count").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("count", ascending=False)
    fitting = having["count"][having["words"].cumsum() <= size]
    least = int(fitting.min()) if len(fitting) else np.iinfo(np.int64).max
    return words.where(F.col("count") >= least).toPandas()


def held_out(id_col: str) -> Column:
    """Whether an id is kept from learning: a seventh of all ids, by their checksum."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under the class model and under single-word counts."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_texts(docs, "text", ~held_out("doc_id"), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
