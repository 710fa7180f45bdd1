"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams.

A text's features are the words, the pairs of neighbouring words and the pairs
with one word between (skip-grams) that occur in it, hashed to ``2**HASH_BITS``
coordinates.  The learner keeps a rate per coordinate, so rare features move
quickly and frequent ones settle, and its L1 term leaves most coordinates at
exactly zero: the weights that remain are a small table that every task gets.

Learning uses at most ``max_rows_per_label`` labelled texts of each label,
chosen by a hash of their ids; scoring reads every whole text once and moves
no text between tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from blotter.llm.text import PUNCTUATION, fresh_name, hashed_words, map_texts, mix
from blotter.session import materialize
from blotter.sources.tables import table_path

HASH_BITS = 20
MAX_ROWS_PER_LABEL = 8000
REJECT_AT = 0.7
BIAS = -1


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(feature coordinates with repeats, number of the text each belongs to)."""
    words, first = hashed_words([t.lower() for t in texts], PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owners = [words], [owner]
    for gap, salt in ((1, 0x51), (2, 0x77)):
        same = owner[gap:] == owner[:-gap]
        found.append(mix(words[:-gap] * np.uint64(3) + words[gap:] + np.uint64(salt))[same])
        owners.append(owner[gap:][same])
    shift = np.uint64(64 - HASH_BITS)
    return (np.concatenate(found) >> shift).astype(np.int64), np.concatenate(owners)


def _distinct_features(texts: list[bytes]) -> list[list[np.ndarray]]:
    index, owner = text_features(texts)
    pairs = np.unique(owner << HASH_BITS | index)
    cuts = np.searchsorted(pairs, np.arange(1, len(texts)) << HASH_BITS)
    return [[p.astype(np.int32) for p in np.split(pairs & ((1 << HASH_BITS) - 1), cuts)]]


def ftrl_weights(rows, epochs: int = 5, alpha: float = 2.0, beta: float = 1.0,
                 l1: float = 4.0, l2: float = 0.01) -> tuple[np.ndarray, float]:
    """Weights and bias after FTRL-proximal passes over ``rows`` of (coordinates, label)."""
    size = (1 << HASH_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    rows = [(np.append(index, np.int32(size - 1)), label) for index, label in rows]
    free = np.zeros(size)
    free[-1] = 1  # the bias has no L1 term

    def weights(i):
        pull = np.maximum(np.abs(z[i]) - l1 * (1 - free[i]), 0) * -np.sign(z[i])
        return pull / ((beta + np.sqrt(n[i])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            i, label = rows[k]
            w = weights(i)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[i] + slope * slope) - np.sqrt(n[i])) / alpha
            z[i] += slope - rate * w
            n[i] += slope * slope
    w = weights(np.arange(size))
    return w[:-1], float(w[-1])


def train_toxicity(texts: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                   max_rows_per_label: int = MAX_ROWS_PER_LABEL) -> tuple[np.ndarray, np.ndarray, float]:
    """(coordinates, weights, bias) learned from labelled texts.

    ``labels`` gives 0 or 1 per id; other values, null ids and ids without a
    text teach nothing.  A repeated id counts once, with its larger label.
    Without any labelled text all weights are zero and the bias is -35, a score
    of practically 0.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        F.col("_id").isNotNull() & F.col("_label").isin(0, 1)).groupBy("_id").agg(F.max("_label").alias("_label"))
    sizes = dict(known.groupBy("_label").count().collect())
    chosen = []
    for k in (0, 1):
        # Twice the wanted rows by their hash are left to sort, however many labels there are.
        share = min((2 * max_rows_per_label + 100) / max(sizes.get(k, 0), 1), 1)
        near = F.xxhash64("_id") <= F.lit(min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))
        chosen.append(known.where((F.col("_label") == k) & near).orderBy(F.xxhash64("_id"), "_id").limit(max_rows_per_label))
    # At most 2 * max_rows_per_label ids and labels: small enough for every task.
    sample = F.broadcast(materialize(chosen[0].unionByName(chosen[1]), "labelled"))
    rows = texts.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_t")).join(sample, "_id")
    features = materialize(map_texts(rows, "_t", ["_label"],
                                     [StructField("index", ArrayType(IntegerType()))], _distinct_features),
                           "features")

    def learn(batches):
        import pyarrow as pa

        rows = [(index.values.to_numpy(), label.as_py())
                for batch in batches for label, index in zip(batch.column(0), batch.column(1))]
        if not rows:
            return
        weights, bias = ftrl_weights(rows)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, BIAS)), pa.array(np.append(weights[used], bias))], names=["index", "weight"])

    # The sample's size is fixed, so one task holds it at any scale.
    model = features.coalesce(1).mapInArrow(learn, "index long, weight double").toPandas()
    if model.empty:
        return np.array([], np.int64), np.array([]), -35.0
    used = model["index"] != BIAS
    return (model["index"][used].to_numpy(), model["weight"][used].to_numpy(),
            float(model["weight"][~used].iloc[0]))


def score_toxicity(df: DataFrame, text_col: str, model: tuple[np.ndarray, np.ndarray, float],
                   keep: list[str], out: str = "score") -> DataFrame:
    """The ``keep`` columns and the probability that the whole text is toxic.

    Null counts as an empty text, whose score is that of the bias alone.
    """
    index, weight, bias = model

    def prepare():
        dense = np.zeros(1 << HASH_BITS)
        dense[index] = weight
        used = dense != 0

        def score(texts):
            found, owner = text_features(texts)
            hit = used[found]
            pairs = np.unique(owner[hit] << HASH_BITS | found[hit])
            total = np.bincount(pairs >> HASH_BITS, dense[pairs & ((1 << HASH_BITS) - 1)], len(texts))
            return [1 / (1 + np.exp(-np.clip(total + bias, -35, 35)))]

        return score

    return map_texts(df, text_col, keep, [StructField(out, DoubleType())], None, prepare)


def held_out(id_col: str) -> Column:
    """Whether an id is kept from learning: a third of all ids, by their checksum."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def documents_model(spark: SparkSession, docs: DataFrame, data_dir: str):
    """The model learned from the labelled documents that are not held out."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out("doc_id"))
    return train_toxicity(docs, labels, "doc_id", "text", "toxic")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.7 on)."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score_toxicity(docs, "text", documents_model(spark, docs, data_dir), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents whose toxicity score is under 0.7, with all their columns."""
    score = fresh_name(docs, "toxicity")
    scored = score_toxicity(docs, "text", documents_model(spark, docs, data_dir), docs.columns, score)
    return scored.where(F.col(score) < REJECT_AT).drop(score)
