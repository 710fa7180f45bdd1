"""Ranked lexical search: the best documents for each of many queries, exactly.

Two passes read the documents and shuffle only small results.  The first counts
what the weights need.  In the second every task keeps posting lists of the
queries' terms for a bounded batch of its documents and answers all queries
on it, in two manners.  Short lists are summed, term at a time, into accumulators
that then act as one list with a known highest score.  This list and the long ones
are read document at a time, a range of documents after another.  Lists whose
highest scores together cannot reach the query's current last place are not
walked through; they are only looked up for documents that can still reach it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.text import PUNCTUATION, hashed_words, text_slices, utf8
from blotter.sources.tables import table_path

TOP = 50
# Queries are answered in groups whose terms, counted once per query, stay below this number.
TERMS_AT_ONCE = 500_000
# Postings held by a task at a time, and the documents of one range.
POSTINGS_AT_ONCE = 1 << 21
RANGE = 1 << 12
# A list is short if it holds at most one in this many documents of the batch.
SHORT_SHARE = 16
NO_ID = -(1 << 63)


def distinct_terms(text: bytes) -> np.ndarray:
    """The hashes of a text's terms, each once: runs of letters, digits and non-ASCII characters, A-Z as a-z."""
    return np.unique(hashed_words([text.lower()], PUNCTUATION)[0])


def query_groups(queries: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, np.ndarray]]]:
    """(id, terms) of every query, in groups of bounded size; rows with the same id are one query."""
    group, held, last = [], 0, None
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).orderBy("id")
    for row in rows.toLocalIterator():
        terms = distinct_terms(bytes(row["text"] or b""))
        if last is not None and last[0] == row["id"]:
            last = (last[0], np.union1d(last[1], terms))
            continue
        if last is not None:
            group.append(last)
            held += len(last[1])
            if held >= TERMS_AT_ONCE:
                yield group
                group, held = [], 0
        last = (row["id"], terms)
    if last is not None:
        yield [*group, last]


def matched_terms(texts: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of each text's known terms, and every text's number of terms."""
    words, first = hashed_words([t.lower() for t in texts], PUNCTUATION)
    lengths = np.diff(first)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[at] == words
    pairs = np.repeat(np.arange(len(texts)), lengths)[known] * len(terms) + at[known]
    pairs, times = np.unique(pairs, return_counts=True)
    return pairs // len(terms), pairs % len(terms), times, lengths


def count_terms(docs: DataFrame, text_col: str, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """(documents with a term, all their terms, documents that hold each of ``terms``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            texts = utf8(batch.column(0))
            for a, b in text_slices(texts):
                _, term, _, lengths = matched_terms(texts[a:b], terms)
                found[:-2] += np.bincount(term, minlength=len(terms))
                found[-2:] += np.count_nonzero(lengths), lengths.sum()
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "term long, n long")
    total = np.zeros(len(terms) + 2, np.int64)
    # One row per term of the group at most.
    for row in counted.groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    return int(total[-2]), int(total[-1]), total[:-2]


class BestDocuments:
    """The best documents of one query so far: highest score first, equal scores by ascending id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def needed(self) -> int:
        """The lowest score that can still enter."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents with their scores."""
        good = scores >= self.needed
        ids, scores = np.concatenate([self.ids, ids[good]]), np.concatenate([self.scores, scores[good]])
        order = np.lexsort((ids, -scores))[: self.size]
        self.ids, self.scores = ids[order], scores[order]


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: BestDocuments) -> None:
    """Add the documents with the highest summed scores to ``best``.

    Every list has ascending document numbers and the score its term gives each;
    ``ids`` has the id of each document number.
    """
    short = [own for own in lists if len(own[0]) * SHORT_SHARE <= len(ids)]
    sources = [own for own in lists if len(own[0]) * SHORT_SHARE > len(ids)]
    if short:
        documents, place = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(documents), np.int64)
        np.add.at(sums, place, np.concatenate([s for _, s in short]))
        sources.append((documents, sums))
    sources.sort(key=lambda own: int(own[1].max()))
    bounds = np.cumsum([int(own[1].max()) for own in sources])
    for low in range(0, len(ids), RANGE):
        high = min(low + RANGE, len(ids))
        # The first so many lists cannot lift a document into the result without one of the others.
        looked_up = int(np.searchsorted(bounds, best.needed))
        if looked_up == len(sources):
            return
        sums = np.zeros(high - low, np.int64)
        for documents, scores in sources[looked_up:]:
            a, b = np.searchsorted(documents, (low, high))
            sums[documents[a:b] - low] += scores[a:b]
        found = np.flatnonzero(sums)
        sums = sums[found]
        for k in range(looked_up - 1, -1, -1):
            can = sums + bounds[k] >= best.needed
            found, sums = found[can], sums[can]
            if not len(found):
                break
            documents, scores = sources[k]
            at = np.minimum(np.searchsorted(documents, found + low), len(documents) - 1)
            sums += np.where(documents[at] == found + low, scores[at], 0)
        best.add(ids[found + low], sums)


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """The whole-number weight of terms held by so many of all documents."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def search(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_id: str, query_text: str,
           top: int = TOP) -> DataFrame:
    """The ``top`` documents of every query: item_id, rank, doc_id, score.

    A term's part of a score falls with the documents that hold it and rises with its
    occurrences in the document, less so in long documents.  Only scores above 0
    count; equal scores rank by ascending id.  Ids of documents are whole numbers; a
    null one ranks before all others.  Null and empty texts match nothing, and repeated
    rows are documents of their own.  Queries with the same id are one query
    with the terms of all; null is an id like any other.  Terms are known by 64-bit hashes.
    """
    spark = docs.sparkSession
    id_type = queries.schema[query_id].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    answers = [_search_group(docs, id_col, text_col, group, top, id_type)
               for group in query_groups(queries, query_id, query_text)]
    if not answers:
        return spark.createDataFrame([], schema)
    out = answers[0]
    for more in answers[1:]:
        out = out.unionAll(more)
    return out


def _search_group(docs: DataFrame, id_col: str, text_col: str, group: list[tuple[object, np.ndarray]], top: int,
                  id_type: str) -> DataFrame:
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([own for _, own in group]))
    if not len(terms):
        return spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    documents, total, holding = count_terms(docs, text_col, terms)
    shared = spark.sparkContext.broadcast((terms, term_weights(documents, holding),
                                           [np.searchsorted(terms, own) for _, own in group]))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, wanted = shared.value
        best = [BestDocuments(top) for _ in wanted]
        ids, parts, seen, postings = [], [], 0, 0

        def flush() -> None:
            nonlocal ids, parts, seen, postings
            if postings:
                number, term, score = (np.concatenate(own) for own in zip(*parts))
                order = np.argsort(term, kind="stable")
                number, score = number[order], score[order]
                ends = np.cumsum(np.bincount(term, minlength=len(terms)))
                names = np.concatenate(ids)
                for own, result in zip(wanted, best):
                    lists = [(number[a:b], score[a:b]) for a, b in zip(np.where(own > 0, ends[own - 1], 0), ends[own])
                             if a < b]
                    if lists:
                        search_lists(lists, names, result)
            ids, parts, seen, postings = [], [], 0, 0

        for batch in batches:
            texts = utf8(batch.column(0))
            names = batch.column(1).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for a, b in text_slices(texts):
                text, term, times, lengths = matched_terms(texts[a:b], terms)
                length = 50 + 50 * lengths * documents // max(total, 1)
                score = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
                ids.append(names[a:b])
                parts.append((text + seen, term, score))
                seen += b - a
                postings += len(term)
                if postings >= POSTINGS_AT_ONCE:
                    flush()
        flush()
        item = np.repeat(np.arange(len(best)), [len(r.ids) for r in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(np.concatenate([r.ids for r in best])),
             pa.array(np.concatenate([r.scores for r in best]))], names=["item", "doc_id", "score"])

    found = docs.select(F.col(text_col).cast("string"), F.col(id_col).cast("long")) \
        .mapInArrow(answer, "item long, doc_id long, score long").withColumn("part", F.spark_partition_id() % 256)
    # The best of some tasks first, then of all: no query's candidates from all tasks meet in one.
    for keys in (["item", "part"], ["item"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = spark.createDataFrame([(i, own[0]) for i, own in enumerate(group)], f"item long, item_id {id_type}")
    return found.join(names, "item").select(
        "item_id", F.col("rank").cast("int").alias("rank"),
        F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    items = spark.read.parquet(table_path(data_dir, "benchmark"))
    return search(docs, "doc_id", "text", items, "item_id", "text")
