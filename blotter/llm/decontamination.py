"""Benchmark passages in training texts, also reworded ones, by latent semantic retrieval.

1. Every text is cut into blocks of ``BLOCK_WORDS`` words.  Blocks and items are vectors
   of all words that the benchmark's items hold, weighted by TF-IDF.
2. A randomised SVD gives the directions in which the blocks vary most: each task
   multiplies its blocks with random test vectors and back, Spark sums the
   products per word, and only that words-by-``DIRECTIONS`` table is decomposed.
3. Windows of blocks that can hold a benchmark item are compared with it by cosine
   in the latent space.
4. For the windows found, a longest common subsequence must cover most of the
   item's words, and also half of its last words, where the answer stands.

The benchmark is the query set.  It is handled in groups of ``ITEMS_AT_ONCE``
items, so what a task holds of it stays bounded.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from blotter.llm.text import fresh_name, hashed_words, map_texts, text_slices, utf8
from blotter.sources.tables import table_path

BLOCK_WORDS = 16
DIRECTIONS = 96
ITEMS_AT_ONCE = 2000
MIN_COSINE = 0.4
MIN_SHARE = 0.8
ANSWER_WORDS = 8
MIN_ANSWER_SHARE = 0.5
MATCHES = ArrayType(StructType([StructField("item_id", LongType()), StructField("share", DoubleType()),
                                StructField("cosine", DoubleType())]))


class Vocabulary:
    """The benchmark's words by hash, each with a number."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(positions of known words, their numbers)."""
        at = np.flatnonzero(self.seen[words >> np.uint64(44)])
        number = np.searchsorted(self.hashes, words[at])
        number[number == len(self.hashes)] = 0
        right = self.hashes[number] == words[at]
        return at[right], number[right]


def text_blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, block of each word, text of each block, first word of each block)."""
    words, first = hashed_words([t.lower() for t in texts])
    count = np.diff(first)
    blocks = -(-count // BLOCK_WORDS)
    before = np.cumsum(blocks) - blocks
    inside = np.arange(len(words)) - np.repeat(first[:-1], count)
    block = np.repeat(before, count) + inside // BLOCK_WORDS
    owner = np.repeat(np.arange(len(texts)), blocks)
    return words, block, owner, first[owner] + (np.arange(len(owner)) - before[owner]) * BLOCK_WORDS


def _sum_rows(values: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``values``' rows per group; ``groups`` ascends."""
    out = np.zeros((size, values.shape[1]), values.dtype)
    if len(groups):
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        out[groups[starts]] = np.add.reduceat(values, starts, axis=0)
    return out


def block_frequencies(docs: DataFrame, text_col: str, vocabulary: Vocabulary) -> tuple[np.ndarray, int]:
    """(number of blocks that hold each word, number of all blocks) over all texts."""
    def count(batches):
        import pyarrow as pa

        held, total, size = np.zeros(len(vocabulary.hashes), np.int64), 0, len(vocabulary.hashes)
        for batch in batches:
            texts = utf8(batch.column(0))
            for a, b in text_slices(texts):
                words, block, owner, _ = text_blocks(texts[a:b])
                at, number = vocabulary.known(words)
                held += np.bincount(np.unique(block[at] * size + number) % size, minlength=size)
                total += len(owner)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array(np.append(total, held))],
                                         names=["word", "blocks"])

    sums = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word long, blocks long").groupBy(
        "word").agg(F.sum("blocks").alias("blocks")).toPandas().set_index("word")["blocks"]
    sums = sums.reindex(range(-1, len(vocabulary.hashes)), fill_value=0).to_numpy()
    return sums[1:], int(sums[0])


def latent_directions(docs: DataFrame, text_col: str, vocabulary: Vocabulary, idf: np.ndarray) -> np.ndarray:
    """Latent coordinates of one occurrence of each word: a randomised SVD of all blocks."""
    size = len(vocabulary.hashes)
    width = min(DIRECTIONS, size)
    test = (np.random.default_rng(11).standard_normal((size, width)) * idf[:, None]).astype(np.float32)
    names = [f"s{i}" for i in range(width)]

    def multiply(batches):
        import pyarrow as pa

        held = np.zeros((size, width))
        for batch in batches:
            texts = utf8(batch.column(0))
            for a, b in text_slices(texts):
                words, block, owner, _ = text_blocks(texts[a:b])
                at, number = vocabulary.known(words)
                seen = _sum_rows(test[number], block[at], len(owner))
                order = np.argsort(number.astype(np.uint16 if size < 1 << 16 else np.int64), kind="stable")
                held += _sum_rows(seen[block[at][order]], number[order], size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, held.T.copy())],
                                         names=["word", *names])

    schema = "word long, " + ", ".join(f"{n} double" for n in names)
    sums = docs.select(F.col(text_col).cast("string")).mapInArrow(multiply, schema).groupBy("word").agg(
        *[F.sum(n).alias(n) for n in names]).toPandas()
    product = np.zeros((size, width))
    product[sums["word"].to_numpy(np.int64)] = sums[names].to_numpy()
    basis, strength, _ = np.linalg.svd(product * idf[:, None], full_matrices=False)
    # The product holds squared singular values; dividing by their roots makes directions weigh alike.
    scale = np.sqrt(np.maximum(strength, strength.max(initial=0) * 1e-6 + 1e-300))
    return (basis * idf[:, None] / scale * np.sqrt(strength.max(initial=0))).astype(np.float32)


def _possible_length(masks: dict[int, int], words: list[int]) -> int:
    """How many of an item's words occur in ``words`` at all: the common subsequence is no longer."""
    found = 0
    for word in masks.keys() & set(words):
        found |= masks[word]
    return found.bit_count()


def _common_length(masks: dict[int, int], size: int, words: list[int]) -> int:
    """Length of the longest common subsequence of an item, given as bit masks of its words, and ``words``."""
    full = row = (1 << size) - 1
    for word in words:
        hit = row & masks.get(word, 0)
        row = (row + hit | row - hit) & full
    return size - row.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(words):
        out[word] = out.get(word, 0) | 1 << i
    return out


def _matcher(vocabulary: Vocabulary, latent: np.ndarray, items: list[tuple[int, bytes]]):
    """A function from texts to the benchmark items found in each."""
    sizes: dict[int, list] = {}
    for item_id, text in items:
        words, _ = hashed_words([text.lower()])
        vector = latent[vocabulary.known(words)[1]].sum(0)
        if np.linalg.norm(vector):
            blocks = -(-(len(words) - 1) // BLOCK_WORDS) + 1
            words = words.tolist()
            sizes.setdefault(blocks, []).append((vector / np.linalg.norm(vector), item_id, len(words), _masks(words),
                                                 words[-ANSWER_WORDS:]))
    queries = {n: np.array([x[0] for x in group], np.float32).T for n, group in sizes.items()}
    # A bit per item and known word, whether the item has it; no item has the last, which is for all other words.
    unknown = len(vocabulary.hashes)
    holds = {n: np.zeros((len(group), unknown // 8 + 1), np.uint8) for n, group in sizes.items()}
    for n, group in sizes.items():
        for row, item in zip(holds[n], group):
            number = np.searchsorted(vocabulary.hashes, np.array([*item[3]], np.uint64))
            np.bitwise_or.at(row, number >> 3, (1 << (number & 7)).astype(np.uint8))
    least = {n: np.array([MIN_SHARE * x[2] for x in group]) for n, group in sizes.items()}

    def match(texts):
        words, block, owner, start = text_blocks(texts)
        at, number = vocabulary.known(words)
        numbers = np.full(len(words), unknown)
        numbers[at] = number
        starts = np.append(start, len(words))
        single = _sum_rows(latent[number], block[at], len(owner))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        window = single.copy()
        last = np.searchsorted(owner, owner, side="right")
        for blocks in range(1, max(queries, default=0) + 1):
            if 1 < blocks <= len(owner):
                joins = owner[blocks - 1:] == owner[: len(owner) - blocks + 1]
                window[: len(owner) - blocks + 1] += single[blocks - 1:] * joins[:, None]
            if blocks not in queries:
                continue
            length = np.linalg.norm(window, axis=1)
            some = np.flatnonzero(length > 1e-6)
            cosine = window[some] @ queries[blocks] / length[some, None]
            row, query = np.nonzero(cosine >= MIN_COSINE)
            near = some[row]
            # One block more on either side, within the same text.
            begin = starts[near - ((near > 0) & (owner[near - 1] == owner[near]))]
            end = starts[np.minimum(near + blocks + 1, last[near])]
            place = begin[:, None] + np.arange((blocks + 2) * BLOCK_WORDS)
            word = numbers[np.minimum(place, len(words) - 1)]
            shared = (holds[blocks][query[:, None], word >> 3] >> (word & 7) & 1) * (place < end[:, None])
            for i in np.flatnonzero(shared.sum(1) >= least[blocks][query]):
                b, q = int(near[i]), int(query[i])
                _, item_id, size, masks, answer = sizes[blocks][q]
                found = words[begin[i]:end[i]].tolist()
                if _possible_length(masks, found) < MIN_SHARE * size:
                    continue
                share = _common_length(masks, size, found) / size
                if share >= MIN_SHARE and _common_length(_masks(answer), len(answer), found) >= \
                        MIN_ANSWER_SHARE * len(answer):
                    key = (int(owner[b]), item_id)
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, float(cosine[row[i], q])))
        out: list[list[dict]] = [[] for _ in texts]
        for (text, item_id), (share, cosine) in sorted(best.items()):
            out[text].append({"item_id": item_id, "share": share, "cosine": cosine})
        return [out]

    return match


def find_benchmark_items(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str,
                         keep: list[str], out: str = "matches") -> DataFrame:
    """The ``keep`` columns and the benchmark items that each whole text holds: (item_id, share, cosine).

    Items without an id or without words are never found; a repeated item counts
    once.  A null or empty text holds nothing.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("binary").alias("t")) \
        .where("id is not null and t is not null").distinct().orderBy("id", "t")
    rows = ((r["id"], bytes(r["t"])) for r in items.toLocalIterator())
    work = docs.select(*[F.col(c).alias(f"_c{i}") for i, c in enumerate(keep)], F.col(text_col).alias("_text"))
    work = work.withColumn("_found", F.lit(None).cast(MATCHES))
    group: list[tuple[int, bytes]] = []
    for row in itertools.chain(rows, [None]):
        if row is not None:
            group.append(row)
        if group and (row is None or len(group) == ITEMS_AT_ONCE):
            vocabulary = Vocabulary(hashed_words([t.lower() for _, t in group])[0])
            if len(vocabulary.hashes):
                held, total = block_frequencies(docs, text_col, vocabulary)
                idf = np.log((total + 1) / (held + 1)) + 1e-3
                latent = latent_directions(docs, text_col, vocabulary, idf)
                work = map_texts(work, "_text", work.columns, [StructField("_new", MATCHES)], None,
                                 lambda v=vocabulary, m=latent, g=group: _matcher(v, m, g))
                work = work.withColumn("_found", F.concat(F.coalesce("_found", F.array().cast(MATCHES)), "_new")
                                       ).drop("_new")
            group = []
    return work.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)],
                       F.coalesce("_found", F.array().cast(MATCHES)).alias(out))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, once per item: doc_id, item_id, share of its words, cosine."""
    found = find_benchmark_items(spark.read.parquet(table_path(data_dir, "documents")), "text",
                                 spark.read.parquet(table_path(data_dir, "benchmark")), "item_id", "text", ["doc_id"])
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    matches = fresh_name(docs, "matches")
    found = find_benchmark_items(docs, "text", spark.read.parquet(table_path(data_dir, "benchmark")),
                                 "item_id", "text", docs.columns, matches)
    return found.where(F.size(matches) == 0).drop(matches)
