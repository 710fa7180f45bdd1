"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into pieces by the tokenizer's pattern, and a task numbers the
different pieces it meets.  Those new in a large batch of its texts are encoded together:
every neighbouring pair of symbols is mapped to all its positions, and the pairs'
merges are applied in ascending rank, each at all its positions at once; only the
lists of the pairs beside a merge change.  A worker that has met more than
``REMEMBERED`` pieces starts over, so its memory stays bounded.
"""

from __future__ import annotations

import collections
import functools
import heapq
import itertools
import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from blotter.llm.text import fresh_name, map_texts
from blotter.sources.tables import table_path

REMEMBERED = 600_000
BYTES_AT_ONCE = 1 << 22
# The merges of so many first ranks have long lists of positions and are applied with arrays.
FREQUENT = 1 << 12
# Contractions, letters, numbers and other signs with one leading space, and runs of white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class BytePairCoder:
    """Ids of texts and texts of ids, for a byte-level BPE definition in the tokenizers library's JSON form."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        characters = byte_characters()
        byte_of = {c: i for i, c in enumerate(characters)}
        self.first = np.array([vocabulary.get(c, -1) for c in characters])
        if -1 in self.first:
            raise ValueError("not a byte-level vocabulary: some bytes have no token")
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(parts["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges.setdefault((vocabulary[a], vocabulary[b]), (rank, vocabulary[a + b]))
        # The same merges by rank, and a sorted list of their pairs to look up many at once.
        self.by_rank = {rank: (*pair, merged) for pair, (rank, merged) in self.merges.items()}
        pairs = np.array([(a << 32 | b, rank) for (a, b), (rank, _) in self.merges.items()] + [(1 << 62, -1)])
        self.pairs, self.ranks = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.added = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
        bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()}
        bytes_of.update({i: t.encode() for t, i in self.added.items()})
        spelled = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_length = np.array([len(t) for t in spelled])
        self.spelled_from = np.cumsum(self.spelled_length) - self.spelled_length
        longest = sorted(self.added, key=len, reverse=True)
        self.split = regex.compile("(" + "|".join(map(regex.escape, longest)) + ")") if longest else None
        self.forget()

    def forget(self) -> None:
        """Start without known pieces: a piece's number is its place in the order they were met."""
        self.number = collections.defaultdict(itertools.count().__next__)
        self.ids, self.length = np.empty(0, "<u4"), np.empty(0, np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of every pair's merge, -1 for none."""
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        return np.where((self.pairs[at] == wanted) & (left >= 0), self.ranks[at], -1)

    def merge_frequent(self, symbols: np.ndarray) -> np.ndarray:
        """Apply the merges of the first ranks, each at all its positions at once.

        ``symbols`` begins and ends with -1, which belongs to no pair.
        """
        following = np.arange(1, len(symbols) + 1)
        previous = np.arange(-1, len(symbols))
        ranks = self.ranks_of(symbols[:-1], symbols[1:])
        at = np.flatnonzero((ranks >= 0) & (ranks < FREQUENT))
        at = at[np.argsort(ranks[at], kind="stable")]
        index = np.split(at, np.cumsum(np.bincount(ranks[at], minlength=FREQUENT))[:-1])
        added = [[] for _ in index]
        for rank, at in enumerate(index):
            if not len(at) and not added[rank]:
                continue
            a, b, merged = self.by_rank[rank]
            at = np.concatenate([at, np.array(added[rank], np.int64)])
            at = at[(symbols[at] == a) & (symbols[following[at]] == b)]
            if a == b:
                at, free = np.sort(at), -1
                alone = []
                for p, after in zip(at.tolist(), following[at].tolist()):
                    if p != free:  # in a run of equal symbols, the one before has not taken this one
                        alone.append(p)
                        free = after
                at = np.array(alone, np.int64)
            after = following[at]
            beyond = following[after]
            symbols[at], symbols[after] = merged, -2
            following[at], previous[beyond] = beyond, at
            new = np.concatenate([previous[at], at])
            ranks = self.ranks_of(symbols[new], symbols[following[new]])
            active = (ranks > rank) & (ranks < FREQUENT)
            for p, r in zip(new[active].tolist(), ranks[active].tolist()):
                added[r].append(p)
        return symbols[symbols != -2]

    def merge_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces, number of ids of each), by one pair occurrence index over all of them."""
        raw = [piece.encode() for piece in pieces]
        data = np.frombuffer(b"\0" + b"\0".join(raw) + b"\0", np.uint8)
        ends = np.cumsum([0] + [len(r) + 1 for r in raw])
        every = self.first[data]
        every[ends] = -1  # no pair crosses a piece's end
        symbols = self.merge_frequent(every).tolist()
        following = list(range(1, len(symbols) + 1))
        previous = list(range(-1, len(symbols) - 1))
        merges = self.merges
        index: dict[tuple[int, int], list[int]] = {}
        for at, pair in enumerate(zip(symbols, symbols[1:])):
            if pair in merges:
                index.setdefault(pair, []).append(at)
        active = [(merges[pair][0], pair) for pair in index]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            merged = merges[pair][1]
            for at in sorted(index.pop(pair)):
                after = following[at]
                if symbols[at] != pair[0] or symbols[after] != pair[1]:
                    continue  # another merge has used one of the two
                symbols[at], symbols[after] = merged, -2
                following[at] = beyond = following[after]
                before, previous[beyond] = previous[at], at
                for start, new in ((before, (symbols[before], merged)), (at, (merged, symbols[beyond]))):
                    if new in merges:
                        if new in index:
                            index[new].append(start)
                        else:
                            index[new] = [start]
                            heapq.heappush(active, (merges[new][0], new))
        left = np.array(symbols)
        left = left[left != -2]
        return left[left >= 0].astype("<u4"), np.diff(np.flatnonzero(left == -1)) - 1

    def numbers(self, text: str) -> list[int]:
        """The number of each piece of a text; an added token is a piece of its own kind."""
        number, parts = self.number, self.split.split(text) if self.split else [text]
        out = []
        for i, part in enumerate(parts):
            out += [number[part,]] if i % 2 else map(number.__getitem__, PIECES.findall(part))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        if len(self.number) > REMEMBERED:
            self.forget()
        own = [np.array(self.numbers(text), np.int64) for text in texts]
        new = list(itertools.islice(self.number, len(self.length), None))
        if new:
            # An added token has no merges: its piece is empty here, and its id is put in its place.
            ids, length = self.merge_pieces(["" if isinstance(piece, tuple) else piece for piece in new])
            for i, piece in enumerate(new):
                if isinstance(piece, tuple):
                    ids = np.insert(ids, length[:i].sum(), self.added[piece[0]])
                    length[i] = 1
            self.ids, self.length = np.concatenate([self.ids, ids]), np.concatenate([self.length, length])
        start = np.cumsum(self.length) - self.length
        return [gather(self.ids, start[n], self.length[n]).astype("<u4").tobytes() for n in own]

    def decode(self, ids: bytes) -> str:
        """The text of ids in the form ``encode`` returns; bytes that are no UTF-8 become U+FFFD."""
        n = np.frombuffer(ids, "<u4")
        return gather(self.spelling, self.spelled_from[n], self.spelled_length[n]).tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _coder(definition: str) -> BytePairCoder:
    return BytePairCoder(definition)


def encode_texts(df: DataFrame, text_col: str, tokenizer_file: str, keep: list[str],
                 ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """The ``keep`` columns, each whole text's token ids and the text those ids decode to.

    Ids are a binary value of little-endian unsigned 32-bit numbers.  A null or
    empty text has no ids.  The tokenizer's file is read once, by the caller's process.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def prepare():
        coder = _coder(definition)

        def work(texts):
            found = coder.encode([t.decode("utf-8", "replace") for t in texts])
            return [found, [coder.decode(i) for i in found]]

        return work

    return map_texts(df, text_col, keep, [StructField(ids, BinaryType()), StructField(decoded, StringType())],
                     None, prepare, BYTES_AT_ONCE)


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    coded = encode_texts(docs, "text", default_tokenizer(), ["doc_id"])
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with all their columns, token_ids, and n_tokens, ready for a training set."""
    ids, decoded = fresh_name(docs, "token_ids"), fresh_name(docs, "decoded")
    coded = encode_texts(docs, "text", default_tokenizer(), docs.columns, ids, decoded)
    return coded.drop(decoded).withColumn(fresh_name(docs, "n_tokens"), (F.length(ids) / 4).cast("long"))
