"""Packing of tokenized documents into fixed windows, by minimum bin slack.

Every task packs its own documents, a bounded number of tokens at a time, so
nothing is shuffled.  Documents longer than a window fill whole windows first.
What remains of each document is a length in a multiset.  A window takes the
longest remaining length and, by subset-sum dynamic programming over bitsets,
the lengths that bring it closest to its capacity; the counts are read back from
the bitsets.  Where no set fills the window, one more document is cut to fill it
and its rest returns to the multiset.  Only the last window of a batch can stay
open; it becomes sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from blotter.llm.bpe import byte_characters, default_tokenizer
from blotter.llm.text import fresh_name, utf8
from blotter.sources.tables import table_path

CAPACITY = 2048
END_ID = 1
TOKENS_AT_ONCE = 1 << 22
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@functools.lru_cache(maxsize=1)
def token_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE definition in the tokenizers library's JSON form.

    It merges by token id, so ids must ascend in the order of the merges.
    """
    parts = json.loads(definition)
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    added = {t["content"]: t["id"] for t in parts.get("added_tokens") or []}
    vocabulary = parts["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in parts["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of merged tokens don't follow the order of the merges")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


def closest_fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum is as close to ``room`` as possible, never above it.

    ``counts`` says how many of each length there are.  Bit s of a bitset says
    whether the lengths looked at so far can add up to s.
    """
    reach, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if 0 < n <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left and not reach >> room:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & within
            left -= take
            take *= 2
        if reach >> room:
            break
    total, used = reach.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + take
            total -= length * take
    return used


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences that hold every token of documents with these lengths once, as lists of (document, start, length).

    All are full but the last few, whose lengths are powers of two.
    """
    remaining: dict[int, list[int]] = {}
    for document, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            yield [(document, start, capacity)]
        if length % capacity:
            remaining.setdefault(length % capacity, []).append(document)

    def take(length: int, part: int) -> tuple[int, int, int]:
        """The next ``part`` tokens of a document with ``length`` tokens left."""
        document = remaining[length].pop()
        if not remaining[length]:
            del remaining[length]
        if part < length:
            remaining.setdefault(length - part, []).append(document)
        return document, lengths[document] - length, part

    while remaining:
        longest = max(remaining)
        window = [take(longest, longest)]
        used = closest_fill(capacity - longest, {n: len(own) for n, own in remaining.items()})
        again = min([len(remaining[n]) // k for n, k in used.items() if n != longest], default=0)
        window += [take(n, n) for n, k in used.items() for _ in range(k)]
        slack = capacity - sum(piece[2] for piece in window)
        if slack and remaining:
            window.append(take(max(remaining), slack))
            slack = 0
        if slack:
            yield from cut_at_powers(window)
            return
        yield window
        if sum(n * k for n, k in used.items()) == capacity - longest and longest not in used:
            # The same lengths fill further windows for as long as there are enough of each.
            for _ in range(min(again - 1, len(remaining.get(longest, ())))):
                yield [take(longest, longest)] + [take(n, n) for n, k in used.items() for _ in range(k)]


def cut_at_powers(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """The pieces of an open window as sequences whose lengths are falling powers of two."""
    left = sum(piece[2] for piece in window)
    waiting = window[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        own = []
        while room:
            document, start, length = waiting.pop()
            own.append((document, start, min(length, room)))
            if length > room:
                waiting.append((document, start + room, length - room))
            room -= own[-1][2]
        yield own


def pack_documents(df: DataFrame, text_col: str, keep: list[str], tokenizer_file: str, capacity: int = CAPACITY,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: the ``keep`` columns, its place and its token ids.

    New columns: start (tokens of the document before the piece), length, token_ids
    (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and offset (the
    piece's place in its sequence).  A document is its text's ids and ``end_id``; a null
    or empty text is ``end_id`` alone.  Repeated rows are packed each for itself, an
    empty table gives no pieces.  New columns whose names ``keep`` has begin with underscores.
    ``capacity`` must be a power of two.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    source = df.select(F.col(text_col).cast("string").alias(fresh_name(df, "_text")), *keep)
    names = ("start", "length", "token_ids", "doc_tokens", "sequence_id", "offset")
    kept = df.select(*keep)
    schema = StructType([source.schema[i + 1] for i in range(len(keep))] + [
        StructField(fresh_name(kept, n), BinaryType() if n == "token_ids" else LongType()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, arrow = token_encoder(definition), to_arrow_schema(schema)
        sequence = TaskContext.get().partitionId() << 33  # a task's sequences are numbered from here

        def packed(rows: pa.Table, ids: list[np.ndarray]) -> pa.RecordBatch:
            nonlocal sequence
            at, pieces = [], []
            for window in pack_lengths([len(i) for i in ids], capacity):
                offset = 0
                for document, start, length in window:
                    at.append(document)
                    pieces.append((start, length, ids[document][start:start + length].tobytes(), len(ids[document]),
                                   sequence, offset))
                    offset += length
                sequence += 1
            columns = rows.take(pa.array(at, pa.int64())).combine_chunks().columns
            made = [pa.array(own, arrow.field(len(keep) + i).type) for i, own in enumerate(zip(*pieces))]
            return pa.Table.from_arrays([*columns, *made], schema=arrow).to_batches()

        rows, ids, held = [], [], 0
        for batch in batches:
            others = pa.RecordBatch.from_arrays(batch.columns[1:], names=arrow.names[: len(keep)])
            first = 0
            for i, text in enumerate(utf8(batch.column(0))):
                found = encoder.encode_to_numpy(text.decode("utf-8", "replace"), allowed_special="all")
                ids.append(np.append(found, end_id).astype("<u4"))
                held += len(ids[-1])
                if held >= TOKENS_AT_ONCE:
                    yield from packed(pa.Table.from_batches([*rows, others.slice(first, i + 1 - first)]), ids)
                    rows, ids, held, first = [], [], 0, i + 1
            rows.append(others.slice(first))
        if ids:
            yield from packed(pa.Table.from_batches(rows), ids)

    return source.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens, with its ids' checksum."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, "text", ["doc_id"], default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
