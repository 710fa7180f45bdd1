"""Removal of word sequences that occur more than once anywhere in the corpus.

A window is ``window`` consecutive words of one text.  Equal windows hold the same
anchor, the run of ``ANCHOR_WORDS`` words with the smallest hash in them, at the
same place, so a window occurs at most as often as its anchor.

1. Each task counts its anchors in a count-min sketch; merged, the sketches never
   underestimate.  What tasks get is one bit per cell: counted twice or more.  The
   sketch grows with the corpus, so that at most about 5% of unrepeated windows pass
   it, up to ``MOST_CELL_BITS`` (512 MB, enough for 30 GB of text).  Beyond that more
   windows pass; none is lost.
2. Only windows whose anchor is estimated repeated are grouped exactly, by a 96-bit
   hash of their words.  A task reports equal windows of its own directly and sends
   one of them on, so a passage in very many texts sends one row per task.
3. The repeated windows of a text meet the text again, and the words they cover go.

Windows and texts travel in buckets whose number grows with the corpus.  Spark sorts
a partition by bucket, spilling to disk where it must, and a task holds one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import hashed_windows, hashed_words, text_slices, utf8
from blotter.sources.tables import table_path

WINDOW_WORDS = 35
ANCHOR_WORDS = 16
LEAST_CELL_BITS = 20
MOST_CELL_BITS = 31
BLOCK_BITS = 16
ROWS = 2
HELD_WINDOWS = 500_000
LEAST_BUCKETS = 2_000
BUCKET_BYTES = 4_000_000

# A text is known by 96 bits: ``row`` and ``twin``.  ``start`` counts words from its first.
WINDOW = np.dtype([("hash", "<u8"), ("row", "<i8"), ("check", "<u4"), ("twin", "<u4"), ("start", "<u4")])
RUN = np.dtype([("row", "<i8"), ("twin", "<u4"), ("start", "<u4"), ("length", "<u4")])
PACKED = "part int, bucket int, windows binary, runs binary"


def _running(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[:-step], out[step:])
        done += step
    return out


def window_anchors(words: np.ndarray, owner: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word of each window inside one text, its anchor's hash, hashes of all anchor occurrences)."""
    if len(words) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    size = min(ANCHOR_WORDS, window)
    grams = hashed_windows(words, size)
    span = window - size + 1
    smallest = _running(grams, span, np.minimum)
    inside = owner[window - 1:] == owner[: len(owner) - window + 1]
    held = np.where(inside, smallest, np.uint64(0))
    around = np.concatenate([np.zeros(span - 1, np.uint64), held, np.zeros(span - 1, np.uint64)])
    chosen = _running(around, span, np.maximum) == grams
    starts = np.flatnonzero(inside)
    return starts, smallest[starts], grams[chosen]


def _cells(hashes: np.ndarray, cell_bits: int) -> list[np.ndarray]:
    """The cell of each hash in each row of the sketch."""
    mask = np.uint64((1 << cell_bits) - 1)
    return [(hashes & mask).astype(np.int64), (hashes >> np.uint64(64 - cell_bits)).astype(np.int64)]


def sketch_bits(text_bytes: int) -> int:
    """Cells a row, as a power of two: four or more for each anchor, of which 60 bytes of text hold about one."""
    return min(max((text_bytes // 15).bit_length(), LEAST_CELL_BITS), MOST_CELL_BITS)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repeated_cells(df: DataFrame, text_col: str, window: int, cell_bits: int) -> np.ndarray:
    """The merged sketch as packed bits, one row per hash function: cells counted more than once."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def flush():
            for row, cells in enumerate(_cells(np.concatenate(found), cell_bits)):
                cell, count = np.unique(cells, return_counts=True)
                block, first = np.unique(cell >> BLOCK_BITS, return_index=True)
                parts = np.split((cell & ((1 << BLOCK_BITS) - 1)).astype("<u2"), first[1:])
                more = np.split(count > 1, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block + (row << cell_bits - BLOCK_BITS)), pa.array([p.tobytes() for p in parts]),
                     pa.array([p[m].tobytes() for p, m in zip(parts, more)])], names=["block", "cells", "more"])

        for batch in batches:
            texts = utf8(batch.column(0))
            for a, b in text_slices(texts):
                words, first = hashed_words(texts[a:b])
                found.append(window_anchors(words, np.repeat(np.arange(b - a), np.diff(first)), window)[2])
                held += len(found[-1])
                if held > HELD_WINDOWS:
                    yield from flush()
                    found, held = [], 0
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, own in groupby(_records(batches), key=itemgetter(0)):
            counts = np.zeros(1 << BLOCK_BITS, np.uint8)
            for _, *parts in own:
                for part in parts:
                    at = np.frombuffer(part, "<u2")
                    counts[at] = np.minimum(counts[at] + 1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.array([np.packbits(counts > 1).tobytes()])], names=["block", "bits"])

    parts = df.select(F.col(text_col).cast("string")).mapInArrow(sketch, "block long, cells binary, more binary")
    merged = parts.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, bits binary")
    bits = np.zeros((ROWS << cell_bits - BLOCK_BITS, (1 << BLOCK_BITS) // 8), np.uint8)
    for row in merged.toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(ROWS, -1)


def _maybe_repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    out = np.ones(len(anchors), bool)
    for row, cells in zip(bits, _cells(anchors, (8 * bits.shape[1]).bit_length() - 1)):
        out &= (row[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
    return out


def _repeats(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: has an equal among these; is not the first of its kind."""
    order = np.lexsort((windows["check"], windows["hash"]))
    hashes, checks = windows["hash"][order], windows["check"][order]
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (checks[1:] == checks[:-1]))
    again, later = np.zeros((2, len(order)), bool)
    again[order] = same | np.append(same[1:], False)
    later[order] = same
    return again, later


def _packed(records: np.ndarray, key: str, buckets: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Windows or runs as bytes, one row for each bucket of their ``key``."""
    if not len(records):
        return
    bucket = (records[key] % records[key].dtype.type(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    own, first = np.unique(bucket[order], return_index=True)
    data = pa.array([chunk.tobytes() for chunk in np.split(records[order], first[1:])], pa.binary())
    empty = pa.nulls(len(own), pa.binary())
    yield pa.RecordBatch.from_arrays(
        [pa.array(own % parts, pa.int32()), pa.array(own, pa.int32()),
         *((data, empty) if records.dtype == WINDOW else (empty, data))], names=["part", "bucket", "windows", "runs"])


def repeated_windows(df: DataFrame, text_col: str, window: int, text_bytes: int, buckets: int, parts: int) -> DataFrame:
    """(part, bucket, runs): windows that occur again, packed by the bucket of their text's ``row``.

    ``df`` has the texts and their keys ``row`` and ``twin``.  A run is a number of
    windows that follow each other (see ``RUN``).
    """
    cells = repeated_cells(df, text_col, window, sketch_bits(text_bytes))
    sketch = df.sparkSession.sparkContext.broadcast(cells)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0

        def flush():
            windows = np.concatenate(found)
            again, later = _repeats(windows)
            yield from _packed(windows[~later], "hash", buckets, parts)
            # Known to be repeated already; they only pass through.
            own = windows[again]
            if len(own):
                follows = (np.diff(own["start"].astype(np.int64)) == 1) & (np.diff(own["row"]) == 0)
                cut = np.flatnonzero(np.append(True, ~follows))
                yield from _packed(_runs(own[cut], np.diff(np.append(cut, len(own)))), "row", buckets, parts)

        for batch in batches:
            texts, rows, twins = utf8(batch.column(0)), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for a, b in text_slices(texts):
                words, first = hashed_words(texts[a:b])
                owner = np.repeat(np.arange(b - a), np.diff(first))
                starts, anchors, _ = window_anchors(words, owner, window)
                starts = starts[_maybe_repeated(sketch.value, anchors)]
                if len(starts):
                    own = np.empty(len(starts), WINDOW)
                    text = owner[starts]
                    own["hash"] = hashed_windows(words, window)[starts]
                    # The check reads the same words otherwise mixed.
                    own["check"] = hashed_windows(words ^ (words >> np.uint64(29)), window)[starts] >> np.uint64(32)
                    own["row"], own["twin"], own["start"] = rows[a:b][text], twins[a:b][text], starts - first[text]
                    found.append(own)
                    held += len(starts)
                if held > HELD_WINDOWS:
                    yield from flush()
                    found, held = [], 0
        if held:
            yield from flush()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for _, own in groupby(_records(batches), key=itemgetter(1)):
            windows, passed = [], []
            for part, bucket, packed, runs in own:
                if packed is None:
                    passed.append((part, bucket, runs))
                else:
                    windows.append(np.frombuffer(packed, WINDOW))
            if passed:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*passed), (pa.int32(), pa.int32(), pa.binary()))],
                    names=["part", "bucket", "runs"])
            if windows:
                windows = np.concatenate(windows)
                windows = windows[_repeats(windows)[0]]
                found.append(_runs(windows, 1))
                held += len(windows)
            if held > HELD_WINDOWS:
                yield from dealt(found)
                found, held = [], 0
        if held:
            yield from dealt(found)

    def dealt(found):
        for batch in _packed(np.concatenate(found), "row", buckets, parts):
            yield batch.select(["part", "bucket", "runs"])

    packed = df.select(F.col(text_col).cast("string"), "row", "twin").mapInArrow(candidates, PACKED)
    return packed.repartitionById(parts, "part").sortWithinPartitions("bucket").mapInArrow(
        match, "part int, bucket int, runs binary")


def _runs(first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Runs that begin with the windows ``first``."""
    out = np.empty(len(first), RUN)
    for name in ("row", "twin", "start"):
        out[name] = first[name]
    out["length"] = length
    return out


def _without(words: list[bytes], runs: np.ndarray, window: int) -> list[bytes]:
    """The words that no window of ``runs`` covers."""
    first, many = runs["start"].astype(np.int64), runs["length"].astype(np.int64)
    change = np.bincount(first, minlength=len(words) + 1) - np.bincount(
        first + many + window - 1, minlength=len(words) + 1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def remove_repeats(df: DataFrame, id_col: str, text_col: str, window: int = WINDOW_WORDS) -> DataFrame:
    """(id, n_words, n_removed, kept): each text without the words that repeated windows cover.

    Words are kept as they are and joined by one space.  Null counts as an empty
    text; a text shorter than a window loses nothing; repeated rows are copies of
    each other and lose every window.
    """
    docs = df.select(F.col(id_col).cast("long").alias("id"),
                     F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(LEAST_BUCKETS, text_bytes // BUCKET_BYTES)
    docs = docs.withColumn("row", F.xxhash64("id", "text")).withColumn(
        "twin", F.shiftrightunsigned(F.xxhash64("text", "id"), 32))
    repeats = repeated_windows(docs, "text", window, text_bytes, buckets, parts)
    # A task gets the packed runs of a bucket's texts first, then the texts.
    bucket = F.pmod("row", F.lit(buckets)).cast("int")
    together = repeats.unionByName(
        docs.withColumn("bucket", bucket).withColumn("part", F.col("bucket") % parts), allowMissingColumns=True)
    ordered = together.select("part", "bucket", "runs", "row", "twin", "id", "text").repartitionById(
        parts, "part").sortWithinPartitions("bucket", F.col("text").isNotNull())

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, found, runs, keys = None, [], None, None
        for batch in batches:
            out = []
            columns = (batch.column(i).to_pylist() for i in range(1, 6))
            for bucket, packed, row, twin, own, text in zip(*columns, utf8(batch.column(6))):
                if bucket != at:
                    at, found, runs = bucket, [np.empty(0, RUN)], None
                if packed is not None:
                    found.append(np.frombuffer(packed, RUN))
                    continue
                if runs is None:
                    runs = np.concatenate(found)
                    runs, found = runs[np.argsort(runs["row"], kind="stable")], []
                    keys = np.ascontiguousarray(runs["row"])
                mine = runs[np.searchsorted(keys, row):np.searchsorted(keys, row, side="right")]
                mine = mine[mine["twin"] == twin]
                words = text.split()
                kept = _without(words, mine, window) if len(mine) else words
                out.append((own, len(words), len(words) - len(kept), b" ".join(kept)))
            if out:
                own, total, removed, kept = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["id", "n_words", "n_removed", "kept"])

    return ordered.mapInArrow(strip, "id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count, removed words, and digest of the rest of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeats(docs, "doc_id", "text").select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
