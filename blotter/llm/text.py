"""Whole texts in Arrow batches: how the text operators read and hash them.

A text reaches Python as UTF-8 bytes, null as empty bytes.  Batches are cut
into slices of bounded size, so a task's memory does not follow the length of
its texts (one text longer than a slice is a slice by itself).

Words are hashed for a whole slice at once.  A word's hash is a polynomial of
its bytes modulo 2**64 taken from a running sum, then mixed; equal words have
equal hashes anywhere in the corpus.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

SLICE_BYTES = 1 << 18
PART_BYTES = 1 << 20
# Space and the control characters from tab to carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# The same and all other ASCII characters but letters and digits.
PUNCTUATION = np.array([i < 0x80 and not chr(i).isalnum() for i in range(256)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def fresh_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def utf8(column: pa.Array) -> list[bytes]:
    """A string column's values as bytes; null is empty."""
    return [b"" if t is None else t for t in column.cast(pa.binary()).to_pylist()]


def text_slices(texts: list[bytes], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``size`` bytes together."""
    return length_slices([len(t) for t in texts], size)


def length_slices(lengths: list[int], size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """``text_slices`` for texts of these lengths."""
    start = held = 0
    for i, length in enumerate(lengths):
        if held and held + length > size:
            yield start, i
            start, held = i, 0
        held += length
    if start < len(lengths):
        yield start, len(lengths)


def map_texts(df: DataFrame, text_col: str, keep: Iterable[str], fields: list[StructField],
              compute: Callable[[list[bytes]], list[Iterable]],
              prepare: Callable[[], Callable[[list[bytes]], list[Iterable]]] | None = None,
              size: int = SLICE_BYTES) -> DataFrame:
    """The ``keep`` columns as they are, followed by ``fields`` computed from each whole text.

    ``compute`` gets the texts of a slice and returns one sequence per field.
    ``prepare``, if given, makes that function once per task instead.  A slice has
    about ``size`` bytes.
    """
    keep = list(keep)
    kept_fields = [df.select(c).schema[0] for c in keep]
    # A text that is kept is sent once.
    sent = text_col in keep and kept_fields[keep.index(text_col)].dataType == StringType()
    source = df.select(*keep, *([] if sent else [F.col(text_col).cast("string").alias(fresh_name(df, "_text"))]))
    place = keep.index(text_col) if sent else len(keep)
    schema = StructType(kept_fields + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        work = prepare() if prepare else compute
        arrow = to_arrow_schema(schema)
        for batch in batches:
            texts = batch.column(place)
            # Only the texts of one slice at a time become Python objects.
            for a, b in length_slices(pc.binary_length(texts).fill_null(0).to_pylist(), size):
                made = work(utf8(texts.slice(a, b - a)))
                kept = [batch.column(i).slice(a, b - a) for i in range(len(keep))]
                new = [pa.array(v, type=arrow.field(len(keep) + i).type) for i, v in enumerate(made)]
                yield pa.RecordBatch.from_arrays(kept + new, names=arrow.names)

    return source.mapInArrow(run, schema)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash step and of its inverse, for slices up to ``size`` bytes."""
    out = []
    for factor in (_STEP, _STEP_INVERSE):
        steps = np.full(size, factor)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def located_words(data: bytes, breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of every word in ``data``; ``breaks`` says for each byte whether it separates words.

    Long data are hashed in parts cut between words, so memory does not follow their length.
    """
    found, at = [], 0
    while at < len(data):
        stop = min(at + PART_BYTES, len(data))
        while stop < len(data) and not breaks[data[stop]]:
            stop += 1
        hashes, starts, ends = _words_of_part(np.frombuffer(data, np.uint8, stop - at, at), breaks)
        found.append((hashes, starts + at, ends + at))
        at = stop
    if len(found) == 1:
        return found[0]
    empty = [np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)]
    return tuple(np.concatenate(own) for own in zip(empty, *found))


def _words_of_part(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    size = 1 << max(SLICE_BYTES.bit_length(), int(len(data)).bit_length())
    power, inverse = _powers(size)
    gap = np.concatenate([breaks[data], [True]])
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)])
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends - 1] - before) * inverse[starts]), starts, ends


def hashed_words(texts: list[bytes], breaks: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, in order; position of each text's first word, and the word count last).

    ``breaks`` says for each byte whether it separates words.
    """
    hashes, starts, _ = located_words(b" ".join(texts) + b" ", breaks)
    first = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, first)


def hashed_windows(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive word hashes, by its first word."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    power, inverse = _powers(1 << max(SLICE_BYTES.bit_length(), len(words).bit_length()))
    total = np.concatenate([[np.uint64(0)], np.cumsum(words * power[: len(words)])])
    return mix((total[length:] - total[:-length]) * inverse[: len(words) - length + 1])
