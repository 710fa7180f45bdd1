"""Exact deduplication by sorting contents.

Texts are normalised by lower-casing A-Z and range-partitioned by their leading
bytes, a digest of all bytes and the row's id, between splitters that Spark
samples.  Each partition is sorted externally, so equal texts lie next to each
other and only neighbours are compared, byte by byte.  As ids take part in the
order, a text with very many copies spreads over several partitions; the first
and last run of equal texts in each partition are then matched across
partitions, two rows per partition at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from blotter.llm.text import fresh_name, map_texts, utf8
from blotter.session import materialize
from blotter.sources.tables import table_path

LEADING_BYTES = 24


def normalised(text: bytes) -> bytes:
    """The text with A-Z in lower case and nothing else changed."""
    return text.lower()


def _sort_key(texts: list[bytes]) -> list[list[bytes]]:
    contents = [normalised(t) for t in texts]
    return [[c[:LEADING_BYTES] for c in contents], [hashlib.sha256(c).digest() for c in contents]]


def mark_copies(df: DataFrame, id_col: str, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """Every row's ``keep`` columns, then _keep_id, _size, _kept and _digest of its group of equal texts.

    A null text counts as empty.  The row with the largest id stays; of repeated
    rows with that id one stays.  Null ids come before all others, so such a row
    stays only if its whole group has no id, and _keep_id is then null.
    """
    keep = list(df.columns if keep is None else keep)
    given = StructType([df.select(c).schema[0] for c in keep])
    # A kept text is carried once, as the text that is compared.
    names = ["_text" if c == text_col and f.dataType == StringType() else f"_c{i}" for i, (c, f) in enumerate(zip(keep, given))]
    work = df.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).cast("string").alias("_text"),
                     *[F.col(c).alias(name) for c, name in zip(keep, names) if name != "_text"])
    passed = work.columns
    keyed = map_texts(work, "_text", passed,
                      [StructField("_lead", BinaryType()), StructField("_digest", BinaryType())], _sort_key)
    ordered = keyed.repartitionByRange("_lead", "_digest", "_id").sortWithinPartitions("_lead", "_digest", "_id")
    held = StructType([StructField(f"_c{i}", f.dataType) for i, f in enumerate(given)])
    out = StructType([*held, StructField("_last", BooleanType()), StructField("_digest", BinaryType()),
                      StructField("_part", LongType()), StructField("_run", LongType()),
                      StructField("_top", LongType()), StructField("_count", LongType()),
                      StructField("_edge", BinaryType())])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        schema, part = to_arrow_schema(out), TaskContext.get().partitionId()
        run, pieces, count, top, content, digest = 0, [], 0, None, None, None

        def closed(last: bool) -> Iterator[pa.RecordBatch]:
            # A run's rows wait until its size is known: their kept columns only, no other text.
            seen = 0
            for piece in pieces:
                n = piece.num_rows
                ends = [seen + i + 1 == count for i in range(n)]
                edge = [content if end and (last or run == 0) else None for end in ends]
                made = [ends, [digest] * n, [part] * n, [run] * n, [top] * n, [count] * n, edge]
                yield pa.RecordBatch.from_arrays(
                    piece.columns + [pa.array(v, type=schema.field(len(keep) + i).type) for i, v in enumerate(made)],
                    schema=schema)
                seen += n

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), utf8(batch.column(1))
            digests = batch.column(len(passed) + 1).to_pylist()
            kept = pa.RecordBatch.from_arrays([batch.column(passed.index(c)) for c in names], names=held.fieldNames()) \
                if keep else None
            start = 0
            for i, (own, text, mark) in enumerate(zip(ids, texts, digests)):
                if mark != digest or normalised(text) != content:
                    if count:
                        if i > start:
                            pieces.append(kept.slice(start, i - start))
                        waiting.extend(closed(False))
                        run += 1
                    start, pieces, count, content, digest = i, [], 0, normalised(text), mark
                count, top = count + 1, own
            pieces.append(kept.slice(start))
            if waiting:
                yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
                waiting = []
        if count:
            yield from closed(True)

    runs = materialize(ordered.mapInArrow(neighbours, out), "runs")
    # At most two runs per partition touch its border.
    border = runs.where(F.col("_edge").isNotNull())
    spread = border.groupBy("_edge").agg(
        F.max("_top").alias("_all_top"), F.sum("_count").alias("_all_count"),
        F.max(F.struct(F.col("_top"), F.col("_part"))).alias("_end"), F.count(F.lit(1)).alias("_parts"),
    ).where(F.col("_parts") > 1)
    totals = F.broadcast(border.select("_part", "_run", "_edge").join(spread, "_edge").select(
        "_part", "_run", "_all_top", "_all_count", F.col("_end._part").alias("_end_part")))
    whole = runs.join(totals, ["_part", "_run"], "left")
    return whole.select(
        *[F.col(f"_c{i}").alias(c) for i, c in enumerate(keep)],
        F.coalesce("_all_top", "_top").alias("_keep_id"),
        F.coalesce("_all_count", "_count").alias("_size"),
        (F.col("_last") & (F.coalesce("_end_part", "_part") == F.col("_part"))).alias("_kept"), "_digest")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document: who stays, how many there are, and the text's SHA-256."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return mark_copies(docs, "doc_id", "text", ["doc_id"]).select(
        "doc_id", F.col("_keep_id").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("_kept").alias("kept"), F.lower(F.hex("_digest")).alias("text_sha256"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, with all its columns."""
    marked = mark_copies(docs, "doc_id", "text")
    return marked.where("_kept").select(*docs.columns)
