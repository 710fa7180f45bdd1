"""Readers for the input tables, with declared schemas.

The raw extract's row order means something (first appearance decides
surrogate ids), so the reader attaches a numeric position ``_ord``: the rank of
the file by name in the high bits and the row's index inside its Parquet file
in the low bits.  Both come from Parquet metadata, so the position is exact
however the files are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import FEED_SCHEMA, LINES_SCHEMA, RAW_COLUMNS, RAW_SCHEMA, RULES_SCHEMA

ORD = "_ord"
# Bits reserved for the row index inside one file.
ROW_BITS = 40


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table written by an earlier step, with its declared schema; empty if nothing was written yet."""
    empty = spark.createDataFrame([], schema)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns)


def with_file_order(spark: SparkSession, df: DataFrame, paths: list[str] | None = None) -> DataFrame:
    """Add ``_ord``: (rank of file by name) << 40 | row index inside the file.

    The file list comes from the scan's own listing, which the driver already
    holds for planning; it is turned into a table of (path, rank) and
    broadcast, its size being that of the listing.
    """
    files = sorted(paths if paths is not None else df.inputFiles(),
                   key=lambda p: (p.rsplit("/", 1)[-1], p))
    row_index = F.col("_metadata.row_index")
    if len(files) <= 1:
        return df.withColumn(ORD, row_index)
    ranks = spark.createDataFrame([(i, p) for i, p in enumerate(files)], "_frank long, _fpath string")
    # Compare paths in one normal form: the listing and the metadata column may
    # spell the scheme differently.
    norm = lambda c: F.regexp_replace(c, r"^file:/+", "/")
    ranks = ranks.withColumn("_fkey", norm(F.col("_fpath"))).drop("_fpath")
    keyed = df.withColumn("_fkey", norm(F.col("_metadata.file_path"))).withColumn("_ridx", row_index)
    out = keyed.join(F.broadcast(ranks), "_fkey", "left")
    return out.withColumn(
        ORD, F.shiftleft(F.col("_frank"), ROW_BITS) + F.col("_ridx")
    ).drop("_fkey", "_frank", "_ridx")


def read_crime_reports(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """The raw 28-column extract, bound by name, with its file-order position."""
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    if not with_order:
        return df.select(*RAW_COLUMNS)
    return with_file_order(spark, df).select(*RAW_COLUMNS, ORD)


def read_report_feed(spark: SparkSession, path: str) -> DataFrame:
    """Daily delivery rows: feed_date, line_no, received_at and the 28 raw columns."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_SCHEMA.fieldNames())


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of CSV export files."""
    return spark.read.schema(LINES_SCHEMA).parquet(path).select(*LINES_SCHEMA.fieldNames())


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text lines of complete CSV exports, with the day of their export."""
    schema = T.StructType([T.StructField("export_date", T.DateType()), *LINES_SCHEMA.fields])
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_offence_rules(spark: SparkSession, path: str) -> DataFrame:
    """The ordered offence classification rules."""
    return spark.read.schema(RULES_SCHEMA).parquet(path).select(*RULES_SCHEMA.fieldNames())
