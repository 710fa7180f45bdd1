"""Parsing raw CSV export lines held one per row (file name, line number, text).

Lines are classified as header, blank or data.  Data lines are split on
commas outside double quotes with Spark's CSV parser, which drops a quoted
field's outer quotes, turns doubled quotes into one and keeps spaces.  The
field count is taken from the line with every quoted section removed, so an
empty field and a missing one are told apart.  A line parses when it has
exactly as many fields as the header and every numeric field is empty, a
missing-value token or a number; other data lines go to quarantine with the
reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schemas import EXPORT_HEADERS, NULL_TOKENS, RAW_FIELDS
from blotter.session import work_path

BOM = "\ufeff"

BAD_QUOTES = "unbalanced_quotes"
FIELD_COUNT = "wrong_field_count"
BAD_NUMBER = "bad_number"
NO_HEADER = "no_header"
NO_CASE = "no_case_number"


def _parse(data: DataFrame, place: str, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Split data lines into named text fields and typed values, with a reject reason.

    ``place`` names a column with the 0-based place of each header's field, or null
    for a line of a file without a header.
    """
    by_header = dict(zip(EXPORT_HEADERS, RAW_FIELDS))
    schema = ", ".join(f"`f{i}` string" for i in range(len(EXPORT_HEADERS)))
    unquoted = F.regexp_replace(F.col("text"), r'"(?:[^"]|"")*"', "")
    n_fields = F.size(F.split(unquoted, ",", -1))
    parsed = data.withColumn("_f", F.from_csv(F.col("text"), schema, {"quote": '"', "escape": '"'}))
    values = {}
    bad_number = []
    every = F.array(*[F.col(f"_f.f{i}") for i in range(len(EXPORT_HEADERS))])
    for i, header in enumerate(EXPORT_HEADERS):
        name, dtype = by_header[header]
        raw = F.get(every, F.get(place, F.lit(i)))
        v = F.when(~raw.isin(NULL_TOKENS), raw)
        if isinstance(dtype, T.StringType):
            values[name] = v
        else:
            typed = v.try_cast(dtype)
            values[name] = typed
            bad_number.append(v.isNotNull() & typed.isNull())
    reason = (F.when(F.col(place).isNull(), F.lit(NO_HEADER)).when(F.instr(unquoted, '"') > 0, F.lit(BAD_QUOTES))
              .when(n_fields != len(EXPORT_HEADERS), F.lit(FIELD_COUNT))
              .when(reduce(lambda a, b: a | b, bad_number), F.lit(BAD_NUMBER)))
    return parsed.select(*keep, *[values[n].alias(n) for n, _ in RAW_FIELDS],
                         reason.alias("reason"), "line")


def _header_names(text: F.Column) -> F.Column:
    """The field names in a line that holds all export headers in any order, else null."""
    names = F.split(F.replace(text, F.lit('"'), F.lit("")), ",")
    every = F.array(*map(F.lit, sorted(EXPORT_HEADERS)))
    return F.when(F.contains(text, F.lit(EXPORT_HEADERS[0])) & (F.array_sort(names) == every), names)


def _with_headers(lines: DataFrame) -> DataFrame:
    """Add ``text`` (the line without a leading BOM), ``names`` (see ``_header_names``) and ``kind``."""
    named = lines.withColumn("text", F.regexp_replace("line", "^" + BOM, ""))
    named = named.withColumn("names", _header_names(F.col("text")))
    return named.withColumn("kind", F.when(F.col("names").isNotNull(), "header")
                            .when(F.trim("line") == "", "blank").otherwise("data"))


def _field_places(named: DataFrame, *file: str) -> DataFrame:
    """One row per file: the 0-based place of every export column by the file's first header, null without one."""
    files = named.groupBy(*file).agg(F.min_by(
        "names", F.when(F.col("names").isNotNull(), F.col("line_no"))).alias("order"))
    place = F.transform(F.array(*map(F.lit, EXPORT_HEADERS)), lambda h: F.array_position("order", h).cast("int") - 1)
    return files.select(*file, F.when(F.col("order").isNotNull(), place).alias("place"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every line of complete exports, read by the header of its own file, whatever the order of its fields.

    Returns export_date, file_name, line_no, ``file_rank`` (of the file by name within
    its export), ``kind``, the 28 typed columns, ``reason`` (why a data line cannot be
    read, else null) and the line.  A file's first header holds for all its lines.
    """
    named = _with_headers(lines)
    rank = F.row_number().over(Window.partitionBy("export_date").orderBy("file_name"))
    files = _field_places(named, "export_date", "file_name").withColumn("file_rank", rank)
    parsed = _parse(named.join(files, ["export_date", "file_name"]), "place",
                    ("export_date", "file_name", "line_no", "file_rank", "kind"))
    return parsed.withColumn("reason", F.when(F.col("kind") == "data", F.coalesce(
        "reason", F.when(F.col("dr_no").isNull(), F.lit(NO_CASE)))))


def parse_report_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines with file, line number, reason and text) of export files.

    Fields are bound by the first header of their file, or stand in export order where a
    file has none.  All lines are written once, readable ones apart from the others.
    """
    spark = lines.sparkSession
    named = _with_headers(lines)
    usual = F.array(*map(F.lit, range(len(EXPORT_HEADERS))))
    places = _field_places(named, "file_name").withColumn("place", F.coalesce("place", usual))
    parsed = _parse(named.where("kind = 'data'").join(places, "file_name"), "place")
    parsed = parsed.withColumn("readable", F.col("reason").isNull())
    path = work_path(spark, "parsed_lines")
    parsed.write.partitionBy("readable").parquet(path)
    written = spark.read.schema(parsed.schema).parquet(path)
    return (written.where("readable").drop("readable", "reason", "line"),
            written.where("not readable").select("file_name", "line_no", "reason", "line"))
