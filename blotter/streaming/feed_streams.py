"""Streaming jobs over the delivery feed.

Each job reads the feed as a file stream with its declared schema and keeps
its progress in a checkpoint folder, so a stopped job restarts where it left
off.  Output is exactly once: stateless jobs use the file sink, whose commit
log hides files of unfinished batches; jobs that write more than one table
or need the written table as state use ``foreachBatch`` and write each batch
into its own ``_batch`` partition with dynamic overwrite, so a replayed batch
replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import parse_report_date
from blotter.plans.cleaning import drop_reason
from blotter.plans.feed import feed_position
from blotter.schemas import FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from blotter.sources.tables import read_written

BATCH = "_batch"
# Occurrence-to-delivery lag above which a report counts as late, in days.
LATE_AFTER_DAYS = 30

# Layouts of the tables the streams write.
QUARANTINE_SCHEMA = "feed_date date, line_no long, dr_no long, reason string"
LATE_SCHEMA = "feed_date date, line_no long, dr_no long, date_occurred date, lag_days int, late boolean"
LINE_COLUMNS = [*RAW_COLUMNS, "feed_date", "line_no"]
INGEST_SCHEMA = T.StructType([
    T.StructField("dr_no", T.LongType()), T.StructField("at", T.LongType()),
    T.StructField("line", T.StructType([FEED_SCHEMA[c] for c in LINE_COLUMNS])), T.StructField(BATCH, T.LongType())])
STATUS_SCHEMA = f"dr_no long, at long, stands struct<area: int, status: string>, {BATCH} long"
AREA_COUNTS_SCHEMA = f"arrival_day date, area int, dr_no long, lines long, {BATCH} long"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """The delivery feed as a stream.  A single Parquet file is read through an exact glob."""
    source = path if _is_directory(spark, path) else path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_extract_stream(spark: SparkSession, path: str) -> DataFrame:
    """The full extract as a stream; files added to its folder later are read when they appear."""
    return read_feed_stream(spark, path, schema=RAW_SCHEMA)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- quarantine ---------------------------------------------------------------

def quarantine_feed_stream(stream: DataFrame, out_path: str, checkpoint: str):
    """Feed rows that cleaning would drop, with the reason, appended as they arrive."""
    flagged = stream.withColumn("reason", drop_reason()).where(F.col("reason").isNotNull())
    rows = flagged.select("feed_date", "line_no", "dr_no", "reason")
    return (rows.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append"))


# ---- late reports ---------------------------------------------------------------

def late_rows(stream: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    occurred = parse_report_date("date_occ")
    rows = stream.withColumn("date_occurred", occurred).where(F.col("date_occurred").isNotNull())
    lag = F.datediff("feed_date", "date_occurred")
    return rows.select("feed_date", "line_no", "dr_no", "date_occurred",
                       lag.cast("int").alias("lag_days"), (lag > late_after).alias("late"))


def late_reports_stream(stream: DataFrame, timely_path: str, late_path: str, checkpoint: str,
                        late_after: int = LATE_AFTER_DAYS):
    """Split delivered reports into a timely and a late table by occurrence-to-delivery lag."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _write_batch(batch.where(~F.col("late")), timely_path, batch_id)
            _write_batch(batch.where(F.col("late")), late_path, batch_id)
        finally:
            batch.unpersist()

    return (late_rows(stream, late_after).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint))


# ---- first arrival of new cases ---------------------------------------------------

# Position of the extract's cases: before every delivery line.
IN_EXTRACT = -2**63


def feed_ingest_stream(stream: DataFrame, extract: DataFrame, out_path: str, checkpoint: str):
    """Append the first feed line of each case that the streamed ``extract`` does not hold.

    Both streams meet in one aggregate, whose checkpointed state knows every case by
    its number.  The extract is read once; after that a batch looks up its own cases
    only, however many are known.  A line that comes late but stands first replaces
    the one written before, and so does a case that the extract gains later.
    """
    lines = stream.select("dr_no", feed_position().alias("at"), F.struct(*LINE_COLUMNS).alias("line"))
    known = extract.select("dr_no", F.lit(IN_EXTRACT).alias("at"),
                           F.lit(None).cast(lines.schema["line"].dataType).alias("line"))
    cases = lines.unionByName(known).groupBy("dr_no").agg(
        F.min("at").alias("at"), F.min_by("line", "at").alias("line"), F.count("line").alias("delivered"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.where("delivered > 0").drop("delivered"), out_path, batch_id)

    return cases.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def ingested_cases(spark: SparkSession, out_path: str) -> DataFrame:
    """The ingested table: one row per new case, its first feed line."""
    written = read_written(spark, out_path, INGEST_SCHEMA)
    firsts = written.groupBy("dr_no").agg(F.min_by("line", "at").alias("line"))
    return firsts.where("line is not null").select("line.*")


# ---- lines and cases per arrival day and area ------------------------------------------

def daily_area_counts_stream(stream: DataFrame, out_path: str, checkpoint: str):
    """Running line counts per (arrival day, area, case) kept in checkpointed state.

    No watermark: every row counts however late it arrives.  Each batch writes
    the keys it changed; the current value of a key is its latest write.
    """
    keyed = stream.withColumn("arrival_day", F.to_date("received_at"))
    counts = keyed.groupBy("arrival_day", "area", "dr_no").agg(F.count(F.lit(1)).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_path, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def daily_area_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Lines and distinct cases per (arrival day, area) from the latest state of each key."""
    updates = read_written(spark, out_path, AREA_COUNTS_SCHEMA)
    latest = updates.groupBy("arrival_day", "area", "dr_no").agg(
        F.max_by("lines", BATCH).alias("lines"))
    return latest.groupBy("arrival_day", "area").agg(
        F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).cast("long").alias("cases"))


# ---- where every case stands now ---------------------------------------------------------

def case_status_stream(stream: DataFrame, out_path: str, checkpoint: str):
    """Area and status of every delivered case by its latest line, kept in checkpointed state.

    No watermark: a line counts however late it arrives.  Each batch writes the
    cases it changed.
    """
    latest = stream.withColumn("at", feed_position()).groupBy("dr_no").agg(
        F.max("at").alias("at"), F.max_by(F.struct("area", "status"), "at").alias("stands"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_path, batch_id)

    return latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)


def status_board(extract: DataFrame, out_path: str) -> DataFrame:
    """Cases per area and status before the deliveries and now; ``extract`` carries its file position."""
    written = read_written(extract.sparkSession, out_path, STATUS_SCHEMA).select(
        "dr_no", F.lit(None).cast("long").alias("before_at"), F.struct(F.lit(1).alias("source"), "at").alias("at"), "stands")
    stored = extract.select("dr_no", F.col("_ord").alias("before_at"),
                            F.struct(F.lit(0).alias("source"), F.col("_ord").alias("at")).alias("at"),
                            F.struct("area", "status").alias("stands"))
    cases = written.unionByName(stored).groupBy("dr_no").agg(
        F.max_by("stands", "before_at").alias("before"), F.max_by("stands", "at").alias("now"))
    places = cases.select(F.explode(F.array(
        F.struct(F.col("before").alias("stands"), F.lit(1).alias("before"), F.lit(0).alias("now")),
        F.struct(F.col("now").alias("stands"), F.lit(0).alias("before"), F.lit(1).alias("now")))).alias("one")).select("one.*")
    return places.where("stands is not null").groupBy("stands.area", "stands.status").agg(
        F.sum("before").alias("cases_before"), F.sum("now").alias("cases_now"))


def run_available(writer) -> None:
    """Process everything available now and stop."""
    _run(writer.trigger(availableNow=True).start())
