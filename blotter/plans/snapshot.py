"""The current state of every case, kept as a lasting table that deliveries update.

Each batch of delivery days adds one row for every case it names: the case's last
version in the batch and how many versions it brought.  Readers merge a case's rows,
so an update writes no more than the delivery's cases and never touches the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD, split_repeated
from blotter.plans.feed import feed_position
from blotter.plans.store import BatchStore
from blotter.schemas import RAW_COLUMNS

EXTRACT, FEED = 0, 1


def merged(versions: DataFrame) -> DataFrame:
    """(dr_no, at, state, version_count): the latest of each case's rows and the sum of their counts.

    Cases with one row stay where they are.  The others meet in one aggregate whose
    partial step keeps a single row per case in each task, so a case with very many
    versions does not meet in one task.
    """
    once, again = split_repeated(versions, "dr_no")
    return once.select("dr_no", "at", "state", "version_count").unionByName(again.groupBy("dr_no").agg(
        F.max("at").alias("at"), F.max_by("state", "at").alias("state"), F.sum("version_count").alias("version_count")))


def _versions(rows: DataFrame, source: int, position: F.Column, day: F.Column, line: F.Column) -> DataFrame:
    return rows.select("dr_no", F.struct(F.lit(source).alias("source"), position.cast("long").alias("position")).alias("at"),
                       F.struct(*RAW_COLUMNS, day.alias("feed_date"), line.alias("line_no")).alias("state"),
                       F.lit(1).cast("long").alias("version_count"))


class CaseSnapshot(BatchStore):
    """The last version of every case across the full extract and all deliveries applied."""

    def initialize(self, extract: DataFrame) -> None:
        """Start with the full extract, which carries its file position."""
        none = F.lit(None)
        self._add({"cases": merged(_versions(extract, EXTRACT, F.col(ORD), none.cast("date"), none.cast("long")))}, [])

    def apply_days(self, rows: DataFrame, days: list) -> None:
        """Add the delivery ``days`` as one batch; days applied before are left out."""
        done = set(self.loaded_days())
        days = [day for day in days if day not in done]
        if days:
            fresh = rows.where(F.col("feed_date").isin(days))
            self._add({"cases": merged(_versions(fresh, FEED, feed_position(), F.col("feed_date"), F.col("line_no")))}, days)

    def current(self) -> DataFrame:
        """One row per case: its 28 raw columns, number of versions, and where the last one came from."""
        return merged(self.table("cases")).select(
            *[f"state.{c}" for c in RAW_COLUMNS], "version_count",
            F.when(F.col("at.source") == EXTRACT, "extract").otherwise("feed").alias("source"),
            "state.feed_date", "state.line_no")
