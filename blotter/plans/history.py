"""The lasting history of every case: each state it went through, and what changed.

The history is a table of versions that only grows.  A version holds the day it
began; its end is the beginning of the next one, so applying a delivery never
rewrites what is stored.  A batch of delivery days reads the latest version of the
cases it names and adds a version for every state that differs from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD, sent_if_few, split_repeated
from blotter.plans.store import BatchStore
from blotter.schemas import RAW_COLUMNS
from blotter.session import materialize

VERSION_COLUMNS = ["dr_no", "version", "valid_from", "valid_to", "changed_columns",
                   *[c for c in RAW_COLUMNS if c != "dr_no"]]


def differing_columns(before: str, now: str) -> F.Column:
    """Names of the raw columns in which two states differ, in table order; null equals null."""
    return F.filter(F.array(*[F.when(~F.col(f"{before}.{c}").eqNullSafe(F.col(f"{now}.{c}")), F.lit(c))
                              for c in RAW_COLUMNS]), F.isnotnull)


def new_versions(states: DataFrame, latest: DataFrame) -> DataFrame:
    """The versions to add for ``states`` (dr_no, valid_from, state), after those in ``latest`` (with version)."""
    order = Window.partitionBy("dr_no").orderBy(F.asc_nulls_first("valid_from"))
    both = states.withColumn("version", F.lit(None).cast("int")).unionByName(latest)
    both = both.withColumn("before", F.lag("state").over(order)).withColumn("first", F.first("version").over(order))
    # The stored version of a case comes first; with none, the first state is version 1.
    changed = both.where("version is null").withColumn(
        "changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>"))
        .otherwise(differing_columns("before", "state"))).where("before is null or size(changed_columns) > 0")
    return changed.select("dr_no", (F.coalesce("first", F.lit(0)) + F.row_number().over(order)).cast("int").alias("version"),
                          "valid_from", "changed_columns", "state")


class CaseHistory(BatchStore):
    """All versions of all cases, kept under one folder."""

    def initialize(self, extract: DataFrame) -> None:
        """Start with the last row of every case in the full extract, which carries its file position."""
        once, again = split_repeated(extract, "dr_no")
        state = F.struct(*RAW_COLUMNS)
        last = once.select("dr_no", state.alias("state")).unionByName(
            again.groupBy("dr_no").agg(F.max_by(state, ORD).alias("state")))
        self._add({"versions": last.select(
            "dr_no", F.lit(1).alias("version"), F.lit(None).cast("date").alias("valid_from"),
            F.array().cast("array<string>").alias("changed_columns"), "state")}, [])

    def apply_days(self, feed: DataFrame, days: list) -> None:
        """Add the states that the delivery ``days`` bring, as one batch; days applied before are left out."""
        done = set(self.loaded_days())
        days = [day for day in days if day not in done]
        if not days:
            return
        fresh = feed.where(F.col("feed_date").isin(days))
        states = fresh.groupBy("dr_no", F.col("feed_date").alias("valid_from")).agg(
            F.max_by(F.struct(*RAW_COLUMNS), "line_no").alias("state"))
        # The days' cases are few and sent to the stored versions, which stay where they are.
        cases = materialize(fresh.select("dr_no").distinct(), "delivered-cases")
        named = self.table("versions").join(sent_if_few(cases), "dr_no", "left_semi")
        latest = named.groupBy("dr_no").agg(F.max_by(F.struct("valid_from", "state", "version"), "version").alias("last")) \
            .select("dr_no", "last.*")
        self._add({"versions": new_versions(states, latest)}, days)

    def intervals(self) -> DataFrame:
        """Every version with its days of validity and its 28 raw columns; the current one has no end."""
        order = Window.partitionBy("dr_no").orderBy("version")
        once, again = split_repeated(self.table("versions"), "dr_no")
        return once.withColumn("valid_to", F.lit(None).cast("date")).unionByName(
            again.withColumn("valid_to", F.lead("valid_from").over(order))).select(
            *VERSION_COLUMNS[:5], *[f"state.{c}" for c in VERSION_COLUMNS[5:]])
