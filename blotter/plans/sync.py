"""An incident table kept in step with complete exports: corrections arrive, withdrawn cases are marked.

The table is a log of events: a case appears, is corrected, is withdrawn or returns.
An export adds events only for the cases that it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD
from blotter.plans.cleaning import clean_before_imputation
from blotter.plans.exports import read_export
from blotter.plans.store import BatchStore
from blotter.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from blotter.session import materialize

NEW, CORRECTED, WITHDRAWN, RETURNED = "new", "corrected", "withdrawn", "returned"


def export_states(read: DataFrame) -> DataFrame:
    """(case_number, now): each case's first clean row in an export; missing ages stay null."""
    clean = clean_before_imputation(read.where("fate is null").select(*RAW_COLUMNS, ORD), keep=(ORD,))
    return clean.groupBy("case_number").agg(F.min_by(F.struct(*CLEAN_COLUMNS), ORD).alias("now"))


class SyncedIncidents(BatchStore):
    """Every case that any export had, with its latest state, under one folder."""

    def _latest(self) -> DataFrame:
        """(case_number, state, gone, first_export, corrected_on, last_event) of every case."""
        on = F.col("event_on")
        return self.table("events").groupBy("case_number").agg(
            F.max_by("state", F.when(F.col("state").isNotNull(), on)).alias("state"),
            (F.max_by("event", on) == WITHDRAWN).alias("gone"), F.min(on).alias("first_export"),
            F.max(F.when(F.col("event") == CORRECTED, on)).alias("corrected_on"), F.max(on).alias("last_event"))

    def apply_export(self, lines: DataFrame, day) -> None:
        """Apply the export of ``day``, whose lines are given, unless it was applied before."""
        if day in self.loaded_days():
            return
        read = materialize(read_export(lines), "export-lines")
        states = export_states(read)
        if self.exists():
            both = states.join(self._latest().select("case_number", "state", "gone"), "case_number", "full")
        else:
            both = states.withColumn("state", F.lit(None).cast(states.schema["now"].dataType)).withColumn("gone", F.lit(False))
        event = (F.when(F.col("state").isNull(), NEW)
                 .when(F.col("now").isNull(), F.when(~F.col("gone"), WITHDRAWN))
                 .when(~F.col("now").eqNullSafe(F.col("state")), CORRECTED)
                 .when(F.col("gone"), RETURNED))
        events = both.withColumn("event", event).where("event is not null").select(
            "case_number", F.lit(day).cast("date").alias("event_on"), "event", F.col("now").alias("state"))
        dropped = read.where("fate in ('unreadable', 'missing_required', 'bad_date')").select(
            "export_date", "file_name", "line_no", F.coalesce("reason", "fate").alias("reason"), "line")
        self._add({"quarantine": dropped, "events": events}, [day])

    def apply_all(self, lines: DataFrame) -> DataFrame:
        """Apply every export not applied yet, in order; the table after the last one."""
        for day in self.pending_days(lines, "export_date"):
            self.apply_export(lines.where(F.col("export_date") == F.lit(day)), day)
        if not self.exists():
            self.apply_export(lines.where("false"), None)
        return self.incidents()

    def incidents(self) -> DataFrame:
        """The 23 clean columns of every case, when it first came, was last corrected, and was withdrawn."""
        return self._latest().select(
            *[f"state.{c}" for c in CLEAN_COLUMNS], "first_export", "corrected_on",
            F.when(F.col("gone"), F.col("last_event")).alias("withdrawn_on"))
