"""Lasting tables kept as Parquet folders, loaded in batches of days.

Every batch writes the rows it adds into one new folder, and is then listed in
``_state`` with the days it covers.  Readers take the listed batches only, so what
a stopped batch left behind never counts and a resumed run may group the days
differently.  A day that is listed is not loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.ordering import ORD
from blotter.plans.feed import apply_feed
from blotter.schemas import STAR_TABLES, star_schema
from blotter.sources.tables import read_written

STATE_SCHEMA = "batch string, feed_date date"


class BatchStore:
    """Tables that grow by batches; each batch covers days, the first load none."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _state(self) -> DataFrame:
        return read_written(self.spark, f"{self.root}/_state", STATE_SCHEMA)

    def _batches(self) -> list[str]:
        """Names of the finished batches: one for the first load and at most one per delivery day."""
        return [r[0] for r in self._state().select("batch").distinct().orderBy("batch").collect()]

    def exists(self) -> bool:
        """Whether the store holds a finished first load."""
        return bool(self._batches())

    def table(self, name: str) -> DataFrame:
        return self._read(name, self._batches())

    def _read(self, name: str, batches: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{batch}/{name}" for batch in batches])

    def _add(self, tables: dict[str, DataFrame], days: list) -> None:
        """Write one batch, its tables in their order, and list it once it is complete."""
        batch = f"batch-{uuid.uuid4().hex}"
        for name in self._order(tables):
            tables[name].write.parquet(f"{self.root}/{batch}/{name}")
        rows = [(batch, day) for day in days] or [(batch, None)]
        # One file, so that a batch is listed with all of its days or not at all.
        self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_state")

    def _order(self, tables: dict[str, DataFrame]) -> list[str]:
        """The names of a batch's tables in the order they are written."""
        return list(tables)

    def loaded_days(self) -> list:
        return [r[0] for r in self._state().where(F.col("feed_date").isNotNull())
                .select("feed_date").distinct().orderBy("feed_date").collect()]

    def pending_days(self, rows: DataFrame, day: str) -> list:
        """The days of ``rows`` that are not loaded yet, in order."""
        done = set(self.loaded_days())
        return [r[0] for r in rows.select(day).distinct().orderBy(day).collect() if r[0] is not None and r[0] not in done]

    def apply_days(self, rows: DataFrame, days: list) -> None:
        """Add what ``rows`` bring on ``days``, as one batch."""
        raise NotImplementedError

    def apply_feed(self, feed: DataFrame, days_per_batch: int = 7) -> None:
        """Apply every delivery day not applied yet, in order."""
        pending = self.pending_days(feed, "feed_date")
        for i in range(0, len(pending), days_per_batch):
            self.apply_days(feed, pending[i:i + days_per_batch])


class StarStore(BatchStore):
    """The eight star tables, keyed: a stored row never changes."""

    def _read(self, name: str, batches: list[str]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], star_schema(name).add(ORD, "long"))
        return super()._read(name, batches)

    def tables(self) -> dict[str, DataFrame]:
        batches = self._batches()
        return {t: self._read(t, batches) for t in STAR_TABLES}

    def add_star(self, tables: dict[str, DataFrame], days: list) -> None:
        """Write one batch of the star."""
        self._add(tables, days)

    def _order(self, tables: dict[str, DataFrame]) -> list[str]:
        """Dimensions before facts; other tables given come first.  A star table that is missing ends the batch there."""
        return [t for t in tables if t not in STAR_TABLES] + [t for t in STAR_TABLES if t != "crime"] + ["crime"]

    def initialize(self, loaded: dict[str, DataFrame]) -> None:
        """Write the initial load (the tables carry their ``_ord``)."""
        self.add_star(loaded, [])

    def load_feed(self, feed: DataFrame, days_per_batch: int | None = 1) -> list:
        """Load every delivery day not yet loaded, in order; returns the days loaded.

        ``days_per_batch`` None loads all pending days as one batch.
        """
        pending = self.pending_days(feed, "feed_date")
        step = days_per_batch or max(len(pending), 1)
        for i in range(0, len(pending), step):
            self.load_batch(feed, pending[i:i + step])
        return pending

    def load_batch(self, feed: DataFrame, days: list) -> None:
        """Load the rows of those ``days`` that are not loaded yet as one batch."""
        done = set(self.loaded_days())
        days = [day for day in days if day not in done]
        if days:
            self.add_star(apply_feed(self.tables(), feed.where(F.col("feed_date").isin(days))), days)
