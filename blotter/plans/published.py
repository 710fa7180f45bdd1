"""Tables replaced as a whole, under names that last.

Every publication is written to a folder of its own.  A small list then names it as
the current one; the list grows by a single file, so readers find either all the old
tables or all the new ones, and a publication that stopped half-way is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import read_written

VERSIONS_SCHEMA = "number long, label string, folder string"


class PublishedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list:
        """All publications (number, label, folder), the current one last."""
        return read_written(self.spark, f"{self.root}/_versions", VERSIONS_SCHEMA).orderBy("number").collect()

    def publish(self, tables: dict[str, DataFrame], label: str) -> None:
        """Replace all tables at once; ``label`` says what they were made from."""
        folder = f"version-{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{folder}/{name}")
        known = self.versions()
        row = [(known[-1]["number"] + 1 if known else 1, label, folder)]
        self.spark.createDataFrame(row, VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")

    def table(self, name: str, folder: str | None = None) -> DataFrame:
        """A table of the current publication, or of the one in ``folder``."""
        return self.spark.read.parquet(f"{self.root}/{folder or self.versions()[-1]['folder']}/{name}")
