"""Incident analytics on Spark.

The package cleans raw police incident extracts, normalizes them into a star
schema with stable surrogate keys, loads that star repeatably into files or a
relational database, and runs the reports and analyses that read it.  Every
step is a Spark DataFrame plan: the work is partitioned and shuffled by Spark,
and nothing fact-sized passes through the driver.
"""

__all__ = ["schemas"]
