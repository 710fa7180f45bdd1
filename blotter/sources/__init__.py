"""Readers and writers: Parquet tables, CSV exports, text lines and JDBC."""

from blotter.sources.tables import (
    read_crime_reports,
    read_offence_rules,
    read_report_feed,
    read_report_lines,
    table_path,
)

__all__ = [
    "read_crime_reports", "read_offence_rules", "read_report_feed",
    "read_report_lines", "table_path",
]
