"""Structured Streaming jobs over the daily delivery feed."""

from blotter.streaming.feed_streams import (
    case_status_stream,
    daily_area_counts_stream,
    feed_ingest_stream,
    late_reports_stream,
    quarantine_feed_stream,
    read_extract_stream,
    read_feed_stream,
)

__all__ = [
    "case_status_stream", "daily_area_counts_stream", "feed_ingest_stream", "late_reports_stream",
    "quarantine_feed_stream", "read_extract_stream", "read_feed_stream",
]
