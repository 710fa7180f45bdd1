"""Scalar column expressions; all run inside Spark's generated code."""

from blotter.functions.scalars import (
    coerce_date,
    coerce_time,
    hhmm_to_time,
    hour_of_day,
    keep_allowed,
    letters_only,
    null_nonpositive,
    parse_report_date,
    report_delay,
)
from blotter.functions.classify import classify_values, ordered_rules

__all__ = [
    "coerce_date", "coerce_time", "hhmm_to_time", "hour_of_day", "keep_allowed", "letters_only", "null_nonpositive",
    "parse_report_date", "report_delay", "classify_values", "ordered_rules",
]
