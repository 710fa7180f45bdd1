"""Rule-based offence categories.

Rules are ordered (pattern, label) rows of a table.  A description takes the
label of the first rule whose regular expression occurs anywhere in it,
ignoring case (non-ASCII letters included); otherwise the default.
Classification runs on the distinct descriptions, which are few, and the
result is joined back, so the regular expressions never run per incident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_rules(rules: DataFrame) -> DataFrame:
    """One (pattern, label, position) row per pattern of a rule table.

    A pattern listed more than once keeps the position of its first listing and
    the label of its last.
    """
    return (rules.where(F.col("pattern").isNotNull()).groupBy("pattern")
            .agg(F.max_by("label", "rule_order").alias("label"), F.min("rule_order").alias("position")))


def classify_values(values: DataFrame, column: str, rules: DataFrame,
                    out: str = "category", default: str = "Other") -> DataFrame:
    """Category for each distinct value of ``column`` by a rule table; a null value gets the default."""
    ranked = ordered_rules(rules).select(
        F.concat(F.lit("(?ius)"), "pattern").alias("_pattern"), F.col("label").alias("_label"), "position")
    found = values.select(column).distinct().join(ranked, F.rlike(F.col(column), F.col("_pattern")), "left")
    first = F.min_by("_label", "position")
    return found.groupBy(column).agg(F.coalesce(first, F.lit(default)).alias(out))
