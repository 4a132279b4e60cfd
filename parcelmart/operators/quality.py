"""Validation: tag every raw row with the rules it fails and split on the tag.

The split tests the reason text, which is never null, so a row whose weight is
null is valid rather than lost to three-valued logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.quality import RULES, reason_column


def tag_reasons(raw: DataFrame, rules=RULES) -> DataFrame:
    """Add ``quarantine_reason``: failed rule names joined by commas ('' when valid)."""
    return raw.withColumn("quarantine_reason", reason_column(rules))


def valid_rows(raw: DataFrame, rules=RULES) -> DataFrame:
    """Rows that pass every rule, unchanged, repeats included."""
    return tag_reasons(raw, rules).filter(F.col("quarantine_reason") == "").drop("quarantine_reason")


def quarantined_rows(raw: DataFrame, rules=RULES) -> DataFrame:
    """Rows failing at least one rule, with ``quarantine_reason``."""
    return tag_reasons(raw, rules).filter(F.col("quarantine_reason") != "")


def split(raw: DataFrame, rules=RULES) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with reasons); together they are all of ``raw``."""
    return valid_rows(raw, rules), quarantined_rows(raw, rules)
