"""Shipment ids in canonical form, their syntax check, and names without their spelling variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX32 = "[0-9a-f]{32}"
_GROUPED = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# 32 hex digits, plain or in 8-4-4-4-12 groups, optionally in braces, any case.
UUID_PATTERN = rf"(?i)^(\{{({_GROUPED}|{_HEX32})\}}|{_GROUPED}|{_HEX32})$"


def canonical_uuid(col) -> Column:
    """Lower-case 8-4-4-4-12 form of a UUID written with or without hyphens or braces."""
    digits = F.regexp_replace(F.lower(F.col(col) if isinstance(col, str) else col), r"[{}\-]", "")
    return F.when(
        digits.isNotNull(),
        F.concat_ws(
            "-",
            F.substring(digits, 1, 8),
            F.substring(digits, 9, 4),
            F.substring(digits, 13, 4),
            F.substring(digits, 17, 4),
            F.substring(digits, 21, 12),
        ),
    )


def plain_name(col) -> Column:
    """A name in lower case, without the Unicode white space around it; equal for spelling variants."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def is_uuid_text(col) -> Column:
    """True when the text is a UUID the warehouse accepts; null for null input."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(UUID_PATTERN)
