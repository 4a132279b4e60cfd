"""Exact decimal arithmetic for weights and percentages.

Ratios are rounded half up from the exact quotient with integer arithmetic, so
no binary floating point is involved (23 of 160 is 14.38, 201 of 20000 is 1.01).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def weight_decimal(col) -> Column:
    """Weight as decimal(6,2), rounded half up from its shortest decimal text."""
    return _c(col).cast("decimal(6,2)")


def int_div(numerator, denominator) -> Column:
    """Exact integer division of non-negative longs (``a div b``)."""
    a = _c(numerator).cast("long")
    b = _c(denominator).cast("long")
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return exact.cast("long")


def half_up_hundredths(numerator, denominator) -> Column:
    """round_half_up(numerator / denominator) as an integer, for non-negative inputs."""
    a = _c(numerator).cast("long")
    b = _c(denominator).cast("long")
    return F.when(b > 0, int_div(a * 2 + b, b * 2))


def pct(numerator, denominator, precision: int = 5) -> Column:
    """Percentage ``100 * n / d`` rounded half up to two decimals; null if d is 0."""
    hundredths = half_up_hundredths(_c(numerator).cast("long") * 10000, denominator)
    return (hundredths.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(f"decimal({precision},2)")


def mean_2dp(sum_hundredths, count, precision: int = 10) -> Column:
    """Mean of two-decimal values from the exact sum of their hundredths, half up."""
    hundredths = half_up_hundredths(sum_hundredths, count)
    return (hundredths.cast("decimal(38,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(f"decimal({precision},2)")


def hundredths_of(col) -> Column:
    """A decimal(p,2) value as an exact long count of hundredths."""
    return (_c(col) * F.lit(100)).cast("long")
