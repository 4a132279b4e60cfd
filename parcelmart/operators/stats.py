"""Exact medians that never gather a whole group into one task.

* ``median_discrete`` for values with a bounded domain (two-decimal weights):
  rows are first counted per (group, value), so the ordered walk runs over
  distinct values only.
* ``median_continuous`` for real-valued measurements: a quantile sketch per
  group brackets the median within a narrow rank band; only values inside the
  band are ranked exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.numbers import int_div
from parcelmart.session import maybe_broadcast


def _middle_ranks(n):
    # ranks of the two middle values (equal when n is odd), 1-based
    return int_div(n + 1, F.lit(2)), int_div(n, F.lit(2)) + 1


def median_discrete(df: DataFrame, group: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact median per group: mean of the two middle values when the count is even."""
    g = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*g)
    ranked = counts.withColumns({"_cum": F.sum("_c").over(w), "_n": F.sum("_c").over(w_all)})
    k1, k2 = _middle_ranks(F.col("_n"))
    ranked = ranked.withColumns({"_k1": k1, "_k2": k2})
    lo = ranked.where((F.col("_cum") >= F.col("_k1")) & (F.col("_cum") - F.col("_c") < F.col("_k1")))
    hi = ranked.where((F.col("_cum") >= F.col("_k2")) & (F.col("_cum") - F.col("_c") < F.col("_k2")))
    return lo.select(*g, F.col(value).alias("_lo")).join(hi.select(*g, F.col(value).alias("_hi")), g).select(
        *g, ((F.col("_lo") + F.col("_hi")) / 2).alias(out)
    )


def median_continuous(
    df: DataFrame, group: Sequence[str], value: str, out: str = "median", accuracy: int = 100_000
) -> DataFrame:
    """Exact median per group for continuous values.

    ``percentile_approx`` has rank error at most n/accuracy, so the values at
    fractions 0.5 -+ 3/accuracy bracket both middle ranks, which is checked.  Rows
    below the bracket are only counted; rows inside it are ranked by a window.
    """
    g = list(group)
    data = df.where(F.col(value).isNotNull()).select(*g, value)
    eps = 3.0 / accuracy
    bounds = data.groupBy(*g).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(*g, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    tagged = data.join(maybe_broadcast(bounds), g)
    below = tagged.groupBy(*g).agg(
        F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
        F.count_if(F.col(value) <= F.col("_hi")).alias("_upto"),
        F.count(F.lit(1)).alias("_total"),
    )
    first, second = _middle_ranks(F.col("_total"))
    bracketed = (F.col("_below") < first) & (F.col("_upto") >= second)
    below = below.select(*g, F.when(bracketed, F.col("_below")).otherwise(
        F.raise_error(F.lit("the sketch does not bracket the median")).cast("long")
    ).alias("_below"))
    band = tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(*g).orderBy(value)
    band = band.join(maybe_broadcast(below), g).withColumn("_rank", F.col("_below") + F.row_number().over(w))
    k1, k2 = _middle_ranks(F.col("_n"))
    band = band.withColumns({"_k1": k1, "_k2": k2})
    picked = band.where((F.col("_rank") == F.col("_k1")) | (F.col("_rank") == F.col("_k2")))
    # the value at rank k1 is the smaller of the two middle values
    return picked.groupBy(*g).agg(((F.min(value) + F.max(value)) / 2).alias(out))
