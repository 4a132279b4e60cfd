"""Names that a single slip of the keyboard turns into each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.keys import plain_name


def one_slip_apart(a: Column, b: Column) -> Column:
    """Whether adding, leaving out or replacing one character, or swapping two neighbours, turns ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b,
    )
    return (a != b) & ((F.levenshtein(a, b) == 1) | (F.length(a) == F.length(b)) & swapped)


def typo_pairs(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Pairs of names in the same column that are one slip apart, the rarer one first.

    Names are compared without case and surrounding white space.  Two names one slip apart give the
    same text when at most one character is left out of each.  So only names that share
    such a shortened form are compared, and every pair is found.
    """
    names = rows.select(F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), plain_name(c).alias("name")) for c in columns))).alias("n"))
    counted = names.where("n.name IS NOT NULL").groupBy("n.column_name", "n.name").agg(F.count("*").alias("rows"))
    without_one = F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))),
        lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))),
    )
    forms = counted.select("*", F.explode(F.array_distinct(F.concat(F.array("name"), without_one))).alias("form"))
    other = forms.select("column_name", "form", F.col("name").alias("other"), F.col("rows").alias("other_rows"))
    pairs = forms.join(other, ["column_name", "form"]).where("name < other").drop("form").distinct()
    pairs = pairs.where(one_slip_apart(F.col("name"), F.col("other")))
    # On equal counts the smaller name is the common one.
    first, second = (F.struct(F.col(n).alias("name"), F.col(r).alias("rows")) for n, r in (("name", "rows"), ("other", "other_rows")))
    common = F.when(F.col("rows") >= F.col("other_rows"), first).otherwise(second)
    rare = F.when(F.col("rows") >= F.col("other_rows"), second).otherwise(first)
    return pairs.select("column_name", common.alias("c"), rare.alias("r")).select(
        "column_name", F.col("r.name").alias("rare_name"), F.col("c.name").alias("common_name"),
        F.col("r.rows").alias("rare_rows"), F.col("c.rows").alias("common_rows"),
    )
