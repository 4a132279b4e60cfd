"""Deterministic defect injection, to exercise the quality rules on clean data.

Rows are selected by a seeded 64-bit hash of their identity (source file and
line), so the same parameters always pick the same rows, independently of
partitioning, and the selected share converges to ``share``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1 << 53


def selected(seed: int, share: float, *identity: str) -> Column:
    """True for a deterministic pseudo-random ``share`` of rows."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    u = F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))
    return u < F.lit(share)


def inject_defects(df: DataFrame, column: str = "weight_kg", share: float = 0.05, replacement=-1.0,
                   seed: int = 7, identity=("source_file", "line_no")) -> DataFrame:
    """Replace ``column`` with ``replacement`` on a deterministic share of rows."""
    pick = selected(seed, share, *identity)
    value = F.lit(replacement).cast(dict(df.dtypes)[column])
    return df.withColumn(column, F.when(pick, value).otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, share: float = 0.02, seed: int = 11) -> DataFrame:
    """Append one copy of a deterministic share of rows, after all lines of their file.

    A copy keeps every column but ``line_no``, which becomes the file's largest
    line number plus the copy's position among the file's copies.
    """
    pick = selected(seed, share, "source_file", "line_no")
    last = df.groupBy("source_file").agg(F.max("line_no").alias("_last"))
    copies = df.where(pick)
    w = Window.partitionBy("source_file").orderBy("line_no")
    copies = copies.join(last, "source_file").withColumn(
        "line_no", (F.col("_last") + F.row_number().over(w)).cast("int")
    ).drop("_last")
    return df.unionByName(copies.select(*df.columns))
