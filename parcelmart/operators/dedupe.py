"""Keep-first deduplication and repeated-key audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.session import BROADCAST_MAX_BYTES, written_small


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order`` (which must be unique).

    Planned as a shuffle on the key and a per-key ``row_number() = 1`` filter,
    which Spark turns into a group limit, so hot keys are cut before the shuffle.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def keep_first_of_stored(df: DataFrame, key: Sequence[str], order: Sequence[str], max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Like :func:`keep_first`, for many rows that are cheap to read again, such as those of Parquet files.

    Few keys occur twice, and only their rows need to meet.  A first pass shuffles nothing but a hash of each
    key and finds the repeated ones; all other rows stay where they are.  Different keys that share a hash are told
    apart by :func:`keep_first`.  Where more hashes repeat than ``max_bytes`` hold, all rows are compared.
    """
    hashed = df.withColumn("_key", F.xxhash64(*key))
    # Partitioned first, as counting within a task's input would rarely bring two rows together.
    counts = hashed.select("_key").repartition("_key").groupBy("_key").agg(F.count("*").alias("_n"))
    repeated = written_small(counts.where("_n > 1").select("_key"), max_bytes)
    if repeated is None:
        return keep_first(df, key, order)
    single = hashed.join(F.broadcast(repeated), "_key", "left_anti")
    several = keep_first(hashed.join(F.broadcast(repeated), "_key", "left_semi"), key, order)
    return single.unionByName(several).drop("_key")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row, with ``count``."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
