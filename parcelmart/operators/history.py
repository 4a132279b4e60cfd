"""Values that were valid at a time, from versions that say since when they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_at(moments: DataFrame, versions: DataFrame, key: str, at: str, since: str) -> DataFrame:
    """Each distinct (``key``, ``at``) of ``moments`` with the version valid then: ``versions``' other columns and ``since``.

    That is the key's latest version that began by then, or its first one if all began later;
    of versions that began together, the last in the order of their values.  Null if the key has none.  Moments
    and versions are put in one order per key, so no moment is ever paired with versions that
    do not hold.
    """
    values = [c for c in versions.columns if c != key]
    version = F.struct(*values)
    marks = moments.select(key, at).distinct().withColumn("_version", F.lit(None)).withColumn("_asked", F.lit(True)).unionByName(
        versions.select(key, F.col(since).alias(at), version.alias("_version"), F.lit(False).alias("_asked"))
    )
    order = Window.partitionBy(key).orderBy(at, "_asked", "_version")
    before = F.last("_version", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_version", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    found = marks.withColumn("_valid", F.coalesce(before, after)).where("_asked")
    return found.select(key, at, *(F.col(f"_valid.{c}").alias(c) for c in values))
