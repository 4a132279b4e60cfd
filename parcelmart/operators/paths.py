"""Sequences of statuses that many shipments go through."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.numbers import pct


def shipment_paths(fact: DataFrame) -> DataFrame:
    """Each shipment's statuses in order of time, ties by status, as a ``path``."""
    scans = F.array_sort(F.collect_list(F.struct("event_time", "status")))
    return fact.groupBy("shipment_id").agg(scans.alias("_scans")).select("shipment_id", F.col("_scans.status").alias("path"))


def frequent_patterns(fact: DataFrame, work_dir: str, min_share: str = "0.01") -> DataFrame:
    """Every list of statuses that at least ``min_share`` of the shipments pass in this order, whatever lies between.

    ``min_share`` is a decimal as text, so that the least number of shipments is exact.  The paths are
    stored in ``work_dir`` first, as mining reads them several times.
    """
    spark = fact.sparkSession
    shipment_paths(fact).select(F.transform("path", lambda status: F.array(status)).alias("sequence")).write.parquet(work_dir)
    sequences = spark.read.schema("sequence array<array<string>>").parquet(work_dir)
    total, longest = sequences.agg(F.count("*"), F.max(F.size("sequence"))).first()
    if not total:
        return spark.createDataFrame([], "pattern array<string>, shipments bigint, share_pct decimal(5,2)")
    least = max(1, math.ceil(Fraction(min_share) * total))
    # Half a shipment less, so that rounding in the product with the total cannot ask for one more.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(sequences)
    return found.select(F.flatten("sequence").alias("pattern"), F.col("freq").alias("shipments"), pct("freq", F.lit(total)).alias("share_pct"))
