"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that is not itself the smallest.

    ``edges`` has long columns ``node`` and ``root``; the result has the same two,
    with one row per node. Each round links every node's neighbours to the
    smallest of them, first to the larger ones and then to the smaller ones, until
    all components are stars. The number of rounds grows with the logarithm of the
    longest path, not with its length. Self-links and repeated links are ignored.
    """
    edges = edges.filter("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges = stored(edges.distinct(), "links")
    before = None
    while (now := _signature(edges)) != before:
        edges, before = stored(_small_star(_large_star(edges)), "links"), now
    return edges


def _signature(edges: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "root").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.union(edges.select("root", "node"))
    lowest = both.groupBy("node").agg(F.min("root").alias("low"))
    return (
        both.join(lowest, "node")
        .filter("root > node")
        .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("root").alias("low"))
    return (
        edges.join(lowest, "node")
        .select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        .filter("node != root")
        .distinct()
    )
