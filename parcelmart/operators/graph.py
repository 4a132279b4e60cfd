"""Graph algorithms over the hub movement network, as iterated DataFrame joins.

The network's size is bounded by the number of hubs (nodes) and hub pairs
(edges), not by event volume; the event volume is reduced to it by one
aggregation upstream.  Each iteration is a join and an aggregation; lineage is
cut with ``checkpoint()`` every few iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 2000, steps_per_check: int = 5
) -> DataFrame:
    """Weighted PageRank; ``edges`` has src, dst, weight.  Returns node, rank.

    Rank mass of nodes without outgoing edges is spread evenly over all nodes.
    Iterates until the L1 change of one iteration is below ``tol``;
    ``steps_per_check`` iterations run as one plan between checkpoints.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_w = e.groupBy("src").agg(F.sum("weight").alias("_out"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p")).checkpoint()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("_has_out")), "node", "left")
    nodes = nodes.select("node", F.coalesce("_has_out", F.lit(False)).alias("_has_out")).checkpoint()
    n = nodes.count()
    everyone = Window.partitionBy()  # the rank table has one row per hub

    def step(ranks: DataFrame) -> DataFrame:
        contrib = (
            ranks.join(e, ranks["node"] == e["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        dangling = F.sum(F.when(~F.col("_has_out"), F.col("rank")).otherwise(F.lit(0.0))).over(everyone)
        return ranks.join(contrib, "node", "left").select(
            "node",
            "_has_out",
            (
                F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(float(n)))
            ).alias("rank"),
            F.col("rank").alias("_old"),
        )

    ranks = nodes.select("node", "_has_out", F.lit(1.0 / n).alias("rank"))
    done = 0
    while done < max_iter:
        cur = ranks
        for _ in range(steps_per_check):
            cur = step(cur.select("node", "_has_out", "rank"))
        cur = cur.checkpoint()
        done += steps_per_check
        delta = cur.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
        ranks = cur.drop("_old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {done} steps")


def shortest_hops(edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Fewest edges from every node to every other node it can reach (breadth first).

    ``edges`` has src, dst.  Each round extends the newest paths by one edge and
    keeps pairs not reached before; it stops when a round adds nothing.
    """
    e = edges.select(F.col("src").alias("_via"), F.col("dst").alias("_to")).where(
        F.col("_via") != F.col("_to")
    ).distinct().checkpoint()
    reached = e.select(F.col("_via").alias("src"), F.col("_to").alias("dst"), F.lit(1).alias("hops")).checkpoint()
    frontier = reached
    hops = 1
    while max_hops is None or hops < max_hops:
        hops += 1
        step = (
            frontier.join(e, frontier["dst"] == e["_via"])
            .select("src", F.col("_to").alias("dst"))
            .where(F.col("src") != F.col("dst"))
            .distinct()
        )
        fresh = step.join(reached.select("src", "dst"), ["src", "dst"], "left_anti").select(
            "src", "dst", F.lit(hops).alias("hops")
        ).checkpoint()
        if fresh.isEmpty():
            break
        reached = reached.unionByName(fresh).checkpoint()
        frontier = fresh
    return reached
