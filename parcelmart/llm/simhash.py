"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.components import connected_components
from parcelmart.llm.tables import per_text, stored, whole_groups

HASH_SEED = 42


def simhash(words: list[bytes], width: int) -> int:
    """64-bit fingerprint: each bit is set where over half of the shingle hashes set it."""
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(width, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    votes = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, width: int = 3) -> Column:
    """SimHash of a text's ``width``-word shingles, as a long.

    A-Z are lower-cased and words are split at white space. A text with fewer
    words is one shingle; a text without words, or a null, has fingerprint 0.
    """
    column = F.col(text) if isinstance(text, str) else text
    return per_text(lambda t: (simhash(t.lower().split(), width),), bits="long")(column)["bits"]


class BKForest:
    """One BK-tree per shard over fingerprints, each child keyed by its distance to its parent.

    All trees are built and searched together, a level at a time.
    """

    def __init__(self, prints: np.ndarray, shards: np.ndarray):
        self.prints = prints
        self.shards, roots, place = np.unique(shards, return_index=True, return_inverse=True)
        self.roots = roots
        self.children = np.full((len(prints), 65), -1, np.int32)
        slots = self.children.reshape(-1)
        parent, item = roots[place], np.arange(len(prints))
        parent, item = parent[parent != item], item[parent != item]
        while item.size:
            slot = parent * 65 + np.bitwise_count(prints[item] ^ prints[parent])
            taken, first = np.unique(slot, return_index=True)
            slots[taken] = item[first]
            parent = slots[slot]
            parent, item = parent[parent != item], item[parent != item]

    def within(self, prints: np.ndarray, shards: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, tree member) at most ``radius`` bits apart, following only edges that can hold any."""
        place = np.searchsorted(self.shards, shards)
        place[place == len(self.shards)] = 0
        query = np.flatnonzero(self.shards[place] == shards)
        node = self.roots[place[query]]
        while query.size:
            distance = np.bitwise_count(prints[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], node[near]
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.children[node[:, None], edges.clip(0, 64)], -1)
            at, edge = np.nonzero(below >= 0)
            query, node = query[at], below[at, edge]


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked items the smallest label among them, in place."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(max_distance: int):
    """Links from each fingerprint to the smallest one connected to it within its cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in whole_groups(batches, "cell"):
            cell, signed, member, query = (c.to_numpy() for c in cells.columns)
            prints = signed.view(np.uint64)
            inside, asking = np.flatnonzero(member), np.flatnonzero(query)
            forest = BKForest(prints[inside], cell[inside])
            labels = np.arange(len(prints))
            for part in np.array_split(asking, len(asking) // 512 + 1):
                for a, b in forest.within(prints[part], cell[part], max_distance):
                    _merge(labels, part[a], inside[b])
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(signed[linked]), pa.array(signed[labels[linked]])], ["node", "root"])

    return run


def link_fingerprints(prints: DataFrame, max_distance: int = 3, tree_size: int = 4096) -> DataFrame:
    """Links that connect all distinct fingerprints (column ``bits``) at most ``max_distance`` bits apart.

    Cut into ``max_distance + 2`` runs of bits, two such fingerprints agree in at
    least two runs. So one shard per pair of runs and their value holds every pair
    to be found, and each shard gets BK-trees of at most about ``tree_size``
    members. A shard with more members is cut into slices, and every pair of
    slices meets in a cell of its own, so no task holds a whole large shard.
    Only links to the smallest connected member leave a cell, never all pairs.
    """
    edges = np.linspace(0, 64, max_distance + 3).astype(int)
    runs = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(runs, 2)]
    shards = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(mask))) for i, mask in enumerate(masks)]
    sharded = prints.select("bits", F.explode(F.array(*shards)).alias("shard"))
    crowded = sharded.groupBy("shard").agg(F.ceil(F.count("*") / tree_size).alias("slices"), F.count("*").alias("n"))
    cells = (
        sharded.join(crowded.filter("n > 1").drop("n"), "shard")
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .select(
            F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            "bits",
            (F.col("own") <= F.col("other")).alias("member"),
            (F.col("own") >= F.col("other")).alias("query"),
        )
    )
    return cells.repartition("cell").sortWithinPartitions("cell", "bits").mapInArrow(_links(max_distance), "node long, root long")


def near_duplicates(docs: DataFrame, width: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id reachable over such
    links, a document's own included. Texts without words share fingerprint 0 and
    so are linked. Rows without an id take part and get their component's id,
    which is null if no row of the component has one.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", width).alias("bits")), "fingerprints")
    firsts = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    links = connected_components(link_fingerprints(firsts.select("bits"), max_distance))
    rooted = firsts.join(links.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("root", "bits")
    )
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
