"""Groups of documents that share most of their word n-grams, found exactly with prefix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.components import connected_components
from parcelmart.llm.tables import stored, whole_groups
from parcelmart.session import maybe_broadcast

# N-grams whose hash has these top bits clear stand for all in the first look for partners: one in four.
FIRST_LOOK = 2


# ------------------------------------------------------------- sets of n-grams
def gram_set(text: bytes, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``width``-word n-grams of a text, A-Z in lower case.

    A text with fewer words is one n-gram; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    length = min(width, len(words))
    grams = np.full(len(words) - length + 1, length, np.uint64)
    for i in range(length):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    grams ^= grams >> np.uint64(32)
    return np.unique(grams * np.uint64(0xD6E8FEB86659FD93))


def _sets(width: int, whole: bool) -> Column:
    """Per text: its number of n-grams, a key of the whole set, and the set or a fixed quarter of it."""

    def run(texts: pa.Array) -> pa.Array:
        sets = [gram_set(text.as_py() or b"", width) for text in texts]
        keys = pa.array([xxhash.xxh3_64_intdigest(s) - 2**63 for s in sets], pa.int64())
        kept = sets if whole else [s[: np.searchsorted(s, np.uint64(1 << (64 - FIRST_LOOK)))] for s in sets]
        offsets = np.cumsum([0, *map(len, kept)], dtype=np.int32)
        grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*kept, np.empty(0, np.uint64)]).view(np.int64)))
        return pa.StructArray.from_arrays([pa.array(map(len, sets), pa.int64()), keys, grams], ["n", "set", "grams"])

    return F.arrow_udf(run, "n long, set long, grams array<long>")(F.col("text").cast("binary"))


# ------------------------------------------------------------- the join in one task
class PrefixTree:
    """Sets of n-grams, each in the same order, stored as a tree in which sets with equal beginnings share a path.

    N-grams that more of the sets hold come first, so near copies share long paths.
    """

    def __init__(self, grams: np.ndarray, offsets: np.ndarray):
        members, lengths = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), np.diff(offsets)
        self.distinct, place, counts = np.unique(grams, return_inverse=True, return_counts=True)
        self.rank = np.empty(len(counts), np.int64)
        self.rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        ranks = self.rank[place]
        ranks = ranks[np.lexsort((ranks, members))]
        paths = [ranks[a:b] for a, b in zip(offsets, offsets[1:])]
        self.order = sorted(range(len(paths)), key=lambda i: paths[i].astype(">i8").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.lengths = lengths[self.order]
        # How many n-grams each path has in common with the one before it.
        self.shared = np.array([0, *map(_common_beginning, self.paths, self.paths[1:])], np.int64)

    def similar(self, grams: np.ndarray, offsets: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each stored set with the asking sets whose Jaccard similarity to it is at least ``percent``.

        One walk over the tree serves all asking sets.  What they have in common with a path is
        counted once for all sets below it, and a branch is left as soon as what remains of its
        longest set can no longer make any of them similar.
        """
        sizes, asking = np.diff(offsets), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        at = np.searchsorted(self.distinct, grams)
        at[at == len(self.distinct)] = 0
        known = self.distinct[at] == grams
        ranks, asking = self.rank[at[known]], asking[known]
        asking = asking[np.argsort(ranks, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(ranks, minlength=len(self.distinct)))])
        branches = [(0, len(self.paths), 0, np.zeros(len(sizes), np.int64))] if self.paths else []
        while branches:
            low, high, depth, overlap = branches.pop()
            path = self.paths[low]
            inner = self.shared[low + 1 : high]
            end = int(inner.min()) if high - low > 1 else len(path)
            if end > depth:
                run = path[depth:end]
                many = starts[run + 1] - starts[run]
                slots = np.arange(many.sum()) + np.repeat(starts[run] - np.concatenate([[0], np.cumsum(many)[:-1]]), many)
                overlap = overlap + np.bincount(asking[slots], minlength=len(sizes))
            longest = int(self.lengths[low:high].max())
            # similar if 100 * overlap >= percent * (size + length - overlap)
            possible = (100 + percent) * (overlap + longest - end) >= percent * (sizes + longest)
            if not possible.any():
                continue
            if high - low == 1:
                yield self.order[low], np.flatnonzero(possible)
                continue
            cuts = [low, *(low + 1 + np.flatnonzero(inner == end)), high]
            branches += [(int(a), int(b), end, overlap) for a, b in zip(cuts, cuts[1:])]


def _common_beginning(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _links(percent: int):
    """Links from each set to the smallest one connected to it within its cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            cells = table.column("cell").to_numpy()
            for rows in np.split(np.arange(len(cells)), np.flatnonzero(np.diff(cells)) + 1):
                cell = table.slice(rows[0], len(rows)).combine_chunks()
                sets, member, asks = (cell.column(c).to_numpy() for c in ("set", "member", "asks"))
                inside, asking = np.flatnonzero(member), np.flatnonzero(asks)
                labels = np.arange(len(sets))
                for a, b in PrefixTree(*_flat(cell, inside)).similar(*_flat(cell, asking), percent):
                    groups = np.unique(labels[np.append(asking[b], inside[a])])
                    if len(groups) > 1:
                        labels[np.isin(labels, groups)] = groups[0]
                linked = np.flatnonzero(labels != np.arange(len(labels)))
                yield pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[labels[linked]])], ["node", "root"])

    return run


def _flat(cell: pa.Table, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lists = cell.column("grams").combine_chunks().take(pa.array(rows))
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


# ------------------------------------------------------------- the join over all sets
def with_possible_partner(sets: DataFrame, percent: int) -> DataFrame:
    """``set`` of those that may be similar to another (``set``, ``n``, ``grams``: a part of its n-grams).

    A set of which more than ``100 - percent`` percent are n-grams that no other set has
    cannot be similar to any.
    """
    holders = sets.select("set", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("set").alias("set"), F.max("set").alias("last"))
    alone = holders.filter(F.col("set") == F.col("last")).groupBy("set").agg(F.count("*").alias("alone"))
    sizes = sets.filter("n > 0").groupBy("set").agg(F.first("n").alias("n"))
    return sizes.join(alone, "set", "left").filter(100 * (F.col("n") - F.coalesce("alone", F.lit(0))) >= percent * F.col("n")).select("set")


def neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """``set`` and ``root``: sets with equal roots may be similar, others are not (``set``, ``n``, whole ``grams``).

    With all n-grams in one order, rarest first, two similar sets share one among the first
    ``n - ceil(percent * n / 100) + 1`` of each.
    """
    grams = sets.select("set", "n", F.explode("grams").alias("gram"))
    shared = grams.groupBy("gram").agg(F.count("*").alias("holders")).filter("holders > 1")
    of_set = Window.partitionBy("set")
    place = F.row_number().over(of_set.orderBy("holders", "gram")) + F.col("n") - F.count("*").over(of_set)
    first = F.floor((100 - percent) * F.col("n") / 100) + 1
    beginnings = stored(
        grams.join(shared, "gram").withColumn("place", place).filter(F.col("place") <= first).select("gram", "set"), "rare-ngrams"
    )
    lowest = beginnings.groupBy("gram").agg(F.min("set").alias("root"), F.max("set").alias("last")).filter("root < last")
    links = beginnings.join(lowest, "gram").select(F.col("set").alias("node"), "root")
    found = connected_components(links)
    return found.union(found.select("root", "root").distinct()).toDF("set", "root")


def link_sets(sets: DataFrame, percent: int, tree_size: int = 1024) -> DataFrame:
    """Links that connect all sets (``set``, ``n``, ``grams``) whose Jaccard similarity is at least ``percent``.

    Each neighbourhood is joined with itself in a task.  One with more than ``tree_size`` sets is
    cut into slices, and every pair of slices meets in a cell of its own, so no task holds a whole large one.
    Only links to the smallest connected set leave a cell, never all pairs.
    """
    near = neighbourhoods(sets, percent)
    slices = near.groupBy("root").agg(F.ceil(F.count("*") / tree_size).alias("slices"))
    cells = (
        near.join(slices, "root")
        .withColumn("own", F.pmod(F.xxhash64("set"), F.col("slices")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .select(
            "set", F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
            (F.col("own") <= F.col("other")).alias("member"), (F.col("own") >= F.col("other")).alias("asks"),
        )
        .join(sets.select("set", "grams"), "set")
    )
    return cells.repartition("cell").sortWithinPartitions("cell", "set").mapInArrow(_links(percent), "node long, root long")


def similar_documents(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_grams`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when their sets of distinct ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` percent; ``component_id`` is the smallest id reachable over
    such links, a document's own included.  Null texts and texts without words have no n-grams
    and are linked with nothing.  Equal sets are compared as one.  Rows without an id
    take part and get their component's id, which is null if no row of it has one.  N-grams
    and sets are known by 64-bit hashes.
    """
    rows = docs.select("doc_id", "text")
    measured = stored(rows.select("doc_id", _sets(width, whole=False).alias("m")).select("doc_id", "m.*"), "ngram-sets")
    candidates = maybe_broadcast(with_possible_partner(measured, percent))
    again = rows.select(_sets(width, whole=True).alias("m")).select("m.*")
    sets = stored(again.join(candidates, "set", "left_semi").dropDuplicates(["set"]), "whole-ngram-sets")
    links = connected_components(link_sets(sets, percent)).withColumnRenamed("node", "set")
    firsts = measured.filter("n > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    rooted = firsts.join(links, "set", "left").withColumn("root", F.coalesce("root", "set"))
    components = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(components, "root").select("set", "component_id")
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return measured.join(named, "set", "left").select("doc_id", F.col("n").alias("n_grams"), own.alias("component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of 4-word shingles and group of every document; at least 85 percent alike are linked."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return similar_documents(docs).withColumnRenamed("n_grams", "n_shingles")
