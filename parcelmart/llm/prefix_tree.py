"""The tree of conversation beginnings: what conversations have in common, kept and trained on once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()


def running_totals(rows: DataFrame, group: str, order: list[Column], **sums: Column) -> DataFrame:
    """``rows`` with the sum of each given column over its group, from the first row in ``order`` to the row itself.

    A group may be larger than a task can take: ranges of its rows are added up apart, and each
    then starts from the sums of the group's earlier ranges.
    """
    given = rows.select("*", *(column.alias(f"_{name}") for name, column in sums.items()))
    ranges = given.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_range", F.spark_partition_id())
    ranges = stored(ranges, "ranges").withColumn("_row", F.struct("_metadata.file_name", "_metadata.row_index"))
    inside = Window.partitionBy(group, "_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.groupBy(group, "_range").agg(*(F.sum(f"_{name}").alias(name) for name in sums))
    before = whole.select(group, "_range", *(F.sum(name).over(earlier).alias(f"_before_{name}") for name in sums))
    # Only the first group of a range can have begun earlier, so there are at most as many of these as ranges.
    before = stored(before.filter(" OR ".join(f"_before_{name} IS NOT NULL" for name in sums)), "earlier-ranges")
    added = ranges.select("*", *(F.sum(f"_{name}").over(inside).alias(name) for name in sums))
    return added.join(F.broadcast(before), [group, "_range"], "left").select(
        *rows.columns, *((F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name) for name in sums)
    )


@dataclass(frozen=True)
class PrefixTree:
    """Every distinct beginning of a conversation is a node; the root is the beginning without turns.

    ``nodes`` has one row per node: ``node`` (its key), ``depth`` (turns), ``conv_id`` (the smallest of the
    conversations that begin so), ``parent_conv_id`` (the parent's ``conv_id``, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below it) and ``saved_tokens`` (words that are
    not repeated at or below it if each node's last turn is kept once).
    ``ends`` has the ``node`` at which each ``conv_id`` ends.
    """

    nodes: DataFrame
    ends: DataFrame


def ordered_turns(turns: DataFrame, **carried: Column) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as ``conv_id``, ``depth`` (place in the conversation, from 1) and ``carried``.

    Turns go by ``turn``, null first, and those with equal numbers by role and a hash of their
    text.  A null role or text counts as empty; rows without ``conv_id`` are left out.
    """
    filled = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    said = filled.select("conv_id", "turn", F.col("role").alias("_role"), F.xxhash64("role", "text").alias("_said"), *(c.alias(n) for n, c in carried.items()))
    order = [F.col("turn").asc_nulls_first(), F.col("_role").asc(), F.col("_said").asc()]
    return running_totals(said, "conv_id", order, depth=F.lit(1)).select("conv_id", "depth", *carried)


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The prefix tree of ``turns``, taken in the order that ``ordered_turns`` gives them.

    ``conversations`` (``conv_id``) names conversations that may have no turns, and so end at the
    root.  Without any conversation the tree has no nodes.

    Equal conversations become one weighted sequence.  Taking out those that others continue leaves the
    sequences that end in a leaf.  A node then adds up what the sequences through it bring
    along.  Beginnings are told apart by 128-bit hashes.
    """
    paths = stored(_beginnings(turns), "beginnings")
    last = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    known = last.select("conv_id") if conversations is None else conversations.select("conv_id").union(last.select("conv_id"))
    root = _key(F.lit(0), F.lit(0))
    ids = known.filter("conv_id IS NOT NULL").distinct()
    ends = stored(ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root).alias("node")), "ends")

    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    key_type, zero = paths.schema["node"].dataType, F.lit(0).cast("long")
    start = sequences.select(
        "conv_id", zero.alias("depth"), root.alias("node"), F.lit(None).cast(key_type).alias("parent"), zero.alias("words"), "weight"
    )
    weighted = stored(paths.join(sequences.drop("node"), "conv_id").select(*start.columns).union(start), "weighted-beginnings")
    nodes = stored(
        weighted.groupBy("node", "parent", "depth", "words").agg(F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")), "nodes"
    )
    children = nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    leaves = sequences.join(children, "node", "left_anti").select("conv_id")
    to_leaves = stored(weighted.join(leaves, "conv_id", "left_semi").select("conv_id", "depth", "node"), "ways-to-leaves")

    # Each node's saving is credited to one leaf below it, so that a node's subtree is what the
    # ways through it have from its depth on.
    below = to_leaves.groupBy("node").agg(F.count("*").alias("n_leaves"), F.min("conv_id").alias("credited"))
    counted = nodes.join(children, "node", "left").join(below, "node")
    saving = (F.col("n_convs") - 1) * F.col("words")
    credits = counted.select(F.col("credited").alias("conv_id"), "depth", F.lit(None).cast(key_type).alias("node"), saving.alias("words"))
    ways = credits.union(to_leaves.select("*", zero))
    sums = running_totals(ways, "conv_id", [F.col("depth").desc(), F.col("node").asc_nulls_first()], saved=F.col("words"))
    saved = sums.filter("node IS NOT NULL").groupBy("node").agg(F.sum("saved").alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    complete = stored(counted.join(saved, "node"), "counted-nodes").join(parents, "parent", "left")
    return PrefixTree(
        complete.select(
            "node", "depth", "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens"
        ),
        ends,
    )


def _key(a: Column, b: Column) -> Column:
    return F.struct(*(F.xxhash64(x.cast("decimal(38,0)")).alias(name) for x, name in ((a, "a"), (b, "b"))))


def _beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and words of each turn; a node's key sums up its turns and their places."""
    words = F.regexp_count("text", F.lit(WORD)).cast("long")
    narrow = ordered_turns(turns, words=words, said=F.xxhash64("role", "text"), also=F.xxhash64("text", "role"))
    hashes = (F.xxhash64("depth", "said", "also"), F.xxhash64("also", "depth", "said"))
    said = narrow.select("conv_id", "depth", "words", *(h.cast("decimal(20,0)").alias(x) for h, x in zip(hashes, "ab")))
    sums = running_totals(said, "conv_id", [F.col("depth").asc()], all_a=F.col("a"), all_b=F.col("b"))
    a, b = F.col("all_a"), F.col("all_b")
    return sums.select("conv_id", "depth", _key(a, b).alias("node"), _key(a - F.col("a"), b - F.col("b")).alias("parent"), "words")


# ------------------------------------------------------------- digests of the ends
def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: SHA-256 of the ids that end at a node, ascending, in decimal, joined by commas.

    Tasks first join ranges of the ids into long texts; then one task per node
    feeds these to the hash one after another and holds a single one.
    """
    ids = ends.select("node.*", "conv_id").repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id")
    texts = ids.mapInArrow(_joined_ids, "a long, b long, first long, ids string")
    whole = texts.repartition("a", "b").sortWithinPartitions("a", "b", "first")
    return whole.mapInArrow(_hashed, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            texts = [",".join(map(str, part)) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([*(pa.array(c[starts]) for c in (a, b, ids)), pa.array(texts)], ["a", "b", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest, done = None, None, []
    for batch in batches:
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if key == (a, b):
                digest.update(b",")
            else:
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield _rows(done)
            done = []
    if key:
        yield _rows([(*key, digest.hexdigest())])


def _rows(digests: list[tuple[int, int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*digests)], ["a", "b", "ends_sha256"])
