"""Cutting documents into shards of near equal size without splitting groups of equal texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored

GROUPS = 1 << 16


def minimax_cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins when the largest of ``shards`` runs of ``sizes`` is as small as can be.

    The smallest sufficient capacity is found by binary search, with a greedy check.
    Within it, each cut comes as near as it can to an equal share of what is left.
    """
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    last, total = len(sizes), int(ends[-1])

    def fill(start: int, capacity: int) -> int:
        return int(np.searchsorted(ends, ends[start] + capacity, "right")) - 1

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = fill(at, capacity)
        return at == last

    low, high = int(max(sizes.max(initial=0), -(-total // shards))), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)

    earliest = [last]  # from which the remaining shards can hold the rest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts = [0]
    for remaining, least in zip(range(shards, 1, -1), reversed(earliest[1:])):
        share = ends[cuts[-1]] + (total - ends[cuts[-1]]) / remaining
        nearest = int(np.abs(ends - share).argmin())
        cuts.append(min(max(nearest, least, cuts[-1]), fill(cuts[-1], low)))
    return np.array(cuts)


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each shard's rows within this task."""
    task, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        places = []
        for shard in batch.column("shard").to_pylist():
            places.append(seen.get(shard, 0))
            seen[shard] = places[-1] + 1
        columns = [*batch.columns, pa.array([task] * len(places), pa.int32()), pa.array(places, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "task", "place"])


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``shard`` and ``slot`` to documents (``group_hash``, ``size``, other columns).

    Rows are ordered by the first 16 bits of ``group_hash``. Rows that share them
    are never parted, so neither are rows with equal hashes. The sizes of these at
    most 65,536 groups are all that the driver sees. ``slot`` numbers a shard's rows
    without gaps: in each task first, then by where the task's rows begin.
    """
    docs = docs.withColumn("group", F.shiftrightunsigned("group_hash", 48).cast("int"))
    sums = docs.groupBy("group").agg(F.sum("size").cast("long").alias("size")).toArrow()
    sizes = np.zeros(GROUPS, np.int64)
    sizes[sums["group"].to_numpy()] = sums["size"].to_numpy()
    cuts = minimax_cuts(sizes, shards)
    shard = sum((F.col("group") >= int(cut)).cast("int") for cut in cuts[1:]) if shards > 1 else F.lit(0)
    placed = docs.withColumn("shard", shard).drop("group", "group_hash")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    placed = stored(placed.mapInArrow(_number_rows, f"{fields}, task int, place long"), "placed")
    by_task = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy("shard", "task").count().withColumn("begin", F.coalesce(F.sum("count").over(by_task), F.lit(0)))
    slot = F.col("begin") + F.col("place")
    return placed.join(begins.drop("count"), ["shard", "task"]).withColumn("slot", slot).drop("task", "place", "begin")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of near equal bytes; equal texts stay together, and a null counts as an empty text."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group_hash")
    )
    return assign_shards(stored(docs, "sizes")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
