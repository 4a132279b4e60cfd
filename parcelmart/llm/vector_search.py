"""Exact top-k search by inner product over vectors in column layout."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score long"
LONG_RANGE = (-(2**63), 2**63 - 1)


def top_scores(query: np.ndarray, columns: np.ndarray, k: int, rest: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the vectors that can be among the ``k`` best for ``query``.

    ``columns`` holds one row per dimension. Products are added up ``step``
    dimensions at a time. After each block, a vector stays only if its score so
    far, plus the most that the remaining dimensions can add (the product of both
    remaining lengths, ``rest`` for the vectors), reaches the k-th best score known.
    """
    alive, dims = np.arange(columns.shape[1]), len(query)
    score = query[:step] @ columns[:step]
    if len(alive) <= k or dims <= step:
        return alive, score + query[step:] @ columns[step:]
    lead = np.argpartition(-score, k - 1)[:k]
    floor = (query @ columns[:, lead]).min()
    for block, start in enumerate(range(step, dims, step), 1):
        left = math.sqrt(query[start:] @ query[start:])
        reach = score + left * rest[block, alive] * (1 + 1e-9) + 0.5 >= floor
        alive, score = alive[reach], score[reach]
        score = score + query[start : start + step] @ columns[start : start + step, alive]
    return alive, score


def _search_cell(k: int, step: int):
    """Best ``k`` vectors of one candidate block for each query of one query block."""

    def run(cell: pa.Table) -> pa.Table:
        ids, is_query = cell["vec_id"].to_numpy(), cell["is_query"].to_numpy()
        vectors = cell["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        width = int(lengths.max(initial=1)) or 1
        rows = np.zeros((len(ids), width))
        rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
        queries, found = np.flatnonzero(is_query), []
        candidates = np.flatnonzero(~is_query)
        columns = np.ascontiguousarray(rows[candidates].T)
        order = np.argsort(-(columns**2).sum(1), kind="stable")
        columns = columns[order]
        exact = np.abs(rows).max(initial=0) ** 2 * width < 2**53
        squares = np.add.reduceat(columns**2, np.arange(0, width, step), axis=0)
        rest = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])
        for q in queries:
            query = rows[q][order]
            if exact:  # one more than k, as the query itself may be among them
                near, score = top_scores(query, columns, k + 1, rest, step)
            else:
                near = np.arange(len(candidates))
                score = np.array([int(x) for x in query], object) @ np.vectorize(int, otypes=[object])(columns)
                score = np.clip(score, *LONG_RANGE)
            other = ids[candidates[near]] != ids[q]
            near, score = ids[candidates[near[other]]], score[other].astype(np.int64)
            best = np.lexsort((near, ~score))[:k]
            found.append((np.full(len(best), ids[q]), near[best], score[best]))
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(parts, names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(
    vectors: DataFrame, is_query, k: int = 5, query_block: int = 2048, candidate_block: int = 4096, step: int = 16
) -> DataFrame:
    """The ``k`` highest inner products of every query vector with all other vectors.

    ``vectors`` has long ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; ``is_query`` is a condition on ``vec_id``. The result has
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties ranked by the
    smaller ``vec_id``. Queries and candidates are dealt into blocks of about the
    given sizes, and each pair of blocks is searched in a task of its own.

    Rows without an id or vector take no part. Of rows that repeat an id, the one
    with the smallest vector counts. Shorter vectors are taken as filled up with
    zeros. Scores outside the range of a long stop at its ends.
    """
    rows = vectors.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    total, asked = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    query_blocks, candidate_blocks = (math.ceil(n / size) or 1 for n, size in ((asked, query_block), (total, candidate_block)))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        return side.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(other, everywhere)

    queries = dealt(rows.filter(is_query), "q", query_blocks, "c", candidate_blocks).withColumn("is_query", F.lit(True))
    candidates = dealt(rows, "c", candidate_blocks, "q", query_blocks).withColumn("is_query", F.lit(False))
    found = queries.unionByName(candidates).groupBy("q", "c").applyInArrow(_search_cell(k, step), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, on a scale of 1/256.

    Embeddings that are null or hold null or non-finite components take no part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").filter(usable)
    return nearest_vectors(embeddings.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
