import numpy as np
from pyspark.sql import functions as F

from parcelmart.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, vector array<double>, rank string"


def expected(vectors, queries, k):
    found = set()
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_matches_brute_force_over_several_blocks(spark):
    random = np.random.default_rng(5)
    vectors = {i: np.floor(random.normal(0, 60, 40)) for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 320)}  # ties
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], SCHEMA)
    found = nearest_vectors(df, F.col("vec_id") % 10 == 0, k=3, query_block=8, candidate_block=64, step=7)
    assert {tuple(r) for r in found.collect()} == expected(vectors, range(0, 320, 10), 3)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0], None), (1, [3.0], None), (1, [4.0], None), (2, [], None), (3, None, None), (None, [9.0], None)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 3), (0, 2, 2, 0)]


def test_scores_stop_at_the_ends_of_a_long(spark):
    rows = [(0, [2.0**40], None), (1, [2.0**40], None), (2, [-(2.0**40)], None), (3, [3.0], None)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2**63 - 1), (3, 3 * 2**40), (2, -(2**63))]


def test_no_rows(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
