from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelmart.llm.sharding import assign_shards, minimax_cuts

DOCS = "doc_id long, text string, size long, slot string"


@given(st.lists(st.integers(0, 50), min_size=1, max_size=9), st.integers(1, 4))
def test_no_other_cuts_have_a_smaller_largest_shard(sizes, shards):
    def largest(cuts):
        return max(sum(sizes[a:b]) for a, b in zip([0, *cuts], [*cuts, len(sizes)]))

    cuts = minimax_cuts(np.array(sizes), shards).tolist()
    assert len(cuts) == shards and cuts[0] == 0 and cuts == sorted(cuts)
    every = combinations(sorted(list(range(len(sizes) + 1)) * (shards - 1)), shards - 1)
    assert largest(cuts[1:]) == min(map(largest, set(every)))


def test_equal_texts_stay_together(spark):
    rows = [(i, f"text {i % 700}", 10 + i % 7) for i in range(3000)] + [(i, "copied", 12) for i in range(3000, 3400)] + [(None, None, 1)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], DOCS).repartition(5).drop("slot")
    hashed = F.xxhash64(F.coalesce("text", F.lit("")))
    found = assign_shards(docs.withColumn("group_hash", hashed), 8).collect()
    assert len(found) == len(rows)
    by_text, by_shard = {}, {}
    for row in found:
        by_text.setdefault(row.text, set()).add(row.shard)
        by_shard.setdefault(row.shard, []).append(row)
    assert all(len(shards) == 1 for shards in by_text.values())
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in by_shard.values())
    sizes = [sum(r["size"] for r in rows) for rows in by_shard.values()]
    assert len(sizes) == 8 and max(sizes) < 1.25 * min(sizes)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, size long, group_hash long")
    assert assign_shards(empty).count() == 0
