import pytest
from pyspark.sql import functions as F

from parcelmart.llm.mixing import cycling_weight, fill_targets, mix_sources, word_count

SOURCES = "source string, source_size long, weight int"
DOCS = "doc_id long, source string, size long, place string"


def reshared(sizes, weights, limit):
    free, targets, total = set(sizes), {}, sum(sizes.values())
    while True:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in free)
        over = {s for s in free if left * weights[s] / weight > limit * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / weight for s in free}
        targets |= {s: limit * sizes[s] for s in over}
        free -= over


def test_targets_end_where_resharing_does(spark):
    sizes = {"a": 1000, "b": 10, "c": 40, "d": 300, "e": 0}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1, "e": 2}
    rows = [(s, n, weights[s]) for s, n in sizes.items()]
    found = {r.source: r.target for r in fill_targets(spark.createDataFrame(rows, SOURCES)).collect()}
    assert found == pytest.approx(reshared(sizes, weights, 3))


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, ["x", "y", None, "z"][i % 4 if i % 3 else 0], 20 + i * 7 % 90, "p") for i in range(2000)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), cycling_weight())
    sums = mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken"), F.max("repeats").alias("most"))
    for row in sums.collect():
        assert row.taken == pytest.approx(row.target, rel=0.01)
        assert row.most <= 3
    again = mix_sources(spark.createDataFrame(rows[::-1], DOCS), cycling_weight())
    assert sorted(mixed.select("doc_id", "repeats").collect()) == sorted(again.select("doc_id", "repeats").collect())


@pytest.mark.parametrize("share", [0.2, 0.5, 0.7, 0.9])
def test_long_documents_leave_room_for_the_others(spark, share):
    ordinary = [(i, f"s{i % 8}", 20 + i * 7 % 90, "p") for i in range(4000)]
    long_ones = [(5000 + i, f"s{i}", sum(r[2] for r in ordinary if r[1] == f"s{i}"), "p") for i in range(8)]
    same_share = F.col("source_size")
    mixed = mix_sources(spark.createDataFrame(ordinary + long_ones, DOCS), same_share, share=share)
    sums = mixed.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("repeats")).alias("taken")).collect()
    assert len(sums) == 8
    for row in sums:
        assert row.taken == pytest.approx(row.target, rel=0.02)


def test_odd_documents(spark):
    rows = [(1, "a", 0, None), (None, None, 5, None), (2, "b", 5, None), (2, "b", 5, None)]
    found = mix_sources(spark.createDataFrame(rows, DOCS), cycling_weight()).collect()
    assert len(found) == 4 and all(r.target == 0 and r.repeats == 0 for r in found if r.source == "a")
    assert mix_sources(spark.createDataFrame([], DOCS), cycling_weight()).count() == 0


def test_words_are_split_at_white_space(spark):
    texts = spark.createDataFrame([(" a\tb\n c d ",), ("",), (None,)], "text string")
    assert [r[0] for r in texts.select(word_count("text")).collect()] == [3, 0, 0]
