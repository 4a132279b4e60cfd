import hashlib

from pyspark.sql import functions as F

from parcelmart.llm.prefix_tree import build_tree, end_digests, running_totals


def test_totals_run_on_through_a_group_that_fills_several_tasks(spark):
    rows = [(7, i % 500, i) for i in range(3000)] + [(i, 0, 1) for i in range(8, 40)] + [(3, None, 5)]
    found = running_totals(spark.createDataFrame(rows, "id long, at long, x long"), "id", [F.col("at").asc_nulls_first(), F.col("x").asc()], total=F.col("x"), place=F.lit(1))
    total, place, expected = {}, {}, []
    for key, at, x in sorted(rows, key=lambda r: (r[0], r[1] or 0, r[2])):
        total[key], place[key] = total.get(key, 0) + x, place.get(key, 0) + 1
        expected.append((key, at, x, total[key], place[key]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_conversations_that_begin_alike_share_nodes(spark):
    # Chat turns made up for the test.
    turns = [
        (5, 1, "user", "hello there", "x"), (5, 2, "assistant", "good day to you", "x"),
        (2, 0, "user", "hello there", "x"), (2, 9, "assistant", "good day to you", "x"), (2, 10, "user", "bye", "x"),
        (8, 1, "user", "hello there", "x"), (8, 2, "assistant", "good day to you", "x"),
        (9, 1, None, None, "x"), (None, 1, "user", "nobody's turn", "x"),
    ]
    tree = build_tree(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, node string"), spark.createDataFrame([(4,), (5,), (None,)], "conv_id long"))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert sorted(map(tuple, tree.nodes.select(*columns).collect()), key=repr) == [
        (0, 2, None, 5, 2, 2, 12), (1, 2, 2, 3, 1, 1, 12), (1, 9, 2, 1, 0, 1, 0), (2, 2, 2, 3, 1, 1, 8), (3, 2, 2, 1, 0, 1, 0),
    ]
    digests = tree.nodes.join(end_digests(tree.ends), "node").select("depth", "conv_id", "ends_sha256").collect()
    assert {(r.depth, r.conv_id): r.ends_sha256 for r in digests} == {
        place: hashlib.sha256(ids).hexdigest() for place, ids in {(0, 2): b"4", (1, 9): b"9", (2, 2): b"5,8", (3, 2): b"2"}.items()
    }
