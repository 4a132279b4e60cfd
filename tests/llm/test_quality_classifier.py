import random

import pytest

from parcelmart.llm.quality_classifier import learn_quality


def texts(n, seed):
    """Made-up texts for the test: every fourth one is shouted or full of symbols."""
    r = random.Random(seed)
    for i in range(n):
        words = ["".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(r.randint(20, 60))]
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words] if i % 8 else [w + "###" for w in words]
        yield i, " ".join(words), int(i % 4 != 0)


def test_held_out_texts_are_told_apart(spark):
    rows = list(texts(800, 1))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 3 == 0], "doc_id long, quality int")
    model = learn_quality(docs, labels, max_rows=300)
    unseen = spark.createDataFrame(list(texts(200, 2)), "doc_id long, text string, quality int")
    scored = unseen.select("quality", model.score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 190
    again = learn_quality(docs, labels, max_rows=300)
    assert again.weights.tolist() == model.weights.tolist()


def test_labels_for_all_texts_are_learnt_from(spark):
    rows = list(texts(400, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = docs.select("quality", model.score("text").alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 380


def test_without_examples_every_score_is_the_prior(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    scores = docs.select(learn_quality(docs, labels).score("text").alias("score")).collect()
    assert [r.score for r in scores] == pytest.approx([0.5] * 4)
