import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelmart.llm import language_model
from parcelmart.llm.language_model import mixture_weights, score_texts

DOCS = "doc_id long, text string, score int"


def made_up_texts(n):
    """Made up for the test: each word mostly decides the next."""
    r = random.Random(4)
    for i in range(n):
        word, words = r.randrange(30), []
        for _ in range(r.randint(0, 40)):
            words.append(f"W{word}")
            word = (word * 7 + 1) % 30 if r.random() < 0.8 else r.randrange(60)
        yield i, " ".join(words), 1


def test_counts_and_base_score(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 500)
    rows = [*made_up_texts(200), (1000, None, 1), (1001, "never seen", 1), (None, "w1 w1", 1)]
    found = score_texts(spark.createDataFrame(rows, DOCS).repartition(3), F.col("doc_id") % 5 == 1).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    counts = Counter(t for i, words in tokens.items() if i is None or i % 5 != 1 for t in words)
    n, v = sum(counts.values()), len(counts)
    assert len(found) == len(rows)
    for row in found:
        words = tokens[row.doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert row.held_out == (row.doc_id is not None and row.doc_id % 5 == 1)
    held_out = [r for r in found if r.held_out]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)  # knows which word follows


def test_usual_order_is_likelier(spark):
    rows = [(i, "a b a c", 1) for i in range(0, 9, 2)] + [(1, "a b a c", 1), (3, "c a b a", 1), (5, "x y z w", 1)]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, DOCS), F.col("doc_id") % 2 == 1).collect()}
    assert all(r.score < 0 for r in found.values())
    assert found[1].score > found[3].score > found[5].score


def test_weights_make_held_out_tokens_likeliest():
    cells, counts = np.array([(3 << 16) | (4 << 8) | 20, (3 << 16) | (255 << 8) | 16]), np.array([60_000, 40_000])
    weights = mixture_weights(cells, counts, 1e-3, rounds=2000)[3]

    def likelihood(w):
        return 60 * math.log(w[0] * 0.5 + w[1] / 32 + w[2] * 1e-3) + 40 * math.log(w[1] / 16 + w[2] * 1e-3)

    assert weights.sum() == pytest.approx(1)
    grid = [(a / 100, b / 100, 1 - a / 100 - b / 100) for a in range(100) for b in range(1, 100 - a)]
    assert likelihood(weights) >= max(map(likelihood, grid)) - 1e-3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", 1)], DOCS)
    row = score_texts(docs, F.lit(True)).first()
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score < 0
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
