"""Text quality from positive and unlabelled examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import per_text

N_FEATURES = 131


def text_features(text: bytes) -> np.ndarray:
    """How a text is written: shares of ASCII characters and others, repetition of words, and length."""
    shares = np.bincount(np.minimum(np.frombuffer(text, np.uint8), 128), minlength=129) / max(len(text), 1)
    words = text.lower().split()
    repetition = 1 - len(set(words)) / len(words) ** 0.9 if words else 0.0
    return np.concatenate([np.sqrt(shares), [repetition, np.log1p(len(words))]])


@dataclass(frozen=True)
class QualityModel:
    """Probability that a text is of high quality, as a logistic function of its features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @property
    def tells_apart(self) -> bool:
        """Whether texts can get different scores."""
        return bool(self.weights.any())

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features - self.mean) / self.scale @ self.weights + self.bias)

    def score(self, text: str) -> Column:
        """The probability for each whole text of a column; a null counts as an empty text."""

        def run(texts: pa.Array) -> pa.Array:
            features = [text_features(text.as_py() or b"") for text in texts]
            return pa.array(self.probability(np.array(features).reshape(-1, N_FEATURES)), pa.float64())

        return F.arrow_udf(run, "double")(F.col(text).cast("binary"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4
) -> QualityModel:
    """Minimise the non-negative unbiased risk of a logistic classifier.

    The negative class's risk is that of the unlabelled texts less the share
    ``prior`` that positives have in it. Where this estimate falls below zero, the
    classifier has overfitted, and the step goes the other way.
    """
    both = np.concatenate([positive, unlabelled])
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log(prior / (1 - prior))))
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = ((np.c_[x - mean, np.zeros(len(x))] / np.r_[scale, 1.0]) for x in (positive, unlabelled))
    p[:, -1] = u[:, -1] = 1.0
    w, first, second = np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1), np.zeros(N_FEATURES + 1)
    for step in range(1, steps + 1):
        at_p, at_u = p @ w, u @ w
        risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        negative = u.T @ _sigmoid(at_u) / len(u) - prior * (p.T @ _sigmoid(at_p)) / len(p)
        gradient = -prior * (p.T @ _sigmoid(-at_p)) / len(p) + negative if risk >= 0 else -negative
        gradient = gradient + decay * w
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, w[:-1], float(w[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """A model learnt from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    It is fitted to at most ``max_rows`` texts labelled 1 and as many of all texts,
    whatever their labels, chosen by a hash of their ids. The class prior is the
    share of 1 among all labels. Rows without an id or quality are ignored. Without
    texts labelled 1, every score is the class prior.
    """
    labels = labels.filter("doc_id is not null and quality is not null")
    good, all_labels = labels.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    prior = (good + 1) / (all_labels + 2)
    positive = labels.filter("quality = 1").select("doc_id")
    unlabelled = docs.filter("doc_id is not null").select("doc_id")
    features = F.arrow_udf(
        lambda texts: pa.array([text_features(t or b"") for t in texts.to_pylist()], pa.list_(pa.float64())), "array<double>"
    )

    def sample(ids: DataFrame) -> np.ndarray:
        chosen = F.broadcast(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
        rows = docs.join(chosen, "doc_id", "left_semi").select(features(F.col("text").cast("binary")).alias("x")).toArrow()
        return rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)[: 2 * max_rows]

    return fit_positive_unlabelled(sample(positive), sample(unlabelled), prior)


def held_out() -> Column:
    """Every fourth document by checksum, kept away from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def learn_from_folder(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """The model for ``docs``, learnt from the folder's labels without the held-out rows."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return learn_quality(docs.select("doc_id", "text").filter(~held_out()), labels.filter(~held_out()))


def scored_documents(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    score = learn_from_folder(spark, docs, folder).score("text")
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
