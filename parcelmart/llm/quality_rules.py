"""Quality rules for documents, and verdicts on whole hosts from how often theirs fail."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import per_text, stored

WHITE_SPACE = b" \t\n\v\f\r"
NOT_WORD_CHARS = WHITE_SPACE + bytes(range(0x80, 0xC0))  # also what continues a UTF-8 character
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def measure_text(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated three-word windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        again = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift : shift + len(again)] |= again
        repeated = int(inside.sum())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), len(text.translate(None, NOT_WORD_CHARS)), symbols, len(lines) - len(set(lines)), repeated


def text_measures(text: str) -> Column:
    """Struct of the measures of a text column; all are 0 for a null."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return per_text(measure_text, **dict.fromkeys(names, "long"))(F.col(text))


def base_failed() -> Column:
    """Whether a document has too few words or too many repeated ones."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def host_verdicts(judged: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """``host``, ``failure_rate`` and ``host_kept`` from documents (``host``, ``failed``).

    The rate is the mean of a beta posterior. Its prior is fitted to the rates of
    all hosts by their mean and variance, so a host with few documents is judged
    mostly by what is usual. A host is rejected only if its rate is above
    ``max_failure_rate`` by two standard deviations. Documents without a host get no
    verdict.
    """
    hosts = judged.filter("host is not null").groupBy("host").agg(F.count("*").alias("n"), F.count_if("failed").alias("failures"))
    hosts = stored(hosts, "hosts")
    rate = F.col("failures") / F.col("n")
    total, mean, spread, noise = hosts.agg(
        F.count("*"), F.sum("failures") / F.sum("n"), F.var_pop(rate), F.avg(rate * (1 - rate) / F.col("n"))
    ).first()
    strength = 1.0
    if total and 0 < mean < 1:
        between = max(spread - noise, 1e-6)  # variance that chance alone does not explain
        strength = max(mean * (1 - mean) / between - 1, 1.0)
    shrunk = (F.col("failures") + strength * (mean or 0.0)) / (F.col("n") + strength)
    rate = F.col("failure_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("n") + strength + 1))
    return hosts.withColumn("failure_rate", shrunk).select(
        "host", "failure_rate", (rate - 2 * deviation <= max_failure_rate).alias("host_kept")
    )


def judge_documents(measured: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failure_rate`` and ``kept`` to measured documents with a ``host``.

    A document is kept if it passes the rules itself and its host does not fail
    too often. Without a host, its own rules decide.
    """
    judged = measured.withColumn("base_failed", base_failed())
    hosts = host_verdicts(judged.select("host", F.col("base_failed").alias("failed")))
    kept = ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))
    return judged.join(hosts, "host", "left").withColumn("kept", kept).drop("host_kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document, its source taken as host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    measured = docs.select("doc_id", F.col("source").alias("host"), text_measures("text").alias("measures"))
    return judge_documents(stored(measured.select("doc_id", "host", "measures.*"), "measures")).drop("host")
