"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.mixing import cycling_weight, mix_sources, word_count
from parcelmart.llm.packing import pack_documents
from parcelmart.llm.quality_classifier import learn_from_folder
from parcelmart.llm.quality_rules import judge_documents, text_measures
from parcelmart.llm.simhash import near_duplicates
from parcelmart.llm.tables import stored

MIN_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.7; all stay if there is nothing to learn from."""
    model = learn_from_folder(spark, docs, sf_dir)
    return docs.filter(model.score("text") >= MIN_QUALITY) if model.tells_apart else docs


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a source that mostly does."""
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("host"), text_measures("text").alias("measures"))
    return judge_documents(stored(rows.select("doc", "host", "measures.*"), "measured")).filter("kept").select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Documents without an id come last. Those that share an id, or have none, are
    told apart and ordered by a hash of the whole row.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("row"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"))
    kept = groups.select(F.col("component_id").alias("key")).distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    rows = docs.select("doc_id", "source", word_count("text").alias("size"), F.struct("*").alias("doc"))
    taken = F.explode(F.array_repeat(F.lit(True), F.col("repeats")))
    return mix_sources(rows, cycling_weight()).select("doc", taken).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, with their token ids."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_passing_rules),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
