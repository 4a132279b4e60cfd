"""Mixing sources to target weights, each repeated a limited number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096


def fill_targets(sources: DataFrame, share: float = 1.0, max_epochs: float = 3.0) -> DataFrame:
    """Add ``target``: how much to take of each source (``source_size``, ``weight``).

    The targets add up to ``share`` of all sizes, in proportion to the weights, but
    none is above ``max_epochs`` times its source's size; what that cuts off goes
    to the other sources by weight. Clamping one source after another, in order of
    the level at which it is full, ends where repeated resharing would.
    """
    full = F.col("source_size") * max_epochs
    by_level = Window.orderBy(full / F.col("weight"), "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("source_size").over(before), F.lit(0)) * max_epochs
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = left / weights
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("weight") < full, F.col("_level"))).over(everything))
        .withColumn("target", F.least(full, F.coalesce(F.col("_level") * F.col("weight"), full)))
        .drop("_level")
    )


def choose_buckets(buckets: Column, wanted: Column) -> Column:
    """Which of a source's ``buckets`` (``size``, ``chance`` from 0 to 1) to take for about the ``wanted`` size in all.

    A bucket is as likely to be taken as the missing size is large beside all buckets
    still to come. Where taking it would exceed the wanted size, or leaving it out
    would leave too little, the smaller miss decides. With the largest buckets first,
    the small ones make up for what the large ones miss.
    """

    def decide(state: Column, bucket: Column) -> Column:
        size, missing, left = bucket["size"], state["missing"], state["left"]
        over, short = size - missing, missing - (left - size)
        take = F.when(F.greatest(over, short) > 0, over < short).otherwise(bucket["chance"] * left < missing)
        return F.struct(
            F.when(take, missing - size).otherwise(missing).alias("missing"),
            (left - size).alias("left"),
            F.array_append(state["taken"], take).alias("taken"),
        )

    everything = F.aggregate(buckets, F.lit(0.0), lambda total, bucket: total + bucket["size"])
    start = F.struct(wanted.cast("double").alias("missing"), everything.alias("left"), F.array().cast("array<boolean>").alias("taken"))
    return F.aggregate(buckets, start, decide, lambda state: state["taken"])


def mix_sources(docs: DataFrame, weight: Column, share: float = 1.0, max_epochs: float = 3.0, seed: int = 42) -> DataFrame:
    """Add ``source_size``, ``target`` and ``repeats`` to documents (``doc_id``, ``source``, ``size``).

    A source is taken whole as often as its target allows. The rest comes from a
    seeded sample: documents fall into buckets by hash, and ``choose_buckets`` takes
    some of them, also where a few documents hold most of a source. ``weight`` is a
    column over the table of sources, which has ``source``, ``source_size`` and
    ``place``, the source's position from 0 by code point, null last.

    Only the table of sources and buckets is sorted, never the documents. Rows that
    repeat an id are taken equally often. Sizes are not null; a source of size 0
    has target 0 and is left out.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(BUCKETS))
    docs = docs.withColumn("_bucket", bucket)
    buckets = docs.groupBy("source", "_bucket").agg(F.sum("size").alias("size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = buckets.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = fill_targets(sources.withColumn("place", F.row_number().over(in_order) - 1).withColumn("weight", weight), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", whole.alias("_whole"))

    chance = F.pmod(F.xxhash64(F.lit(seed), "source", "_bucket"), F.lit(1 << 20)) / (1 << 20)
    each = F.struct(F.col("size").cast("double").alias("size"), chance.alias("chance"), "_bucket")
    largest_first = buckets.groupBy("source").agg(F.sort_array(F.collect_list(each), asc=False).alias("_buckets"))
    taken = choose_buckets(F.col("_buckets"), F.col("target") - F.col("_whole") * F.col("source_size"))
    extra = (F.col("_each._taken") & (F.col("source_size") > 0) & (F.col("_whole") < max_epochs)).cast("int")
    repeats = (
        largest_first.join(sources, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_taken", taken)
        .withColumn("_each", F.explode(F.arrays_zip("_buckets", "_taken")))
        .select(
            "_source",
            F.col("_each._buckets._bucket").alias("_taken_bucket"),
            "source_size",
            "target",
            (F.col("_whole") + extra).cast("int").alias("repeats"),
        )
    )
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_taken_bucket"))
    return docs.join(stored(repeats, "repeats"), same).drop("_bucket", "_source", "_taken_bucket")


def word_count(text: str) -> Column:
    """Number of words in a text, split at white space; 0 for a null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weight() -> Column:
    """Weights 1, 2, 3, repeating over the sources in order."""
    return F.col("place") % 3 + 1


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "sizes")
    return mix_sources(sized, cycling_weight()).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken")
    )
