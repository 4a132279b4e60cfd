"""Fact-table building blocks: projection, key resolution, idempotent append.

The fact's natural key is (canonical shipment id, event instant, exact status).
Processed rows are projected to warehouse types, reduced to the first arrival
of each key, and anti-joined with the stored fact, so replays insert nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.keys import canonical_uuid
from parcelmart.functions.numbers import weight_decimal
from parcelmart.operators.dedupe import keep_first, keep_first_of_stored
from parcelmart.schemas import FACT_COLUMNS, FACT_KEY
from parcelmart.session import maybe_broadcast, small_table, written_small

# Arrival order of processed rows across landing days.
ARRIVAL_ORDER = ("landing_date", "source_file", "line_no")

# Columns of processed rows that a fact is made of.
LOADED_COLUMNS = (*FACT_KEY, "hub_code", "delivery_partner", "event_date", "weight_kg", "destination_pincode", "is_delayed")


def resolve_dim_keys(processed: DataFrame, dim_hub: DataFrame, dim_partner: DataFrame) -> DataFrame:
    """Add ``hub_id`` and ``partner_id`` by exact code and name; a miss raises.

    A left join keeps every row, and a missing id becomes an error instead of a
    silently dropped row.  Stored dimensions are plain file scans, so the planner knows
    their size and broadcasts them while they are small.
    """
    hubs = dim_hub.filter(F.col("is_current")).select("hub_code", "hub_id")
    partners = dim_partner.select(F.col("partner_name").alias("delivery_partner"), "partner_id")
    joined = processed.join(hubs, "hub_code", "left").join(partners, "delivery_partner", "left")
    return joined.withColumns(
        {
            "hub_id": F.coalesce(
                F.col("hub_id"),
                F.raise_error(F.concat(F.lit("hub_code without dim_hub row: "), F.col("hub_code"))).cast("int"),
            ),
            "partner_id": F.coalesce(
                F.col("partner_id"),
                F.raise_error(
                    F.concat(F.lit("delivery_partner without dim_partner row: "), F.col("delivery_partner"))
                ).cast("int"),
            ),
        }
    )


def with_typed_key(processed: DataFrame) -> DataFrame:
    """Processed rows with the fact's natural key: canonical shipment id, event instant and exact status."""
    return processed.withColumn("shipment_id", canonical_uuid("shipment_id"))


def project_facts(resolved: DataFrame, *extra: str) -> DataFrame:
    """Processed rows (with ids) in fact types, plus their arrival columns and ``extra`` ones."""
    keep = [*(c for c in ARRIVAL_ORDER if c in resolved.columns), *extra]
    return resolved.select(
        canonical_uuid("shipment_id").alias("shipment_id"),
        F.col("hub_id").cast("int").alias("hub_id"),
        F.col("partner_id").cast("int").alias("partner_id"),
        F.col("event_date").alias("date_key"),
        "event_time",
        "status",
        weight_decimal("weight_kg").alias("weight_kg"),
        "destination_pincode",
        "is_delayed",
        *keep,
    )


def first_arrivals(projected: DataFrame, stored: bool = False) -> DataFrame:
    """One row per fact key: the earliest in (landing_date, source_file, line_no).

    ``stored`` says that the rows are many and cheap to read again.
    """
    return (keep_first_of_stored if stored else keep_first)(projected, FACT_KEY, ARRIVAL_ORDER)


def unseen(candidates: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Candidates whose key is not among the stored facts.

    Candidates that are already partitioned by the key stay so, and only the stored side is shuffled.
    """
    return candidates.join(stored_fact.select(*FACT_KEY), list(FACT_KEY), "left_anti")


def key_hash() -> Column:
    return F.xxhash64(*FACT_KEY).alias("_key")


def possible_matches(stored_fact: DataFrame, hashes: DataFrame) -> DataFrame:
    """Keys of stored facts whose hash is among ``hashes``, the :func:`key_hash` of some candidates.

    With hashes that are broadcast, hardly more than the repeated keys are left to be shuffled,
    however many facts are stored.
    """
    return stored_fact.select(*FACT_KEY, key_hash()).join(hashes.select("_key"), "_key", "left_semi").drop("_key")


def unseen_of_stored(candidates: DataFrame, offered: DataFrame, stored_fact: DataFrame) -> DataFrame:
    """Like :func:`unseen`, for many candidates that are cheap to read again.

    ``offered`` holds at least the candidates' keys.  A first pass shuffles only the hashes of both sides' keys.  Candidates
    whose hash no stored fact has are new and stay where they are; the others are compared by their keys.  Where
    too many hashes are shared to be broadcast, all are compared.
    """
    shared = written_small(stored_fact.select(key_hash()).join(offered.select(key_hash()), "_key", "left_semi").distinct())
    if shared is None:
        return unseen(candidates, stored_fact)
    hashed = candidates.withColumn("_key", key_hash())
    new = hashed.join(F.broadcast(shared), "_key", "left_anti")
    doubtful = hashed.join(F.broadcast(shared), "_key", "left_semi")
    return new.unionByName(unseen(doubtful, possible_matches(stored_fact, F.broadcast(shared)))).drop("_key")


def with_event_ids(new_rows: DataFrame, above: int) -> tuple[DataFrame, int]:
    """New rows numbered from ``above + 1`` without gaps, and how many there are.

    ``new_rows`` are those of Parquet files.  A row's id follows from its file's
    place among the files and its own place in the file, so every reading gives
    the same ids and no task holds more than its own rows.
    """
    # Files of different partition folders may share a name, so the whole path tells them apart.
    placed = new_rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = sorted(placed.groupBy("_file").agg(F.count("*").alias("rows")).collect())  # one row per written file
    begins, total = [], 0
    for file in files:
        begins.append((file["_file"], above + 1 + total))
        total += file["rows"]
    begin = small_table(new_rows.sparkSession, begins, "_file string, _begin long")
    numbered = placed.join(F.broadcast(begin), "_file").withColumn("event_id", F.col("_begin") + F.col("_row"))
    return numbered.drop("_file", "_row", "_begin"), total


def in_even_files(sorted_facts: DataFrame, rows_per_file: int) -> DataFrame:
    """Facts laid out so that a write by date fills each file with ``rows_per_file`` rows of a date, in order.

    ``sorted_facts`` is read from Parquet files sorted by date, hub, status and id over
    all files.  A fact's place within its date follows from its place in its file and the
    counts of the date's earlier files, so no task holds more of a date than its files do.
    """
    placed = sorted_facts.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    runs = placed.groupBy("date_key", "_file").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first"), F.min(F.struct("hub_id", "status", "event_id")).alias("_low")
    )
    earlier = Window.partitionBy("date_key").orderBy("_low").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    place = F.col("_before") + F.col("_row") - F.col("_first")
    chunk = F.floor(place / F.lit(rows_per_file)).alias("_chunk")
    chunks = placed.join(maybe_broadcast(runs.drop("_n", "_low")), ["date_key", "_file"]).select(*FACT_COLUMNS, chunk)
    # A range never splits one (date, chunk), so no chunk is spread over two files.
    return chunks.repartitionByRange("date_key", "_chunk").sortWithinPartitions("date_key", "_chunk", "hub_id", "status", "event_id")


def fact_rows(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)
