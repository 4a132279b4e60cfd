"""Data-quality audits over raw and processed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.keys import canonical_uuid, plain_name
from parcelmart.functions.numbers import pct
from parcelmart.functions.times import parse_event_time
from parcelmart.operators.quality import tag_reasons
from parcelmart.schemas import FACT_KEY, TEXT_KEY


def name_variants(raw: DataFrame, columns=("hub_code", "delivery_partner")) -> DataFrame:
    """Values that differ only in case or surrounding white space.

    One row per (column, normalized value) with two or more raw spellings.
    """
    parts = []
    for c in columns:
        counts = raw.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        grouped = counts.groupBy(plain_name("_v").alias("normalized")).agg(
            F.array_sort(F.collect_list("_v")).alias("spellings"), F.sum("_n").cast("long").alias("rows")
        )
        parts.append(
            grouped.where(F.size("spellings") > 1).select(
                F.lit(c).alias("column_name"), "normalized", "spellings", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """Quarantined rows per landing day and reason, with their share of the day's rows."""
    tagged = tag_reasons(raw)
    per_day = tagged.groupBy("landing_date").agg(F.count(F.lit(1)).alias("_day_rows"))
    bad = (
        tagged.where(F.col("quarantine_reason") != "")
        .groupBy("landing_date", "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("quarantined"))
    )
    return bad.join(per_day, "landing_date").select(
        "landing_date", "quarantine_reason", "quarantined", pct("quarantined", "_day_rows").alias("share_pct")
    )


LAG_BUCKETS = (("<0", None, -1), ("0", 0, 0), ("1", 1, 1), ("2-7", 2, 7), ("8-30", 8, 30), (">30", 31, None))


def late_event_report(processed: DataFrame) -> DataFrame:
    """Processed rows per landing day by whole days between event date and landing date."""
    lag = F.datediff("landing_date", "event_date")
    bucket = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag <= hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return processed.groupBy("landing_date", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("processed_rows"), F.min("event_date").alias("oldest_event_date")
    )


def typed_key_collisions(processed: DataFrame) -> DataFrame:
    """Typed keys (canonical id, instant, status) held by two or more processed rows."""
    keyed = processed.withColumns(
        {"_sid": canonical_uuid("shipment_id"), "_form": F.struct("shipment_id", "event_time_text")}
    )
    return (
        keyed.groupBy(F.col("_sid").alias("shipment_id"), "event_time", "status")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("_form").alias("text_forms"),
            F.count_distinct("landing_date").alias("landing_days"),
        )
        .where(F.col("row_count") >= 2)
    )


def run_metrics(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Per landing day: raw, quarantined, repeated, processed, inserted and skipped rows.

    ``inserted`` counts processed rows that are the first arrival of their typed
    key over all days loaded in landing order (into an empty fact).
    """
    tagged = tag_reasons(raw)
    day = tagged.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("quarantine_reason") != "").alias("quarantined"),
        F.count_if(F.col("quarantine_reason") == "").alias("_valid"),
    )
    key = [canonical_uuid("shipment_id").alias("_sid"), "event_time", "status"]
    w = Window.partitionBy("_sid", "event_time", "status").orderBy("landing_date", "source_file", "line_no")
    firsts = (
        processed.select(*key, "landing_date", "source_file", "line_no")
        .withColumn("_rn", F.row_number().over(w))
    )
    loaded = firsts.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(F.col("_rn") == 1).alias("inserted")
    )
    out = day.join(loaded, "landing_date", "left").fillna(0, ["processed", "inserted"])
    return out.select(
        "landing_date",
        "raw_rows",
        "quarantined",
        (F.col("_valid") - F.col("processed")).alias("duplicates"),
        F.col("processed").cast("long").alias("processed"),
        F.col("inserted").cast("long").alias("inserted"),
        (F.col("processed") - F.col("inserted")).cast("long").alias("skipped"),
    )


def partner_late_landing(processed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per carrier and landing month: processed rows, rows landing ``late_days`` or more
    days after their event date, and the late share in percent (half up, two decimals)."""
    lag = F.datediff("landing_date", "event_date")
    agg = processed.groupBy(
        "delivery_partner", F.trunc("landing_date", "month").alias("landing_month")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(lag >= late_days).alias("late_rows"))
    return agg.withColumn("late_pct", pct("late_rows", "rows"))


def trace_rows(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of every raw row, and the fact that holds its event.

    ``outcome`` is quarantined, repeated (its text key came earlier that landing day), skipped (an earlier day or
    spelling holds its typed key) or loaded.  Valid rows are shuffled once, by their typed key, and each is compared
    with the first arrival of its keys as the rows go by in order, so many copies of one row are never held together.
    """
    tagged = tag_reasons(raw).select("source_file", "line_no", "landing_date", *TEXT_KEY, "quarantine_reason")
    valid = tagged.where("quarantine_reason = ''").select(
        "source_file", "line_no", "landing_date", canonical_uuid("shipment_id").alias("_id"), parse_event_time("event_time").alias("_time"),
        F.col("status").alias("_status"), F.col("shipment_id").alias("_id_text"), F.col("event_time").alias("_time_text"),
    )
    typed, text = ["_id", "_time", "_status"], ["landing_date", "_id_text", "_time_text"]
    so_far = lambda keys, *order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct("source_file", "line_no")
    # The typed key's window comes first: its shuffle also brings together the rows of each text key.
    firsts = valid.withColumn("_holder", F.first(place).over(so_far(typed, "landing_date", "source_file", "line_no")))
    firsts = firsts.withColumn("_kept", F.first(place).over(so_far(typed + text, "source_file", "line_no")))
    facts = fact.select("event_id", *(F.col(c).alias(n) for c, n in zip(FACT_KEY, typed)))
    outcome = F.when(place != F.col("_kept"), "repeated").when(place != F.col("_holder"), "skipped").otherwise("loaded")
    traced = firsts.join(facts, typed, "left").select(
        "source_file", "line_no", outcome.alias("outcome"), F.lit(None).cast("string").alias("quarantine_reason"), "event_id",
        F.col("_holder.source_file").alias("loaded_source_file"), F.col("_holder.line_no").alias("loaded_line_no"),
    )
    invalid = tagged.where("quarantine_reason <> ''").select(
        "source_file", "line_no", F.lit("quarantined").alias("outcome"), "quarantine_reason"
    )
    return traced.unionByName(invalid, allowMissingColumns=True)
