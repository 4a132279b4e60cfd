"""Raw to processed: validate, quarantine, keep the first of repeated keys, enrich.

``process`` is the pure plan.  ``transform_day`` and ``transform_range`` read
the landing zone and replace the processed and quarantine partitions of the
selected days; a range is one job, and each day's output equals a single-day
run because repeats are removed within a landing day only.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators.dedupe import keep_first, keep_first_of_stored
from parcelmart.operators.enrich import enrich
from parcelmart.operators.quality import tag_reasons
from parcelmart.plans.star import MANY_ROWS
from parcelmart.schemas import EVENT_FIELDS, PROCESSED_COLUMNS, TEXT_KEY
from parcelmart.sources.landing import read_landed_day, read_landed_range
from parcelmart.session import observed
from parcelmart.sources.zones import read_zone, write_days

# Lineage columns kept in the processed zone: they order arrivals for the load.
LINEAGE = ("landing_date", "source_file", "line_no", "event_time_text")


def kept_rows(valid: DataFrame, stored: bool = False) -> DataFrame:
    """First arrival of each exact-text (shipment_id, event_time, status) per landing day.

    ``stored`` says that the rows are many and cheap to read again.
    """
    keep = keep_first_of_stored if stored else keep_first
    return keep(valid, ("landing_date", *TEXT_KEY), ("source_file", "line_no"))


def process(raw: DataFrame, stored: bool = False) -> tuple[DataFrame, DataFrame]:
    """(processed rows, quarantined rows) of raw events with arrival columns; ``stored`` as in :func:`kept_rows`."""
    tagged = tag_reasons(raw)
    valid = tagged.filter(F.col("quarantine_reason") == "").drop("quarantine_reason")
    quarantined = tagged.filter(F.col("quarantine_reason") != "")
    processed = enrich(kept_rows(valid, stored)).select(*PROCESSED_COLUMNS, *LINEAGE)
    return processed, quarantined


def processed_rows(raw: DataFrame, stored: bool = False) -> DataFrame:
    return process(raw, stored)[0]


@dataclass(frozen=True)
class TransformResult:
    raw: int
    valid: int
    quarantined: int
    processed: int

    @property
    def duplicates(self) -> int:
        return self.valid - self.processed


def write_outputs(raw: DataFrame, processed_root: str, quarantine_root: str, selected_days) -> TransformResult:
    """Run the plan over ``raw`` and replace the selected days' zone partitions."""
    tagged = tag_reasons(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = tagged.agg(F.count("*").alias("raw"), F.count_if(F.col("quarantine_reason") == "").alias("valid")).first()
        valid = tagged.filter(F.col("quarantine_reason") == "").drop("quarantine_reason")
        out = Observation("processed")
        processed = enrich(kept_rows(valid, stored=counts.raw >= MANY_ROWS)).select(*PROCESSED_COLUMNS, *LINEAGE).observe(
            out, F.count(F.lit(1)).alias("processed")
        )
        write_days(processed, processed_root, selected_days)
        quarantined = tagged.filter(F.col("quarantine_reason") != "").select(
            *EVENT_FIELDS, "quarantine_reason", "landing_date", "source_file", "line_no"
        )
        bad = Observation("quarantined")
        write_days(quarantined.observe(bad, F.count(F.lit(1)).alias("n")), quarantine_root, selected_days)
        return TransformResult(
            raw=counts.raw,
            valid=counts.valid,
            quarantined=int((observed(bad) or {}).get("n") or 0),
            processed=int((observed(out) or {}).get("processed") or 0),
        )
    finally:
        tagged.unpersist()


def transform_day(
    spark: SparkSession, landing_root: str, processed_root: str, quarantine_root: str, day: dt.date
) -> TransformResult:
    """Transform one landing day read from its JSON files; a missing day raises."""
    raw = read_landed_day(spark, landing_root, day)
    return write_outputs(raw, processed_root, quarantine_root, [day])


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def transform_range(
    spark: SparkSession, landing_root: str, processed_root: str, quarantine_root: str, first: dt.date, last: dt.date
) -> TransformResult:
    """Transform every landing day in [first, last] in one job."""
    raw = read_landed_range(spark, landing_root, first, last)
    return write_outputs(raw, processed_root, quarantine_root, days_between(first, last))


def read_processed(spark: SparkSession, processed_root: str, first=None, last=None) -> DataFrame:
    return read_zone(spark, processed_root, first, last)
