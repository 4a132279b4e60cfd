"""Dimension maintenance as pure functions of (stored table, incoming rows).

Each function returns the rows to write; the warehouse decides how.  Incoming
rows carry ``landing_date`` so that a range of landing days gives the same end
state as loading the days one by one: a new member's id is the stored maximum
plus its position in (first landing day, natural key) order, which is what a
day-by-day load assigns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.calendar import calendar_columns
from parcelmart.schemas import DIM_DATE_COLUMNS, DIM_HUB_COLUMNS, DIM_PARTNER_COLUMNS


def _next_ids(new_members: DataFrame, base: int, id_col: str, order: list) -> DataFrame:
    """Number new members above the stored maximum id ``base``, in ``order``.

    New members of one load are few (hubs and carriers), so the single ordered
    window here runs over a small table.
    """
    w = Window.orderBy(*order)
    return new_members.withColumn(id_col, (F.lit(base) + F.row_number().over(w)).cast("int"))


def max_id(stored: DataFrame, id_col: str) -> int:
    """Largest stored id (0 for an empty table); one small aggregate."""
    return int(stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).first()[0])


def hub_days(processed: DataFrame) -> DataFrame:
    """Per (landing_date, hub_code): its distinct cities (sorted) and its row count.

    Small (hubs times days); the hub upsert, its conflict check and its change
    test all start from it.
    """
    return processed.groupBy("landing_date", "hub_code").agg(
        F.array_sort(F.collect_set("hub_city")).alias("cities"), F.count(F.lit(1)).alias("rows")
    )


def incoming_members(processed: DataFrame, broken) -> DataFrame:
    """One row per hub code, partner name and event date of the rows (``kind``, ``name``), in one pass over them.

    ``low_city`` and ``high_city`` are a hub's first and last city in text order, a missing one counting as
    empty, and ``first_day`` and ``last_day`` its first and latest landing day; ``rows`` counts a member's rows and ``broken`` those for
    which that condition holds.
    """
    keys = ["hub_code", "delivery_partner", "event_date"]
    city = F.coalesce("hub_city", F.lit(""))
    grouped = processed.groupingSets([[k] for k in keys], *keys).agg(
        F.grouping_id().alias("_set"), F.min(city).alias("low_city"), F.max(city).alias("high_city"),
        F.min("landing_date").alias("first_day"), F.max("landing_date").alias("last_day"),
        F.count("*").alias("rows"), F.count_if(broken).alias("broken"),
    )
    # A bit of the grouping id is set for each key that is not grouped by.
    kind = F.when(F.col("_set") == 3, "hub").when(F.col("_set") == 5, "partner").otherwise("date")
    return grouped.select(
        kind.alias("kind"), F.coalesce("hub_code", "delivery_partner", F.col("event_date").cast("string")).alias("name"),
        "low_city", "high_city", "first_day", "last_day", "rows", "broken",
    )


def hub_city_conflicts(processed: DataFrame) -> DataFrame:
    """(landing_date, hub_code) pairs whose rows carry two or more cities."""
    return hub_days(processed).filter(F.size("cities") > 1)


def hub_members(processed: DataFrame) -> DataFrame:
    """Per hub code: first and latest landing day, and the latest one's city."""
    per_day = hub_days(processed).select("hub_code", "landing_date", F.try_element_at("cities", F.lit(-1)).alias("hub_city"))
    return per_day.groupBy("hub_code").agg(
        F.min("landing_date").alias("first_day"),
        F.max("landing_date").alias("last_day"),
        F.max_by("hub_city", "landing_date").alias("hub_city"),
    )


def upsert_hubs(stored: DataFrame, processed: DataFrame, load_date=None) -> DataFrame:
    """Type 1 upsert: known codes take the latest city; new codes get new ids.

    ``stored`` holds dim_hub's columns and ``last_landing``, the latest landing day that had each
    hub (null if none did yet), and so does the result.  An older day never brings back an older city.

    ``load_date`` (a date, or None for each code's first landing day) becomes
    ``valid_from`` of new hubs; stored columns other than the city never change.
    """
    incoming = hub_members(processed)
    newest = F.col("i.last_day") >= F.coalesce("s.last_landing", "i.last_day")
    known = (
        stored.alias("s")
        .join(incoming.alias("i"), "hub_code", "left")
        .select(
            "s.hub_id",
            "hub_code",
            # a code whose latest day is in the input takes that day's city, even a missing one,
            # which the column rules then reject
            F.when(newest, F.col("i.hub_city")).otherwise(F.col("s.hub_city")).alias("hub_city"),
            "s.region",
            "s.valid_from",
            "s.valid_to",
            "s.is_current",
            F.greatest("s.last_landing", "i.last_day").alias("last_landing"),
        )
    )
    fresh = incoming.join(stored.select("hub_code"), "hub_code", "left_anti")
    valid_from = F.col("first_day") if load_date is None else F.lit(load_date).cast("date")
    fresh = _next_ids(fresh, max_id(stored, "hub_id"), "hub_id", ["first_day", "hub_code"]).select(
        "hub_id",
        "hub_code",
        "hub_city",
        F.lit(None).cast("string").alias("region"),
        valid_from.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        F.col("last_day").alias("last_landing"),
    )
    return known.unionByName(fresh).select(*DIM_HUB_COLUMNS, "last_landing")


def hubs_after_day(stored: list[dict], incoming: list, load_date=None) -> list[dict]:
    """What :func:`upsert_hubs` gives, for collected rows, when each incoming hub has one landing day and one city.

    ``incoming`` are members as of :func:`incoming_members`, with the city in ``low_city``.
    """
    brought, records = {m.name: m for m in incoming}, []
    for hub in stored:
        if m := brought.get(hub["hub_code"]):
            seen = hub["last_landing"] or m.last_day
            hub = hub | {"hub_city": m.low_city if m.last_day >= seen else hub["hub_city"], "last_landing": max(seen, m.last_day)}
        records.append(hub)
    last = max((hub["hub_id"] or 0 for hub in stored), default=0)
    fresh = sorted((m.last_day, code, m.low_city) for code, m in brought.items() if code not in {hub["hub_code"] for hub in stored})
    for i, (day, code, city) in enumerate(fresh, 1):
        records.append({
            "hub_id": last + i, "hub_code": code, "hub_city": city, "region": None, "valid_from": load_date or day,
            "valid_to": None, "is_current": True, "last_landing": day,
        })
    return records


def new_partners(stored: DataFrame, processed: DataFrame) -> DataFrame:
    """Partner names not stored yet, numbered above the stored maximum id."""
    incoming = processed.groupBy(F.col("delivery_partner").alias("partner_name")).agg(
        F.min("landing_date").alias("first_day")
    )
    fresh = incoming.join(stored.select("partner_name"), "partner_name", "left_anti")
    return _next_ids(fresh, max_id(stored, "partner_id"), "partner_id", ["first_day", "partner_name"]).select(
        *DIM_PARTNER_COLUMNS
    )


def new_dates(stored: DataFrame, processed: DataFrame) -> DataFrame:
    """Calendar rows for observed event dates that are not stored yet; gaps stay gaps."""
    dates = processed.select(F.col("event_date").alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
    fresh = dates.join(stored.select("date_key"), "date_key", "left_anti")
    return calendar_rows(fresh)


def calendar_rows(dates: DataFrame) -> DataFrame:
    return dates.withColumns(calendar_columns("date_key")).select(*DIM_DATE_COLUMNS)


def hub_versions_scd2(stored: DataFrame, processed: DataFrame) -> DataFrame:
    """Type 2 history: every change of a hub's city closes a version and opens one.

    ``stored`` rows are current versions.  Incoming (code, city) per landing day is
    collapsed to city runs; each run after the first, or after the stored city,
    opens a version valid from its landing day.
    """
    per_day = processed.groupBy("hub_code", "landing_date").agg(F.max("hub_city").alias("hub_city"))
    current = stored.filter(F.col("is_current"))
    seed = current.select(
        "hub_code",
        F.lit(None).cast("date").alias("landing_date"),
        "hub_city",
        F.lit(True).alias("_stored"),
    )
    seq = per_day.withColumn("_stored", F.lit(False)).unionByName(seed)
    w = Window.partitionBy("hub_code").orderBy(F.col("landing_date").asc_nulls_first())
    changes = (
        seq.withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_known", F.last("hub_city", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        # a day without a city changes nothing, except that it opens a new code's first version
        .filter(~F.col("_stored") & (F.col("_first") | (F.col("hub_city").isNotNull() & ~F.col("_known").eqNullSafe(F.col("hub_city")))))
        .select("hub_code", F.col("landing_date").alias("valid_from"), "hub_city")
    )
    # next change of the same code closes a version the day before
    wc = Window.partitionBy("hub_code").orderBy("valid_from")
    opened = changes.withColumn("_next", F.lead("valid_from").over(wc))
    regions = current.select("hub_code", "region", F.col("valid_from").alias("_stored_from"))
    opened = opened.join(regions, "hub_code", "left")
    base = max_id(stored, "hub_id")
    wn = Window.orderBy("valid_from", "hub_code")
    new_rows = opened.select(
        (F.lit(base) + F.row_number().over(wn)).cast("int").alias("hub_id"),
        "hub_code",
        "hub_city",
        "region",
        "valid_from",
        F.date_sub("_next", 1).alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )
    first_change = changes.groupBy("hub_code").agg(F.min("valid_from").alias("_first_change"))
    kept = stored.join(first_change, "hub_code", "left").select(
        "hub_id",
        "hub_code",
        "hub_city",
        "region",
        "valid_from",
        F.when(F.col("is_current") & F.col("_first_change").isNotNull(), F.date_sub("_first_change", 1))
        .otherwise(F.col("valid_to"))
        .alias("valid_to"),
        (F.col("is_current") & F.col("_first_change").isNull()).alias("is_current"),
    )
    return kept.unionByName(new_rows).select(*DIM_HUB_COLUMNS)


def hub_regions(dim_hub: DataFrame, hub_master: DataFrame) -> DataFrame:
    """dim_hub with ``region`` from the hub master, matched on the trimmed master code."""
    master = master_by_code(hub_master).select(
        "_code", F.col("region").alias("_region"), F.lit(True).alias("in_master")
    )
    return dim_hub.join(master, dim_hub["hub_code"] == master["_code"], "left").select(
        "hub_id",
        "hub_code",
        "hub_city",
        F.col("_region").alias("region"),
        F.coalesce("in_master", F.lit(False)).alias("in_master"),
    )


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def master_by_code(hub_master: DataFrame) -> DataFrame:
    """One hub-master row per trimmed code (``_code``), preferring an exact match."""
    w = Window.partitionBy("_code").orderBy((F.col("hub_code") != F.col("_code")).asc(), F.col("hub_code").asc())
    return (
        hub_master.withColumn("_code", F.regexp_replace("hub_code", r"^\s+|\s+$", ""))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )
