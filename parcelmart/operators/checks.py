"""Integrity rules the warehouse declares but Parquet does not enforce.

``column_violations`` runs before any write and counts nulls in required
columns, over-long text, malformed shipment UUIDs and weights that do not fit
decimal(6,2).  ``duplicate_key_values`` and ``orphan_references`` audit a loaded
star for key uniqueness and references without a dimension row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.keys import is_uuid_text
from parcelmart.functions.times import format_ntz, try_parse_event_time
from parcelmart.schemas import FACT_KEY, MAX_LENGTHS

_LENGTH = {(t, c): n for t, c, n in MAX_LENGTHS}


def _counts(df: DataFrame, table: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """One aggregate pass over ``df``; one output row per (column, rule)."""
    aggs = [F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(rules)]
    row = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"c{i}").cast("long").alias("violations"))
            for i, (col, rule, _) in enumerate(rules)
        ]
    )
    return row.select(F.inline(entries))


def _too_long(table: str, col: str) -> tuple[str, str, Column]:
    return col, "max_length", F.coalesce(F.length(col) > _LENGTH[(table, col)], F.lit(False))


def _fact_rules(processed: DataFrame) -> list[tuple[str, str, Column]]:
    event_time = F.col("event_time")
    parsed = event_time if dict(processed.dtypes).get("event_time") != "string" else try_parse_event_time(event_time)
    return [
        ("shipment_id", "not_null", F.col("shipment_id").isNull()),
        ("event_time", "not_null", parsed.isNull()),
        ("status", "not_null", F.col("status").isNull()),
        _too_long("fact_shipment_events", "status"),
        _too_long("fact_shipment_events", "destination_pincode"),
        ("shipment_id", "uuid", F.coalesce(~is_uuid_text("shipment_id"), F.lit(False))),
        ("weight_kg", "decimal", F.col("weight_kg").isNotNull() & F.col("weight_kg").try_cast("decimal(6,2)").isNull()),
    ]


def breaks_fact_rule(processed: DataFrame) -> Column:
    """Whether a processed row breaks any rule of the fact table's columns."""
    return reduce(Column.__or__, (broken for _, _, broken in _fact_rules(processed)))


def column_violations(processed: DataFrame, dim_hub: DataFrame, dim_partner: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Counts of rule-breaking values in the rows about to be written.

    ``processed`` holds the raw-typed processed rows that become facts (the
    shipment id is checked before it is canonicalised).
    """
    hub = _counts(
        dim_hub,
        "dim_hub",
        [
            ("hub_id", "not_null", F.col("hub_id").isNull()),
            ("hub_code", "not_null", F.col("hub_code").isNull()),
            ("hub_city", "not_null", F.col("hub_city").isNull()),
            _too_long("dim_hub", "hub_code"),
            _too_long("dim_hub", "hub_city"),
            _too_long("dim_hub", "region"),
        ],
    )
    partner = _counts(
        dim_partner,
        "dim_partner",
        [
            ("partner_id", "not_null", F.col("partner_id").isNull()),
            ("partner_name", "not_null", F.col("partner_name").isNull()),
            _too_long("dim_partner", "partner_name"),
        ],
    )
    date = _counts(
        dim_date,
        "dim_date",
        [(c, "not_null", F.col(c).isNull()) for c in ("date_key", "week_of_year", "month", "year", "is_weekend")],
    )
    fact = _counts(processed, "fact_shipment_events", _fact_rules(processed))
    return hub.unionByName(partner).unionByName(date).unionByName(fact)


def members_fit(hubs: list[dict], partner_names: list[str]) -> bool:
    """Whether collected hubs and the names of new partners surely keep the column rules; an empty city may stand for a missing one."""
    def fits(table: str, column: str, text: str | None) -> bool:
        return len(text or "") <= _LENGTH[(table, column)]

    return all(fits("dim_partner", "partner_name", name) for name in partner_names) and all(
        hub["hub_id"] is not None and hub["hub_code"] is not None and hub["hub_city"]
        and all(fits("dim_hub", column, hub[column]) for column in ("hub_code", "hub_city", "region"))
        for hub in hubs
    )


def _as_text(df: DataFrame, col: str) -> Column:
    kind = dict(df.dtypes)[col]
    if kind.startswith("timestamp"):
        return format_ntz(col)
    if kind == "date":
        return F.date_format(col, "yyyy-MM-dd")
    return F.col(col).cast("string")


def _duplicates(df: DataFrame, table: str, key: tuple[str, ...]) -> DataFrame:
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(key)).alias("key_name"),
            F.concat_ws("|", *[F.coalesce(_as_text(df, c), F.lit("")) for c in key]).alias("key_value"),
            "count",
        )
    )


def duplicate_key_values(dim_hub: DataFrame, dim_partner: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Every primary, unique and natural key value held by more than one row."""
    parts = [
        _duplicates(dim_hub, "dim_hub", ("hub_id",)),
        _duplicates(dim_hub, "dim_hub", ("hub_code",)),
        _duplicates(dim_partner, "dim_partner", ("partner_id",)),
        _duplicates(dim_partner, "dim_partner", ("partner_name",)),
        _duplicates(dim_date, "dim_date", ("date_key",)),
        _duplicates(fact, "fact_shipment_events", ("event_id",)),
        _duplicates(fact, "fact_shipment_events", FACT_KEY),
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(dim_hub: DataFrame, dim_partner: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Fact rows whose non-null hub, partner or date has no dimension row."""
    refs = [
        ("hub_id", dim_hub.select("hub_id").distinct(), F.col("hub_id").cast("string")),
        ("partner_id", dim_partner.select("partner_id").distinct(), F.col("partner_id").cast("string")),
        ("date_key", dim_date.select("date_key").distinct(), F.date_format("date_key", "yyyy-MM-dd")),
    ]
    parts = [
        fact.filter(F.col(col).isNotNull())
        .join(dim, col, "left_anti")
        .select("event_id", F.lit(col).alias("column_name"), text.alias("value"))
        for col, dim, text in refs
    ]
    return reduce(DataFrame.unionByName, parts)
