"""Export of the star to a relational database over JDBC, inserting only new keys.

The database holds ``dim_hub``, ``dim_partner``, ``dim_date`` and
``fact_shipment_events`` with unique natural keys and assigns its own
dimension ids.  Spark's JDBC writer has no conflict clause, so the export
reads the stored natural keys first, anti-joins, and appends the rest in
batches: dimensions first, then facts carrying the database's dimension ids.
Running it twice inserts nothing the second time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.plans.star import Star
from parcelmart.session import maybe_broadcast

TABLES = ("dim_hub", "dim_partner", "dim_date", "fact_shipment_events")


@dataclass(frozen=True)
class Target:
    url: str
    user: str | None = None
    password: str | None = None
    batch_size: int = 10_000

    def properties(self) -> dict:
        props = {"batchsize": str(self.batch_size)}
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        return props


def new_dimension_rows(star: Star, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimension rows whose natural key the database lacks (without our ids)."""
    return {
        "dim_hub": star.dim_hub.join(stored["dim_hub"].select("hub_code"), "hub_code", "left_anti").select(
            "hub_code", "hub_city", "region", "valid_from", "valid_to", "is_current"
        ),
        "dim_partner": star.dim_partner.join(stored["dim_partner"].select("partner_name"), "partner_name", "left_anti")
        .select("partner_name"),
        "dim_date": star.dim_date.join(stored["dim_date"].select("date_key"), "date_key", "left_anti"),
    }


def new_fact_rows(star: Star, stored_dims: dict[str, DataFrame], stored_fact: DataFrame) -> DataFrame:
    """Fact rows whose key the database lacks, with the database's hub and partner ids."""
    ours_hub = maybe_broadcast(star.dim_hub.select("hub_id", "hub_code"))
    ours_partner = maybe_broadcast(star.dim_partner.select("partner_id", "partner_name"))
    db_hub = maybe_broadcast(stored_dims["dim_hub"].select(F.col("hub_id").alias("_db_hub"), "hub_code"))
    db_partner = maybe_broadcast(
        stored_dims["dim_partner"].select(F.col("partner_id").alias("_db_partner"), "partner_name")
    )
    mapped = (
        star.fact.join(ours_hub, "hub_id", "left")
        .join(ours_partner, "partner_id", "left")
        .join(db_hub, "hub_code", "left")
        .join(db_partner, "partner_name", "left")
    )
    keys = ["shipment_id", "event_time", "status"]
    fresh = mapped.join(stored_fact.select(*keys), keys, "left_anti")
    return fresh.select(
        "shipment_id",
        F.col("_db_hub").alias("hub_id"),
        F.col("_db_partner").alias("partner_id"),
        "date_key",
        "event_time",
        "status",
        "weight_kg",
        "destination_pincode",
        "is_delayed",
    )


def read_table(spark: SparkSession, target: Target, table: str) -> DataFrame:
    return spark.read.jdbc(target.url, table, properties=target.properties())


def export(spark: SparkSession, star: Star, target: Target) -> DataFrame:
    """Insert what the database lacks; return its fact table with hub code and partner name."""
    stored = {t: read_table(spark, target, t) for t in TABLES[:3]}
    for table, rows in new_dimension_rows(star, stored).items():
        rows.write.jdbc(target.url, table, mode="append", properties=target.properties())
    dims = {t: read_table(spark, target, t) for t in TABLES[:2]}
    facts = new_fact_rows(star, dims, read_table(spark, target, "fact_shipment_events"))
    facts.write.jdbc(target.url, "fact_shipment_events", mode="append", properties=target.properties())
    return read_back(spark, target)


def read_back(spark: SparkSession, target: Target) -> DataFrame:
    fact = read_table(spark, target, "fact_shipment_events")
    hubs = read_table(spark, target, "dim_hub").select("hub_id", "hub_code")
    partners = read_table(spark, target, "dim_partner").select("partner_id", "partner_name")
    return (
        fact.join(hubs, "hub_id", "left")
        .join(partners, "partner_id", "left")
        .select(
            "shipment_id",
            "hub_code",
            "partner_name",
            "date_key",
            F.col("event_time").cast("timestamp_ntz").alias("event_time"),
            "status",
            F.col("weight_kg").cast("decimal(6,2)").alias("weight_kg"),
            "destination_pincode",
            "is_delayed",
        )
    )
