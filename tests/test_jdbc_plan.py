"""Insert planning of the JDBC export, with DataFrames standing in for the database."""

import datetime as dt
from decimal import Decimal

from parcelmart.plans.star import Star
from parcelmart.schemas import DIM_DATE_SCHEMA, DIM_HUB_SCHEMA, DIM_PARTNER_SCHEMA, FACT_SCHEMA
from parcelmart.sources import jdbc


def test_only_missing_keys_are_planned_and_ids_come_from_the_database(spark):
    d = dt.date(2024, 1, 5)
    t = dt.datetime(2024, 1, 5, 10)
    star = Star(
        spark.createDataFrame([(1, "H1", "C1", None, d, None, True), (2, "H2", "C2", None, d, None, True)], DIM_HUB_SCHEMA),
        spark.createDataFrame([(1, "P1"), (2, "P2")], DIM_PARTNER_SCHEMA),
        spark.createDataFrame([(d, 1, 1, 2024, False)], DIM_DATE_SCHEMA),
        spark.createDataFrame(
            [(10, "s1", 1, 1, d, t, "AT_HUB", Decimal("1.00"), "1", False), (11, "s2", 2, 2, d, t, "AT_HUB", None, "2", False)],
            FACT_SCHEMA,
        ),
    )
    # database state (made up for the test): H1 and P1 stored under other ids, s1 stored
    stored = {
        "dim_hub": spark.createDataFrame([(70, "H1", "C1", None, d, None, True)], DIM_HUB_SCHEMA),
        "dim_partner": spark.createDataFrame([(90, "P1")], DIM_PARTNER_SCHEMA),
        "dim_date": spark.createDataFrame([(d, 1, 1, 2024, False)], DIM_DATE_SCHEMA),
    }
    planned = jdbc.new_dimension_rows(star, stored)
    assert [r.hub_code for r in planned["dim_hub"].collect()] == ["H2"]
    assert [r.partner_name for r in planned["dim_partner"].collect()] == ["P2"]
    assert planned["dim_date"].count() == 0
    after = {
        "dim_hub": stored["dim_hub"].union(spark.createDataFrame([(71, "H2", "C2", None, d, None, True)], DIM_HUB_SCHEMA)),
        "dim_partner": stored["dim_partner"].union(spark.createDataFrame([(91, "P2")], DIM_PARTNER_SCHEMA)),
    }
    stored_fact = spark.createDataFrame([(5, "s1", 70, 90, d, t, "AT_HUB", Decimal("1.00"), "1", False)], FACT_SCHEMA)
    rows = jdbc.new_fact_rows(star, after, stored_fact).collect()
    assert [(r.shipment_id, r.hub_id, r.partner_id) for r in rows] == [("s2", 71, 91)]
