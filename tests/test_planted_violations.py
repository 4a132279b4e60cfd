"""Audits and report statements on a small star with planted violations, nulls and ties."""

import datetime as dt
from decimal import Decimal

import pytest

from parcelmart.operators import checks
from parcelmart.plans import reports, sql_reports
from parcelmart.plans.star import Star
from parcelmart.schemas import DIM_DATE_SCHEMA, DIM_HUB_SCHEMA, DIM_PARTNER_SCHEMA, FACT_SCHEMA
from tests.rows import uid

DAY = dt.date(2024, 1, 8)


@pytest.fixture(scope="module")
def star(spark):
    hubs = [(1, "A", "CITY", None, DAY, None, True), (2, "B", "CITY", None, DAY, None, True), (2, "C", "OTHER", None, DAY, None, True)]
    partners = [(1, "ONE"), (2, "TWO"), (3, "TWO")]
    dates = [(DAY, 2, 1, 2024, False), (DAY + dt.timedelta(days=1), 2, 1, 2024, False)]
    rows = []
    for n in range(24):
        at = dt.datetime(2024, 1, 8 + n % 2, n % 5)
        rows.append(dict(
            event_id=n, shipment_id=uid(n % 7), hub_id=1 + n % 2 * 8 * (n == 5), partner_id=1 + n % 2, date_key=at.date(), event_time=at,
            status=("DELIVERED", "DELAYED", "AT_HUB")[n % 3], weight_kg=None if n % 6 == 0 else Decimal(n % 4), is_delayed=n % 3 == 1,
        ))
    rows.append(rows[3] | {"event_id": 3, "partner_id": 77})
    rows.append(rows[4] | {"event_id": 30, "date_key": dt.date(2030, 1, 1), "hub_id": None})
    return Star(
        spark.createDataFrame(hubs, DIM_HUB_SCHEMA), spark.createDataFrame(partners, DIM_PARTNER_SCHEMA),
        spark.createDataFrame(dates, DIM_DATE_SCHEMA), spark.createDataFrame(rows, FACT_SCHEMA),
    )


def test_repeated_keys_are_found_in_every_table(star):
    found = {(r.table_name, r.key_name, r["count"]) for r in checks.duplicate_key_values(star.dim_hub, star.dim_partner, star.dim_date, star.fact).collect()}
    assert found == {
        ("dim_hub", "hub_id", 2), ("dim_partner", "partner_name", 2), ("fact_shipment_events", "event_id", 2),
        ("fact_shipment_events", "shipment_id,event_time,status", 2),
    }
    repeated = {(r.shipment_id, r.event_time.hour, r.status, r["count"]) for r in reports.duplicate_events(star).collect()}
    assert repeated == {(uid(3), 3, "DELIVERED", 2), (uid(4), 4, "DELAYED", 2)}


def test_references_without_a_member_are_found(star):
    found = {tuple(r) for r in checks.orphan_references(star.dim_hub, star.dim_partner, star.dim_date, star.fact).collect()}
    assert found == {(5, "hub_id", "9"), (3, "partner_id", "77"), (30, "date_key", "2030-01-01")}


def test_all_report_statements_equal_their_reports(spark, star):
    sound = Star(star.dim_hub.where("hub_code <> 'C'"), star.dim_partner, star.dim_date, star.fact.where("hub_id IS NOT NULL"))
    compared = {r.report: (r.sql_rows, r.matches) for r in sql_reports.compare_with_dataframes(spark, sound).collect()}
    assert set(compared) == set(sql_reports.REPORTS) and all(rows > 0 and same for rows, same in compared.values())
