import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelmart.plans.star import Warehouse
from parcelmart.plans.transform import processed_rows
from parcelmart.session import new_work_dir
from tests.rows import quality_rows, raw_frame, uid

HUBS = [(1, "HUB_0", "CITY_0", None, dt.date(2024, 1, 1), None, True), (4, "HUB_9", "CITY_9", "EAST", dt.date(2024, 1, 1), None, True)]
PARTNERS = [(3, "PARTNER_0"), (7, "PARTNER_5")]


def fresh(spark):
    hubs = spark.createDataFrame(HUBS, "hub_id bigint, hub_code string, hub_city string, region string, valid_from date, valid_to date, is_current boolean")
    partners = spark.createDataFrame(PARTNERS, "partner_id bigint, partner_name string")
    return Warehouse.create(spark, new_work_dir(spark, "test-star"), hubs, partners)


def load_rows(wh, spark, rows, **kw):
    return wh.load(processed_rows(raw_frame(spark, rows)), **kw)


def snapshot(wh):
    s = wh.star()
    return [sorted(map(tuple, t.collect()), key=repr) for t in (s.fact, s.dim_hub, s.dim_partner, s.dim_date)]


def test_load_then_replay_changes_nothing(spark):
    wh = fresh(spark)
    first = load_rows(wh, spark, quality_rows())
    assert (first.offered, first.inserted) == (6, 6)
    before = snapshot(wh)
    again = load_rows(wh, spark, quality_rows())
    assert (again.inserted, again.skipped) == (0, 6)
    assert snapshot(wh) == before
    ids = [r.event_id for r in wh.fact().collect()]
    assert len(set(ids)) == len(ids) and all(i is not None for i in ids)


def test_stored_row_wins_and_typed_keys_compare_as_values(spark):
    wh = fresh(spark)
    load_rows(wh, spark, quality_rows())
    later = dt.date(2024, 1, 7)
    other_weight = (uid(1), "2024-01-05T10:00:00", "HUB_0", "CITY_0", "PARTNER_0", "PICKED_UP", 7.7, "012345", later, "b.json", 1)
    other_text = (uid(1).upper(), "2024-01-05T10:00:00.000000+00:00", "HUB_0", "CITY_0", "PARTNER_0", "PICKED_UP", 1.0, "012345", later, "b.json", 2)
    result = load_rows(wh, spark, [other_weight, other_text])
    assert result.inserted == 0
    w = wh.fact().where(F.col("status") == "PICKED_UP").collect()
    assert len(w) == 1 and w[0].weight_kg == Decimal("5.50")


def test_hub_city_change_keeps_id_and_new_members_get_next_ids(spark):
    wh = fresh(spark)
    load_rows(wh, spark, quality_rows())
    later = dt.date(2024, 1, 8)
    rows = [
        (uid(20), "2024-01-08T10:00:00", "HUB_0", "CITY_NEW", "AAA_FIRST", "AT_HUB", 1.0, "1", later, "c.json", 1),
        (uid(21), "2023-01-08T10:00:00", "HUB_1", "CITY_1", "PARTNER_0", "AT_HUB", 1.0, "1", later, "c.json", 2),
    ]
    load_rows(wh, spark, rows, load_date=dt.date(2024, 2, 1))
    hubs = {r.hub_code: r for r in wh.dim_hub().collect()}
    assert hubs["HUB_0"].hub_id == 1 and hubs["HUB_0"].hub_city == "CITY_NEW"
    assert hubs["HUB_0"].valid_from == dt.date(2024, 1, 1)
    assert hubs["HUB_1"].hub_id == 5 and hubs["HUB_1"].valid_from == dt.date(2024, 2, 1)
    assert hubs["HUB_9"].region == "EAST"
    partners = {r.partner_name: r.partner_id for r in wh.dim_partner().collect()}
    assert partners == {"PARTNER_0": 3, "PARTNER_5": 7, "AAA_FIRST": 8}
    dates = {r.date_key for r in wh.dim_date().collect()}
    assert dt.date(2023, 1, 8) in dates  # a year-old event adds its date


def test_two_cities_for_one_hub_on_one_day_fail(spark):
    wh = fresh(spark)
    rows = quality_rows()[:1] + [
        (uid(30), "2024-01-05T10:00:00", "HUB_0", "CITY_X", "PARTNER_0", "AT_HUB", 1.0, "1", dt.date(2024, 1, 5), "z.json", 1)
    ]
    with pytest.raises(ValueError, match="cities"):
        load_rows(wh, spark, rows)


@pytest.mark.parametrize(
    "column,value",
    [("status", None), ("shipment_id", "not-a-uuid"), ("destination_pincode", "01234567890"), ("weight_kg", 10000.0)],
)
def test_rule_breaking_rows_fail_before_any_write(spark, column, value):
    wh = fresh(spark)
    before = snapshot(wh)
    names = ["shipment_id", "event_time", "hub_code", "hub_city", "delivery_partner", "status", "weight_kg", "destination_pincode", "landing_date", "source_file", "line_no"]
    row = list(quality_rows()[0])
    row[names.index(column)] = value
    with pytest.raises(ValueError, match="column rules"):
        load_rows(wh, spark, [tuple(row)])
    assert snapshot(wh) == before


def test_range_load_equals_day_by_day(spark):
    day1 = quality_rows()
    day2 = [
        (uid(40), "2024-01-06T09:00:00", "HUB_7", "CITY_7", "PARTNER_9", "AT_HUB", 2.0, "9", dt.date(2024, 1, 6), "d.json", 1),
        (uid(1), "2024-01-05T10:00:00", "HUB_0", "CITY_0", "PARTNER_0", "PICKED_UP", 3.0, "9", dt.date(2024, 1, 6), "d.json", 2),
        (uid(41), "2024-01-06T09:00:00", "HUB_2", "CITY_2", "PARTNER_1", "AT_HUB", 2.0, "9", dt.date(2024, 1, 6), "d.json", 3),
    ]
    a, b = fresh(spark), fresh(spark)
    load_rows(a, spark, day1 + day2)
    load_rows(b, spark, day1)
    load_rows(b, spark, day2)
    sa, sb = snapshot(a), snapshot(b)
    drop_ids = lambda rows: sorted((r[1:] for r in rows), key=repr)  # fact ids are open
    assert drop_ids(sa[0]) == drop_ids(sb[0])
    assert sa[1:] == sb[1:]
