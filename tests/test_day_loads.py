"""Loads of one landing day into a warehouse that holds earlier ones (rows made up for the tests)."""

import datetime as dt

import pytest

from parcelmart.operators import facts
from parcelmart.plans import star
from parcelmart.plans.star import Warehouse
from parcelmart.plans.transform import processed_rows
from parcelmart.session import new_work_dir
from parcelmart.streaming import ingest
from tests.rows import DAY, raw_frame, uid

HUBS = "hub_id int, hub_code string, hub_city string, region string, valid_from date, valid_to date, is_current boolean"
NEXT = DAY + dt.timedelta(days=1)


def scans(spark, day, numbers, hub="HUB_0", city="CITY_0", partner="PARTNER_0"):
    rows = [(uid(n), "2024-01-05T10:00:00", hub, city, partner, "AT_HUB", 1.0, "012345", day, "a.json", n) for n in numbers]
    return processed_rows(raw_frame(spark, rows))


def warehouse(spark):
    hubs = spark.createDataFrame([(4, "HUB_0", "OLD", "NORTH", DAY, None, True)], HUBS)
    return Warehouse.create(spark, new_work_dir(spark, "star"), hubs, spark.createDataFrame([(7, "PARTNER_9")], "partner_id int, partner_name string"))


def test_a_day_brings_members_without_another_pass_over_its_rows(spark, monkeypatch):
    days = [
        scans(spark, DAY, range(5)).union(scans(spark, DAY, range(5, 9), "HUB_2", "CITY_2", "PARTNER_2")),
        scans(spark, NEXT, range(9, 12), city="NEW").union(scans(spark, NEXT, range(12, 15), "HUB_1", "CITY_1", "PARTNER_1")),
    ]
    found, plan = [], Warehouse.plan_dimensions
    for another_pass in (True, False):
        wh, planned = warehouse(spark), []
        monkeypatch.setattr(Warehouse, "plan_dimensions", lambda *args: planned.append(1) or plan(*args))
        if another_pass:
            monkeypatch.setattr(Warehouse, "_load_plain_members", lambda *args: False)
        for day in (days[0], days[1], days[0]):
            wh.load(day)
        found.append([sorted(map(str, table.collect())) for table in (wh.hub_records(), wh.dim_partner(), wh.dim_date(), wh.fact())])
        assert bool(planned) == another_pass
        monkeypatch.undo()
    assert found[0] == found[1]
    assert "hub_city='NEW'" in "".join(found[0][0])


@pytest.mark.parametrize("many", [False, True])
def test_only_stored_facts_that_a_load_may_repeat_are_compared_with_it(spark, monkeypatch, many):
    wh, compared, unseen = warehouse(spark), [], facts.unseen
    wh.load(scans(spark, DAY, range(100)))
    monkeypatch.setattr(facts, "unseen", lambda new, stored: compared.append(stored.count()) or unseen(new, stored))
    if many:
        monkeypatch.setattr(star, "MANY_ROWS", 1)
    assert wh.load(scans(spark, NEXT, range(98, 110))).inserted == 10
    assert compared == [2]
    assert wh.fact().count() == wh.fact().select("event_id").distinct().count() == 110


def test_a_large_batch_of_a_stream_compares_only_repeated_keys(spark, monkeypatch):
    asked, process = [], ingest.process
    monkeypatch.setattr(ingest, "process", lambda events, stored=False: asked.append(stored) or process(events, stored))
    monkeypatch.setattr(ingest, "batch_events", lambda lines, origin: lines)
    wh = warehouse(spark)
    rows = [(uid(n % 6), "2024-01-05T10:00:00", "HUB_0", "CITY_0", "PARTNER_0", "AT_HUB", 1.0, None, DAY, "a.json", n) for n in range(9)]
    for least in (1, 100):
        monkeypatch.setattr(ingest, "MANY_ROWS", least)
        ingest.IngestBatch(wh, new_work_dir(spark, "quarantine"))(raw_frame(spark, rows), 0)
    assert asked == [True, False] and wh.fact().count() == 6
