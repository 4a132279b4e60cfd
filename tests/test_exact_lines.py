"""One JSON object per line, whole dates, hub histories and event ids."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcelmart.functions.times import try_parse_event_time
from parcelmart.operators.dimensions import hub_versions_scd2
from parcelmart.plans.reports import hub_scan_gaps
from parcelmart.plans.star import Star, Warehouse
from parcelmart.plans.transform import processed_rows
from parcelmart.session import new_work_dir
from parcelmart.sources import landing
from parcelmart.sources.lines import is_one_object
from tests.rows import quality_rows, raw_frame

DAY = dt.date(2024, 1, 5)
HUBS = "hub_id int, hub_code string, hub_city string, region string, valid_from date, valid_to date, is_current boolean"


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ('{"a":"1"}', True), (' {"a":{"b":[1]}}\t\r', True), ("{}", True), ('{"a":"1"}{"a":"2"}', False), ('{"a":1},{"a":2}', False),
        ('{"a":1} x}', False), ('{"a":', False), ("[1]", False), ("null", False), ("", False), ('{"a":1}]', False),
        ('{"a":1}]{}', False), ('{"a":1}}{}', False),
    ],
)
def test_one_object_per_line(spark, line, expected):
    assert spark.createDataFrame([(line,)], "line string").select(is_one_object(F.col("line"))).first()[0] is expected


def test_two_objects_on_a_line_fail_the_read(spark):
    root = new_work_dir(spark, "feed")
    folder = landing.day_folder(root, DAY)
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as f:
        f.write('{"shipment_id":"a"}{"shipment_id":"b"}\n')
    with pytest.raises(Exception, match="malformed JSON line"):
        landing.read_landed_day(spark, root, DAY).collect()


def test_a_range_reads_only_its_days_without_a_join(spark):
    root = new_work_dir(spark, "feed")
    landing.land_events(raw_frame(spark, quality_rows()), root)
    events = landing.read_landed_range(spark, root, DAY, DAY)
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "Join" not in plan and "Exchange" not in plan
    assert events.count() == len(quality_rows())


def test_times_need_a_date_and_a_time_of_day(spark):
    texts = ["10:15:00", "2026", "2026-03-01", "2026-03-01T10:15:00Z", "2026-03-01 10:15"]
    parsed = spark.createDataFrame([(t,) for t in texts], "t string").select(try_parse_event_time("t")).collect()
    assert [r[0] for r in parsed] == [None, None, None, dt.datetime(2026, 3, 1, 10, 15), dt.datetime(2026, 3, 1, 10, 15)]


def test_days_without_a_city_open_no_hub_version(spark):
    day = [dt.date(2026, 3, d) for d in range(1, 6)]
    stored = spark.createDataFrame([(4, "A", "Rome", None, day[0], None, True)], HUBS)
    rows = [("A", day[1], None), ("A", day[2], "Rome"), ("A", day[3], "Milan"), ("B", day[1], None), ("B", day[2], None)]
    history = hub_versions_scd2(stored, spark.createDataFrame(rows, "hub_code string, landing_date date, hub_city string")).collect()
    assert sorted((r.hub_code, r.hub_city or "", r.valid_from, r.valid_to) for r in history) == sorted(
        [("A", "Rome", day[0], day[2]), ("A", "Milan", day[3], None), ("B", "", day[1], None)], key=lambda r: r[:3]
    )


def test_a_replay_uses_no_event_ids(spark):
    hubs = spark.createDataFrame([], HUBS)
    wh = Warehouse.create(spark, new_work_dir(spark, "star"), hubs, spark.createDataFrame([], "partner_id int, partner_name string"))
    processed = processed_rows(raw_frame(spark, quality_rows()))
    inserted = wh.load(processed).inserted
    assert sorted(r.event_id for r in wh.fact().collect()) == list(range(1, inserted + 1))
    assert wh.load(processed).inserted == 0 and wh.id_high_water() == inserted


def test_a_warehouse_without_hubs_is_created_again(spark):
    root = new_work_dir(spark, "star")
    partners = spark.createDataFrame([(7, "Acme")], "partner_id int, partner_name string")
    partners.write.parquet(f"{root}/dim_partner")  # an earlier attempt broke off here
    wh = Warehouse.create(spark, root, spark.createDataFrame([], HUBS), partners)
    assert wh.exists() and [tuple(r) for r in wh.dim_partner().collect()] == [(7, "Acme")]


def test_scan_gaps(spark):
    at = [dt.datetime(2026, 3, d) for d in range(1, 12)]
    rows = [("s", 1, at[0], "x"), ("s", 2, at[3], "x"), ("s", 2, at[4], "x"), ("t", 1, at[0], "x"), ("t", 2, at[3], "x"), ("u", 1, at[0], "x"), ("u", 2, at[1], "x")]
    fact = spark.createDataFrame(rows, "shipment_id string, hub_id int, event_time timestamp_ntz, status string")
    path = new_work_dir(spark, "gaps")
    found = hub_scan_gaps(Star(None, None, None, fact), path).collect()
    assert [tuple(r) for r in found] == [(1, 2, 3, 2, 2, 72.0, "s")]
    assert spark.read.parquet(path).count() == 2
