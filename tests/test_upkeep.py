import datetime as dt

from pyspark.sql import functions as F

from parcelmart.plans import reports, sql_reports
from parcelmart.plans.transform import processed_rows
from parcelmart.session import new_work_dir
from parcelmart.streaming.windows import LateArrivals
from tests.rows import raw_frame, uid
from tests.test_warehouse import fresh, load_rows

MONDAY = dt.date(2024, 1, 8)


def scan(n, day, line, hub="HUB_0", status="AT_HUB", partner="PARTNER_0", weight=1.0, at=None):
    at = at or f"{day}T10:00:00"
    return (uid(n), at, hub, "CITY_0", partner, status, weight, "1", day, "a.json", line)


def test_a_broken_off_replacement_is_finished_by_the_next_load(spark, monkeypatch):
    wh = fresh(spark)
    load_rows(wh, spark, [scan(1, MONDAY, 1), scan(2, MONDAY, 2)])
    kept = wh.fact().where(F.col("shipment_id") == uid(1))
    with monkeypatch.context() as broken:
        broken.setattr(type(wh), "_exchange", lambda *_: (_ for _ in ()).throw(OSError("made up for the test")))
        try:
            wh.replace_facts(kept, wh.fact())
        except OSError:
            pass
    assert wh.fact().count() == 2
    load_rows(wh, spark, [scan(3, MONDAY, 3)])
    assert {r.shipment_id for r in wh.fact().collect()} == {uid(1), uid(3)}


def test_open_parcels_and_timelines_match_a_walk_over_the_scans(spark):
    times = [
        (1, "2024-01-01T23:00:00", "HUB_0", "PICKED_UP"), (1, "2024-01-07T00:00:00", "HUB_9", "AT_HUB"),
        (1, "2024-01-09T08:00:00", "HUB_0", "DELIVERED"), (1, "2024-01-10T08:00:00", "HUB_0", "AT_HUB"),
        (2, "2024-01-06T00:00:00", "HUB_0", "AT_HUB"), (2, "2024-01-06T00:00:00", "HUB_9", "DELAYED"),
        (3, "2024-01-08T09:00:00", "HUB_9", "RETURNED_TO_ORIGIN"), (4, "2023-12-01T09:00:00", "HUB_9", "AT_HUB"),
    ]
    wh = fresh(spark)
    load_rows(wh, spark, [scan(n, MONDAY, i, hub=hub, status=status, at=at) for i, (n, at, hub, status) in enumerate(times)])
    first, last = dt.date(2024, 1, 5), dt.date(2024, 1, 12)
    want = {}
    for day in (first + dt.timedelta(days=i) for i in range(8)):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        for n in range(1, 5):
            seen = sorted((dt.datetime.fromisoformat(at), status, hub) for m, at, hub, status in times if m == n and dt.datetime.fromisoformat(at) < end)
            if seen and not any(s[1] in reports.CLOSING_STATUSES for s in seen):
                count = want.setdefault((day, {"HUB_0": 1, "HUB_9": 4}[seen[-1][2]]), [0, 0])
                count[0] += 1
                count[1] += end - seen[-1][0] > dt.timedelta(hours=72)
    got = {(r.snapshot_date, r.hub_id): [r.open_shipments, r.idle_shipments] for r in reports.hub_open_parcels(wh.star(), first, last).collect()}
    assert got == want
    documents = {r.shipment_id: r.scans for r in reports.shipment_timeline(wh.star(), new_work_dir(spark, "timelines")).collect()}
    assert [(s.status, s.hub_code, s.partner_name) for s in documents[uid(2)]] == [("AT_HUB", "HUB_0", "PARTNER_0"), ("DELAYED", "HUB_9", "PARTNER_0")]
    assert sum(map(len, documents.values())) == len(times)


def test_other_sessions_see_the_published_star_and_later_loads(spark):
    wh = fresh(spark)
    load_rows(wh, spark, [scan(1, MONDAY, 1)])
    database = "published_for_the_test"
    wh.publish(database)
    wh.publish(database)
    for rows, hubs in ((1, 2), (2, 3)):
        columns = {(r.table_name, r.column_name): r for r in sql_reports.published_columns(spark, database).collect()}
        assert len(columns) == 24
        assert columns["fact_shipment_events", "weight_kg"][2:] == ("decimal(6,2)", rows, rows)
        assert columns["dim_hub", "region"][2:] == ("string", hubs, 1)
        load_rows(wh, spark, [scan(2, MONDAY, 2, hub="HUB_5", at="2024-01-02T00:00:00")])


def test_late_arrivals_follow_the_newest_event_of_earlier_days(spark):
    late = LateArrivals(spark, new_work_dir(spark, "late"))
    days = [["2024-01-05T12:00:00"], ["2024-01-03T12:00:00", "2024-01-03T11:59:59", "2024-01-06T00:00:00"], ["2024-01-07T00:00:00"]]
    for batch, times in [*enumerate(days), (1, days[1])]:
        late(processed_rows(raw_frame(spark, [scan(i, MONDAY + dt.timedelta(days=batch), i, at=at) for i, at in enumerate(times)])), batch)
    got = [tuple(r)[1:] for r in late.report().orderBy("landing_date").collect()]
    assert got == [
        (None, 1, 0, None),
        (dt.datetime(2024, 1, 3, 12), 3, 1, 48 + 1 / 3600),
        (dt.datetime(2024, 1, 4), 1, 0, 0.0),
    ]
