import datetime as dt
import os

import pytest

from parcelmart.plans.transform import read_processed, transform_day, transform_range
from parcelmart.session import new_work_dir
from parcelmart.sources import landing
from tests.rows import quality_rows, raw_frame, uid

DAY = dt.date(2024, 1, 5)


def write_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def test_land_and_read_back_keeps_order_nulls_and_text(spark):
    rows = quality_rows()
    rows[3] = rows[3][:3] + ("Zürich ",) + rows[3][4:]
    raw = raw_frame(spark, rows)
    root = new_work_dir(spark, "landing")
    landing.land_events(raw, root)
    assert os.path.isdir(landing.day_folder(root, DAY))
    back = landing.with_arrival_rank(landing.read_landed_day(spark, root, DAY)).orderBy("arrival_rank").collect()
    assert [r.shipment_id for r in back] == [r[0] for r in rows]
    assert back[11].weight_kg is None and back[4].shipment_id is None
    assert back[3].hub_city == "Zürich "
    assert [r.arrival_rank for r in back] == list(range(1, 15))
    text = open([os.path.join(landing.day_folder(root, DAY), f) for f in os.listdir(landing.day_folder(root, DAY)) if f.endswith(".json")][0]).read()
    assert '"weight_kg":null' in text


def test_reader_skips_blank_lines_and_other_files_and_matches_fields_by_name(spark):
    root = new_work_dir(spark, "feed")
    folder = landing.day_folder(root, DAY)
    write_file(folder, "a.json", [
        '{"event_time": "2024-01-05T10:00:00", "shipment_id": "%s", "hub_code": "H", "status": "AT_HUB", "weight_kg": -1}' % uid(1),
        "   ",
        "",
        '{"shipment_id": "%s", "extra": {"x": 1}, "status": "AT_HUB", "hub_code": "H", "event_time": "2024-01-05T11:00:00"}' % uid(2),
    ])
    write_file(folder, "manifest.txt", ["not json"])
    got = landing.read_landed_day(spark, root, DAY).orderBy("line_no").collect()
    assert [(r.line_no, r.weight_kg) for r in got] == [(1, -1.0), (4, None)]
    assert got[1].destination_pincode is None


def test_malformed_line_and_missing_day_fail(spark):
    root = new_work_dir(spark, "feed")
    write_file(landing.day_folder(root, DAY), "a.json", ['{"shipment_id": "x", "event_ti'])
    with pytest.raises(Exception):
        landing.read_landed_day(spark, root, DAY).collect()
    with pytest.raises(FileNotFoundError):
        landing.read_landed_day(spark, root, dt.date(2024, 1, 9))


def test_empty_day_gives_empty_outputs(spark):
    root, out, bad = (new_work_dir(spark, n) for n in ("landing", "processed", "quarantine"))
    write_file(landing.day_folder(root, DAY), "empty.json", [""])
    result = transform_day(spark, root, out, bad, DAY)
    assert (result.raw, result.processed, result.quarantined) == (0, 0, 0)
    assert read_processed(spark, out).count() == 0
