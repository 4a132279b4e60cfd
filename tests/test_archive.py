import datetime as dt
import json
from collections import defaultdict

from parcelmart.session import new_work_dir
from parcelmart.sources import archive

DAY = dt.date(2024, 1, 8)
LATER = DAY + dt.timedelta(days=1)
# Lines made up for the test.
LINES = [
    (DAY, "a.json", 1, '{"id": "x", "weight": 1.50, "scan": {"by": {"name": null, "shift": 2}, "tags": [{"deep": 1}]}}'),
    (DAY, "a.json", 2, ' {"id": 7, "weight": null, "scan": "none", "scan.by": true, "": {}} '),
    (DAY, "a.json", 3, '{"weight": 123456789012345678901234567890123456789012345, "tiny": -2.5e-7, "ä\\n": "\\u00e9 e5"}'),
    (DAY, "a.json", 4, ""), (DAY, "a.json", 5, '{"id": '), (DAY, "a.json", 6, "[1]"), (DAY, "a.json", 7, '{"a": 1} {"b": 2}'),
    (DAY, "a.json", 8, None), (DAY, "b.txt", 1, '{"ignored": 1}'),
    (LATER, "c.json", 1, '{"id": "y", "scan": {"by": {"name": "Z"}}}'), (LATER, "c.json", 1, '{"id": "y", "scan": {"by": {"name": "Z"}}}'),
]
SCHEMA = "landing_date date, file_name string, line_no int, line string"


def events(lines):
    for day, name, number, line in lines:
        try:
            event = json.loads(line or "")
        except ValueError:
            continue
        if isinstance(event, dict) and name.endswith(".json"):
            yield day, name, number, event


def walk(event, before=""):
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
    for name, value in event.items():
        yield before + name, kinds[type(value)]
        if isinstance(value, dict):
            yield from walk(value, f"{before}{name}.")


def read_back(spark, root):
    rows = archive.read_archive(spark, root).select("landing_date", "file_name", "line_no", archive.archived_text()).collect()
    return sorted(((*r[:3], json.loads(r[3])) for r in rows), key=repr)


def test_lines_read_back_whole_and_types_are_counted(spark):
    root = new_work_dir(spark, "archive")
    archive.archive_lines(spark.createDataFrame(LINES, SCHEMA), root)
    assert read_back(spark, root) == sorted(events(LINES), key=repr)

    days, kinds = defaultdict(list), defaultdict(set)
    for day, _, _, event in events(LINES):
        for field, kind in set(walk(event)):
            days[field, kind].append(day)
            kinds[field] |= {kind} - {"null"}
    expected = [(f, k, len(d), min(d), max(d), len(kinds[f]) > 1) for (f, k), d in days.items()]
    assert sorted(map(tuple, archive.field_types(archive.read_archive(spark, root)).collect())) == sorted(expected)


def test_a_day_archived_again_replaces_only_itself(spark):
    root = new_work_dir(spark, "archive")
    archive.archive_lines(spark.createDataFrame(LINES, SCHEMA), root)
    again = [(LATER, "c.json", 1, '{"id": 1, "id": 2}')]
    archive.archive_lines(spark.createDataFrame(again, SCHEMA), root)
    assert read_back(spark, root) == sorted([*(e for e in events(LINES) if e[0] == DAY), (LATER, "c.json", 1, {"id": 2})], key=repr)
    archive.archive_lines(spark.createDataFrame([], SCHEMA), root, [DAY])
    assert [r[0] for r in read_back(spark, root)] == [LATER]


def test_nothing_to_archive(spark):
    root = new_work_dir(spark, "archive")
    archive.archive_lines(spark.createDataFrame([], SCHEMA), root)
    assert archive.field_types(archive.read_archive(spark, root)).collect() == []
