import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from parcelmart.llm import warc

PAGES = "page_id long, url string, html string, digest int"


def test_url_keys_sort_by_reversed_host():
    assert warc.url_key("http://www.Example.com/a/b?q=1#top") == "com,example)/a/b?q=1"
    assert warc.url_key("https://blog.example.com:8080") == "com,example,blog:8080)/"
    assert warc.url_key("http://x.org/a b\nc") == "org,x)/a%20bc"
    assert warc.url_key("http://[broken") == "http://%5Bbroken"
    assert warc.url_key(None) == ""


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 4)
    long, other = "<p>é</p>" * 40, "<i>\r\n\r\n</i>" * 50
    rows = [(i, f"http://h{i % 3}.example.com/{i}", f"page {i} " * 30, 1) for i in range(20, 60)]
    rows += [(5, "http://a.com", long, 1), (3, "http://b.com", long, 1), (None, None, long, 1), (8, "http://a.com", "short", 1)]
    rows += [(9, "http://a.com", "short", 1), (10, None, None, 1), (11, "http://a.com", other, 1), (11, "http://a.com", other, 1)]
    pages = spark.createDataFrame(rows, PAGES).repartition(3)
    folder = str(tmp_path / "archive")
    captures = warc.write_archive(pages, folder)
    directory = warc.write_index(captures, folder)
    found = warc.read_captures(warc.find_captures(captures, directory, folder), folder).collect()

    firsts = {long: 3, other: 11}
    expected = []
    for page_id, url, html, _ in rows:
        payload = (html or "").encode()
        refers_to = firsts.get(html) if firsts.get(html) != page_id else None
        digest = hashlib.sha256(payload).hexdigest()
        expected.append((page_id, len(payload), digest, "revisit" if refers_to else "response", refers_to, url, b"" if refers_to else payload))
    assert sorted(repr((*r[:6], bytes(r.payload))) for r in found) == sorted(repr(e) for e in expected)

    one = warc.find_captures(captures.filter("page_id = 33"), directory, folder)
    assert [r.page_id for r in warc.read_captures(one, folder).collect()] == [33]
    missing = captures.limit(1).select(F.lit("zz,none)/").alias("url_key"), F.lit(1).cast("long").alias("page_id"))
    assert warc.find_captures(missing, directory, folder).count() == 0

    records = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.warc.gz"))
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(rows)


def test_damaged_payload_is_an_error():
    page = {"page_id": 1, "url": "http://a.com", "payload": b"right", "digest": hashlib.sha256(b"wrong").hexdigest(), "refers_to": None}
    with pytest.raises(ValueError, match="damaged payload"):
        warc.read_record(gzip.compress(warc.warc_record(page, "2020-01-01T00:00:00Z")))


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "empty")
    captures = warc.write_archive(spark.createDataFrame([], PAGES), folder)
    assert warc.find_captures(captures, warc.write_index(captures, folder), folder).count() == 0
