import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parcelmart.operators.quality import quarantined_rows, split, valid_rows
from parcelmart.plans.transform import kept_rows, process
from tests.rows import quality_rows, raw_frame


def test_reasons_in_rule_order(spark):
    raw = raw_frame(spark, quality_rows())
    got = {r.line_no: r.quarantine_reason for r in quarantined_rows(raw).collect()}
    assert got == {
        5: "missing_shipment_id",
        6: "missing_shipment_id",
        7: "invalid_weight",
        9: "invalid_weight",
        10: "missing_hub_code",
        11: "missing_shipment_id,invalid_weight,missing_hub_code",
    }


def test_split_is_exact_and_null_weight_is_valid(spark):
    raw = raw_frame(spark, quality_rows())
    good, bad = split(raw)
    good_lines = {r.line_no for r in good.collect()}
    bad_lines = {r.line_no for r in bad.collect()}
    assert good_lines | bad_lines == set(range(1, 15))
    assert not good_lines & bad_lines
    assert 12 in good_lines  # weight null


def test_keep_first_within_day(spark):
    raw = raw_frame(spark, quality_rows())
    kept = kept_rows(valid_rows(raw))
    assert sorted(r.line_no for r in kept.collect()) == [1, 4, 8, 12, 13, 14]


def test_counts_add_up(spark):
    raw = raw_frame(spark, quality_rows())
    processed, quarantined = process(raw)
    valid = valid_rows(raw).count()
    assert raw.count() == quarantined.count() + valid
    assert processed.count() == 6 and valid - processed.count() == 2


def test_enrich_offsets_and_flags(spark):
    rows = quality_rows()[:1]
    a = list(rows[0])
    b = list(rows[0])
    b[1], b[5], b[10] = "2024-01-01T23:05:00+05:30", "DELAYED ", 2
    c = list(rows[0])
    c[1], c[5], c[10] = "2024-01-01T23:05:00.123456Z", "DELAYED", 3
    processed, _ = process(raw_frame(spark, [tuple(a), tuple(b), tuple(c)]))
    got = {r.line_no: r for r in processed.collect()}
    assert got[2].event_time == dt.datetime(2024, 1, 1, 17, 35)
    assert got[2].is_delayed is False
    assert got[3].event_time == dt.datetime(2024, 1, 1, 23, 5, 0, 123456)
    assert got[3].is_delayed is True and got[3].event_hour == 23
    assert got[1].event_date == dt.date(2024, 1, 5)


def test_unparsable_time_on_valid_row_fails(spark):
    row = list(quality_rows()[0])
    row[1] = "yesterday"
    processed, _ = process(raw_frame(spark, [tuple(row)]))
    try:
        processed.collect()
    except Exception as e:  # raised by the job
        assert "unparsable event_time" in str(e)
    else:
        raise AssertionError("expected a failure")


def test_weight_rounds_half_up_from_shortest_text(spark):
    df = spark.createDataFrame([(0.004,), (1.005,), (4.105,), (2.675,)], "w double")
    got = [r[0] for r in df.select(F.col("w").cast("decimal(6,2)")).collect()]
    assert got == [Decimal("0.00"), Decimal("1.01"), Decimal("4.11"), Decimal("2.68")]


def test_parse_does_not_depend_on_session_time_zone(spark):
    from parcelmart.functions.times import try_parse_event_time

    texts = ["2024-01-01T23:05:00+05:30", "2024-01-01T23:05:00", "2024-01-01T23:05:00.5Z", "2024-03-10T02:30:00",
             "2024-11-03T01:30:00-04:00", "2024-11-03T01:30:00-05:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    expected = [dt.datetime(2024, 1, 1, 17, 35), dt.datetime(2024, 1, 1, 23, 5), dt.datetime(2024, 1, 1, 23, 5, 0, 500000), dt.datetime(2024, 3, 10, 2, 30),
                dt.datetime(2024, 11, 3, 5, 30), dt.datetime(2024, 11, 3, 6, 30)]
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(try_parse_event_time("t")).collect()]
            assert got == expected, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
