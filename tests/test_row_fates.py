import datetime as dt
import uuid
from collections import Counter

from parcelmart.plans import jobs


def typed_key(row):
    time = dt.datetime.fromisoformat(row.event_time)
    if time.tzinfo:
        time = time.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return str(uuid.UUID(row.shipment_id)), time, row.status


def is_invalid(row):
    return row.shipment_id is None or row.hub_code is None or row.weight_kg is not None and row.weight_kg <= 0


def test_every_row_is_traced_to_its_fact(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/scan_events.parquet").collect()
    facts = {(r.shipment_id, r.event_time, r.status): r.event_id for r in jobs.load_range(spark, small_dir).collect()}
    texts, holders, expected = set(), {}, {}
    for row in sorted(raw, key=lambda r: (r.landing_date, r.source_file, r.line_no)):
        place = (row.source_file, row.line_no)
        if is_invalid(row):
            expected[place] = ("quarantined", None, None, None)
            continue
        text, key = (row.landing_date, row.shipment_id, row.event_time, row.status), typed_key(row)
        outcome = "repeated" if text in texts else "skipped" if key in holders else "loaded"
        texts.add(text)
        expected[place] = (outcome, facts[key], *holders.setdefault(key, place))

    traced = jobs.trace_raw_rows(spark, small_dir).collect()
    assert len(traced) == len(raw)
    assert {(r[0], r[1]): (r.outcome, *r[4:]) for r in traced} == expected
    assert all((r.quarantine_reason is None) == (r.outcome != "quarantined") for r in traced)
    outcomes = Counter(r.outcome for r in traced)
    assert outcomes["loaded"] == len(facts) and set(outcomes) == {"loaded", "quarantined", "repeated", "skipped"}
    totals = jobs.run_metrics(spark, small_dir).groupBy().sum("inserted", "quarantined", "duplicates", "skipped").first()
    assert tuple(totals) == tuple(outcomes[o] for o in ("loaded", "quarantined", "repeated", "skipped"))
