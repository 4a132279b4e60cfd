"""Laws of the transform and the load on generated rows (made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from parcelmart.operators.quality import valid_rows
from parcelmart.plans.transform import process
from tests.rows import raw_frame, uid

DAYS = [dt.date(2024, 1, 5), dt.date(2024, 1, 6)]

row = st.tuples(
    st.sampled_from([None, uid(1), uid(1).upper(), uid(2)]),
    st.sampled_from(["2024-01-05T10:00:00", "2024-01-05T10:00:00Z", "2024-01-05T15:30:00+05:30"]),
    st.sampled_from([None, "HUB_0", "hub_0"]),
    st.sampled_from(["PICKED_UP", "DELAYED", "DELAYED "]),
    st.sampled_from([None, -1.0, 0.0, 1.005, 2.5]),
    st.sampled_from(DAYS),
)


def as_raw(spark, items):
    return raw_frame(
        spark,
        [(s, t, h, "C", "P", status, w, "1", day, f"f{day.day}.json", i + 1) for i, (s, t, h, status, w, day) in enumerate(items)],
    )


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25))
def test_raw_rows_are_quarantined_repeated_or_processed(spark, items):
    raw = as_raw(spark, items)
    processed, quarantined = process(raw)
    valid = valid_rows(raw).count()
    assert raw.count() == quarantined.count() + valid
    assert processed.count() <= valid
    keys = processed.select("landing_date", "shipment_id", "event_time_text", "status")
    assert keys.distinct().count() == processed.count()


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=25), st.integers(min_value=1, max_value=7))
def test_result_does_not_depend_on_partitioning(spark, items, parts):
    raw = as_raw(spark, items)
    a = sorted(map(tuple, process(raw)[0].collect()), key=repr)
    b = sorted(map(tuple, process(raw.repartition(parts))[0].collect()), key=repr)
    assert a == b
