import datetime as dt
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.operators.paths import frequent_patterns
from parcelmart.session import new_work_dir

START = dt.datetime(2024, 1, 8, 23)
statuses = st.sampled_from(["PICKED_UP", "AT_HUB", "DELAYED", "delayed"])


@settings(max_examples=8, deadline=None)
@given(paths=st.lists(st.lists(st.tuples(st.integers(0, 4), statuses), min_size=1, max_size=6), max_size=12))
def test_patterns_are_those_of_all_subsequences(spark, paths):
    rows = [(str(n), START + dt.timedelta(hours=hour), status) for n, path in enumerate(paths) for hour, status in path]
    fact = spark.createDataFrame(rows, "shipment_id string, event_time timestamp_ntz, status string")
    support = {}
    for n, path in enumerate(paths):
        ordered = [status for _, status in sorted(path)]
        for length in range(1, len(ordered) + 1):
            for pattern in combinations(ordered, length):
                support.setdefault(pattern, set()).add(n)
    expected = {p: len(s) for p, s in support.items() if len(s) * 4 >= len(paths)}
    found = frequent_patterns(fact, new_work_dir(spark, "paths"), "0.25").collect()
    assert len(found) == len(expected) and {tuple(r.pattern): r.shipments for r in found} == expected
    assert all(abs(float(r.share_pct) - 100 * r.shipments / len(paths)) <= 0.00501 for r in found)
