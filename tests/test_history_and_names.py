import datetime as dt
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelmart.operators.history import valid_at
from parcelmart.operators.typos import typo_pairs
from parcelmart.plans import reports
from parcelmart.plans.star import Star
from parcelmart.schemas import FACT_SCHEMA
from tests.rows import uid

DAY = dt.date(2024, 1, 8)


def test_each_moment_gets_the_version_valid_then(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    versions = [("A", day(3), "old"), ("A", day(6), "new"), ("A", None, "undated"), ("B", day(5), "only")]
    moments = [(hub, day(n)) for hub in "ABC" for n in range(9)] * 2 + [(None, day(1))]
    found = valid_at(
        spark.createDataFrame(moments, "hub string, at date"), spark.createDataFrame(versions, "hub string, since date, city string"), "hub", "at", "since"
    )

    def by_hand(hub, at):
        own = sorted((v for v in versions if v[0] == hub), key=lambda v: v[1] or dt.date.min)
        begun = [v for v in own if v[1] is None or v[1] <= at]
        return (hub, at, *(begun[-1] if begun else own[0] if own else (None,) * 3)[1:])

    assert sorted(map(tuple, found.collect()), key=repr) == sorted({by_hand(*m) for m in moments}, key=repr)


def slips(name):
    """All texts that one slip makes of a name, over the letters that the test uses."""
    for i in range(len(name) + 1):
        yield from (name[:i] + c + name[i:] for c in "abé ")
        if i < len(name):
            yield name[:i] + name[i + 1 :]
            yield from (name[:i] + c + name[i + 1 :] for c in "abé ")
        if i + 1 < len(name):
            yield name[:i] + name[i + 1] + name[i] + name[i + 2 :]


@settings(max_examples=12, deadline=None)
@given(names=st.lists(st.text("abAé ", max_size=5), min_size=2, max_size=60))
def test_every_pair_one_slip_apart_is_found(spark, names):
    rows = [(n, None) for n in names] + [(" ab　", "ab")]
    counts = Counter(city.strip().lower() for city, _ in rows)
    expected = set()
    for a in counts:
        for b in (set(slips(a)) & set(counts)) - {a}:
            common, rare = sorted((a, b), key=lambda n: (-counts[n], n.encode()))
            expected.add(("city", rare, common, counts[rare], counts[common]))
    found = typo_pairs(spark.createDataFrame(rows, "city string, partner string"), ("city", "partner")).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_survival_counts_parcels_still_on_their_way(spark):
    # Per parcel, made up for the test: partner, hours until delivery (None: not delivered), hours watched.
    parcels = [(1, 5.5, 90), (1, 5.9, 80), (1, 20, 90), (1, None, 10), (1, None, 40), (1, 60, 90), (2, 3, 50), (2, -1, 50), (2, None, 2)]
    end = dt.datetime(2024, 1, 20)
    rows = []
    for n, (partner, took, watched) in enumerate(parcels):
        start = end - dt.timedelta(hours=watched)
        rows.append((start, "PICKED_UP", partner, n))
        rows += [(start + dt.timedelta(hours=took), "DELIVERED", 3 - partner, n)] if took is not None else []
    rows.append((end, "AT_HUB", 1, 99))
    facts = [(i, uid(n), 1, partner, at.date(), at, status, None, None, False) for i, (at, status, partner, n) in enumerate(rows)]
    partners = spark.createDataFrame([(1, "ONE"), (2, "TWO")], "partner_id int, partner_name string")
    fact = spark.createDataFrame(
        [dict(event_id=f[0], shipment_id=f[1], hub_id=f[2], partner_id=f[3], date_key=f[4], event_time=f[5], status=f[6], is_delayed=False) for f in facts],
        FACT_SCHEMA,
    )
    found = {(r.partner_name, r.hour): (r.at_risk, r.delivered, round(r.undelivered_share, 9)) for r in reports.delivery_survival(Star(None, partners, None, fact)).collect()}
    times = defaultdict(list)
    for partner, took, watched in parcels:
        if took is None or took >= 0:
            times["ONE" if partner == 1 else "TWO"].append((int(watched if took is None else took), took is not None))
    expected = {}
    for name, waits in times.items():
        share = 1.0
        for hour in sorted({h for h, done in waits if done}):
            risk, done = sum(h >= hour for h, _ in waits), sum(h == hour and d for h, d in waits)
            share *= 1 - done / risk
            expected[name, hour] = (risk, done, round(share, 9))
    assert found == expected
