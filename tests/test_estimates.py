"""Models, samples and sketches promise bounds instead of exact rows; these are held to them on a whole small feed."""

import datetime as dt
import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from parcelmart.operators.models import roc_auc
from parcelmart.plans import jobs, pipeline, reports

SPLIT = dt.datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def facts(spark, folder):
    return jobs.load_range(spark, folder).collect()


@pytest.fixture(scope="module")
def trips(spark, folder):
    """Picked-up and delivered shipments: id, pickup time and hours."""
    found = jobs.shipment_lifecycle(spark, folder).where("transit_hours >= 0")
    return found.select("shipment_id", "picked_up_at", "transit_hours").collect()


def test_delivery_times_are_predicted_better_than_by_their_median(spark, folder, trips):
    rows = jobs.delivery_eta_model(spark, folder).collect()
    later = {t.shipment_id: t.transit_hours for t in trips if t.picked_up_at >= SPLIT}
    assert len(rows) == len(later) and {r.shipment_id: r.actual_hours for r in rows} == pytest.approx(later)
    usual = median(t.transit_hours for t in trips if t.picked_up_at < SPLIT)
    assert mean(abs(r.predicted_hours - r.actual_hours) for r in rows) <= 0.98 * mean(abs(usual - r.actual_hours) for r in rows)


def test_delays_are_told_apart(spark, folder):
    scored = jobs.delay_risk_model(spark, folder).checkpoint()
    assert scored.where("probability BETWEEN 0 AND 1").count() == scored.select("shipment_id").distinct().count() == scored.count()
    assert roc_auc(scored) >= 0.58


def test_forecast_beats_the_last_day(spark, folder, facts):
    codes = {h.hub_id: h.hub_code for h in jobs.dim_hub_upsert(spark, folder).collect()}
    volume = Counter((codes[f.hub_id], f.date_key) for f in facts)
    rows = jobs.hub_volume_forecast(spark, folder).collect()
    assert len({(r.hub_code, r.date_key) for r in rows}) == len(rows) == 20 * 14
    assert all(r.actual == volume[r.hub_code, r.date_key] for r in rows)
    error = lambda guess, actual: 2 * abs(guess - actual) / (guess + actual) if guess + actual else 0
    last = dt.date(2026, 5, 17)
    assert mean(error(r.forecast, r.actual) for r in rows) <= mean(error(volume[r.hub_code, last], r.actual) for r in rows)


def test_a_sample_has_its_size_for_every_hub(spark, folder, facts):
    sample = jobs.hub_stratified_sample(spark, folder).collect()
    assert set(sample) <= set(facts) and len(set(sample)) == len(sample)
    assert Counter(r.hub_id for r in sample) == {hub: min(50, n) for hub, n in Counter(f.hub_id for f in facts).items()}
    assert set(jobs.hub_stratified_sample(spark, folder).collect()) == set(sample)


def test_quantiles_have_nearly_their_rank(spark, folder):
    hours = defaultdict(list)
    for trip in reports._transits(pipeline.loaded_star(spark, folder)).collect():
        hours[trip.partner_name].append(trip.transit_hours)
    rows = jobs.delivery_time_quantiles(spark, folder).collect()
    assert {r.partner_name: r.shipments for r in rows} == {name: len(h) for name, h in hours.items()}
    for row in rows:
        ordered, n = sorted(hours[row.partner_name]), row.shipments
        for q, value in zip((50, 90, 99), row[2:]):
            ranks = [i for i, h in enumerate(ordered, 1) if h == value]
            rank = math.ceil(q * n / 100)
            assert ranks and ranks[0] <= rank + 0.01 * n and ranks[-1] >= rank - 0.01 * n


def test_distinct_counts_are_close(spark, folder, facts):
    groups = defaultdict(list)
    for fact in facts:
        groups[fact.hub_id, fact.date_key].append(fact.shipment_id)
    rows = jobs.distinct_shipments_approx(spark, folder).collect()
    assert {(r.hub_id, r.date_key): r.facts for r in rows} == {key: len(ids) for key, ids in groups.items()}
    errors = [abs(r.approx_shipments - n) / n for r in rows for n in [len(set(groups[r.hub_id, r.date_key]))]]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15
