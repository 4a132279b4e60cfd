import datetime as dt
import random
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from parcelmart.functions.calendar import calendar_columns
from parcelmart.functions.numbers import pct
from parcelmart.operators.stats import median_continuous
from parcelmart.plans import reports, sql_reports
from parcelmart.plans.star import Star
from parcelmart.schemas import FACT_SCHEMA


def fact_rows(spark, rows):
    return spark.createDataFrame(rows, FACT_SCHEMA)


def star_of(spark, fact):
    hubs = spark.createDataFrame([(1, "HUB_0", "CITY_0", None, None, None, True)], "hub_id int, hub_code string, hub_city string, region string, valid_from date, valid_to date, is_current boolean")
    partners = spark.createDataFrame([(1, "P")], "partner_id int, partner_name string")
    dates = spark.createDataFrame([], "date_key date, week_of_year int, month int, year int, is_weekend boolean")
    return Star(hubs, partners, dates, fact)


def day_rows(day, events, delayed, delivered, start_id):
    out = []
    for i in range(events):
        status = "DELAYED" if i < delayed else ("DELIVERED" if i < delayed + delivered else "AT_HUB")
        out.append((start_id + i, f"s{start_id + i}", 1, 1, day, dt.datetime.combine(day, dt.time(1)), status, Decimal("1.00"), "1", status == "DELAYED"))
    return out


def test_exact_percentages(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (1, 3), (2, 3)], "a long, b long")
    got = [r[0] for r in df.select(pct("a", "b")).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01"), Decimal("33.33"), Decimal("66.67")]


def test_delay_change_and_running_deliveries_follow_present_dates(spark):
    rows = (
        day_rows(dt.date(2024, 1, 1), 3, 1, 2, 0)
        + day_rows(dt.date(2024, 1, 2), 3, 2, 0, 10)
        + day_rows(dt.date(2024, 1, 5), 32, 1, 5, 20)
    )
    star = star_of(spark, fact_rows(spark, rows))
    change = [(r.delay_pct, r.delay_pct_change) for r in reports.delay_rate_change(star).collect()]
    assert change == [(Decimal("33.33"), None), (Decimal("66.67"), Decimal("33.34")), (Decimal("3.13"), Decimal("-63.54"))]
    running = [(r.delivered_today, r.running_delivered) for r in reports.running_delivered(star).collect()]
    assert running == [(2, 2), (0, 2), (5, 7)]


def test_weight_rank_puts_nulls_first_and_leaves_gaps(spark):
    weights = [None, Decimal("5.50"), Decimal("5.50"), Decimal("2.00"), Decimal("1.01"), Decimal("0.00")]
    rows = [(i, f"s{i}", 1, 1, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, i), "AT_HUB", w, "1", False) for i, w in enumerate(weights)]
    star = star_of(spark, fact_rows(spark, rows))
    got = {r.shipment_id: r.weight_rank for r in reports.hub_weight_rank(star).collect()}
    assert [got[f"s{i}"] for i in range(6)] == [1, 2, 2, 4, 5, 6]


def test_weight_rank_in_sql_ranks_counts_instead_of_facts(spark):
    weights = [None, Decimal("5.50"), Decimal("5.50"), Decimal("2.00"), None]
    rows = [(i, f"s{i}", 1 if i < 4 else None, 1, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, i), "AT_HUB", w, "1", False) for i, w in enumerate(weights)]
    ranked = sql_reports.run_sql(spark, star_of(spark, fact_rows(spark, rows)), "hub_weight_rank")
    assert {r.shipment_id: r.weight_rank for r in ranked.collect()} == {"s0": 1, "s1": 2, "s2": 2, "s3": 4, "s4": 1}
    below_window = ranked._jdf.queryExecution().optimizedPlan().toString().split("Window [")[1]
    assert "Aggregate [hub_id" in below_window


def test_partner_top_n_orders_null_weight_first(spark):
    weights = [Decimal("3.00"), None, Decimal("9.00"), Decimal("1.00")]
    rows = [(i, f"s{i}", 1, 1, dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, i), "AT_HUB", w, "1", False) for i, w in enumerate(weights)]
    star = star_of(spark, fact_rows(spark, rows))
    got = [(r.shipment_id, r.weight_kg) for r in reports.partner_top_n(star).collect()]
    assert got == [("s1", None), ("s2", Decimal("9.00")), ("s0", Decimal("3.00"))]


def test_calendar_uses_iso_week_and_calendar_year(spark):
    days = [dt.date(2021, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 29), dt.date(2024, 12, 30)]
    df = spark.createDataFrame([(d,) for d in days], "date_key date").withColumns(calendar_columns())
    got = [(r.week_of_year, r.month, r.year, r.is_weekend) for r in df.orderBy("date_key").collect()]
    assert got == [(53, 1, 2021, True), (1, 1, 2024, False), (1, 1, 2024, True), (9, 2, 2024, False), (1, 12, 2024, False)]


def test_medians_are_exact_however_coarse_the_sketch(spark):
    draw = random.Random(5)
    groups = {n: [draw.choice([draw.random() * 100, 50.0]) for _ in range(n)] for n in (1, 2, 3, 10, 999, 6000)}
    rows = spark.createDataFrame([(n, v) for n, values in groups.items() for v in values] + [(1, None)], "g int, v double")
    want = {n: statistics.median(values) for n, values in groups.items()}
    for accuracy in (100, 100_000):
        assert {r.g: r.median for r in median_continuous(rows, ["g"], "v", accuracy=accuracy).collect()} == want


def test_partner_reports_by_hand(spark):
    def fact(i, shipment, at, status, weight):
        return (i, shipment, 1, 1, at.date(), at, status, weight and Decimal(weight), "1", status == "DELAYED")
    t = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [
        fact(1, "a", t(1, 0), "PICKED_UP", "1.00"), fact(2, "a", t(1, 12), "DELAYED", None), fact(3, "a", t(2, 0), "DELIVERED", "2.00"),
        fact(4, "a", t(3, 0), "DELIVERED", "2.00"), fact(5, "b", t(1, 0), "PICKED_UP", "4.00"), fact(6, "b", t(1, 6), "DELIVERED", "4.00"),
        fact(7, "c", t(1, 0), "DELIVERED", "1.01"), fact(8, "d", t(4, 0), "PICKED_UP", None),
    ]
    star = star_of(spark, fact_rows(spark, rows))
    month = dt.date(2024, 1, 1)
    assert [tuple(r) for r in reports.partner_scorecard(star).collect()] == [("P", month, 8, 4, 3, Decimal("12.50"), Decimal("2.34"))]
    assert [tuple(r) for r in reports.transit_time_by_partner(star).collect()] == [("P", month, 2, 15.0, 15.0, 24.0)]
