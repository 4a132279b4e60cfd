"""Physical-plan properties the jobs rely on at scale."""

from parcelmart.plans import jobs, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_reports(spark, small_dir):
    star = jobs._star(spark, small_dir)
    for name in ("hub_daily_counts", "hub_weight_rank", "partner_top_n", "shipment_lifecycle", "transit_time_by_partner"):
        text = plan_text(getattr(reports, name)(star))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_top_n_is_limited_before_the_shuffle(spark, small_dir):
    star = jobs._star(spark, small_dir)
    df = reports.partner_top_n(star)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in plan_text(df)


def test_dimensions_are_broadcast(spark, small_dir):
    star = jobs._star(spark, small_dir)
    text = plan_text(reports.hub_daily_counts(star))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_day_filter_reaches_the_scan(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    raw = jobs._raw(spark, small_dir).where(F.col("landing_date") == F.lit(dt.date(2026, 3, 5)))
    assert "PushedFilters: [IsNotNull(landing_date), EqualTo(landing_date,2026-03-05)]" in plan_text(raw)
