"""Reports over the loaded star.

Every function takes the star's tables as DataFrames and returns a lazy
DataFrame.  Dimensions are small and broadcast after a size check; the fact is
only ever shuffled on aggregation keys, and per-group top-N filters are written
as ``row_number() <= n`` so Spark limits each group before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelmart.functions.calendar import month_start
from parcelmart.functions.numbers import hundredths_of, int_div, mean_2dp, pct
from parcelmart.functions.times import hours_between
from parcelmart.operators.dimensions import hub_regions, master_by_code
from parcelmart.operators.history import valid_at
from parcelmart.operators.stats import median_continuous, median_discrete
from parcelmart.plans.star import Star
from parcelmart.schemas import FACT_COLUMNS, LIFECYCLE_STATUSES
from parcelmart.session import maybe_broadcast, new_work_dir


def _hubs(star: Star, *cols: str) -> DataFrame:
    return maybe_broadcast(star.dim_hub.select("hub_id", *cols))


def _partners(star: Star) -> DataFrame:
    return maybe_broadcast(star.dim_partner.select("partner_id", "partner_name"))


# --------------------------------------------------------------- the eight reports
def hub_daily_counts(star: Star) -> DataFrame:
    """Events per hub city and event date; hubs sharing a city merge."""
    dates = maybe_broadcast(star.dim_date.select("date_key"))
    return (
        star.fact.join(_hubs(star, "hub_city"), "hub_id")
        .join(dates, "date_key")
        .groupBy("hub_city", "date_key")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("date_key", "hub_city")
    )


def top_delayed_hubs(star: Star, k: int = 5) -> DataFrame:
    """The k cities with the highest delayed share; ties by city."""
    agg = (
        star.fact.join(_hubs(star, "hub_city"), "hub_id")
        .groupBy("hub_city")
        .agg(F.count_if("is_delayed").alias("delayed_count"), F.count(F.lit(1)).alias("total_events"))
    )
    return (
        agg.withColumn("delay_pct", pct("delayed_count", "total_events"))
        .orderBy(F.col("delay_pct").desc_nulls_last(), F.col("hub_city").asc())
        .limit(k)
    )


def hub_weight_rank(star: Star) -> DataFrame:
    """RANK() of every fact by weight within its hub, heaviest (and null) first.

    A hub's rank of weight w is 1 + the number of its facts that sort before w.
    That number comes from a table of counts per (hub, weight), which is bounded
    by the decimal domain, so a hub holding most of the facts never lands in a
    single window task; the counts are joined back null-safely.
    """
    counts = star.fact.groupBy("hub_id", "weight_kg").agg(F.count(F.lit(1)).alias("_c"))
    w = (
        Window.partitionBy("hub_id")
        .orderBy(F.col("weight_kg").desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.withColumn("weight_rank", (F.coalesce(F.sum("_c").over(w), F.lit(0)) + 1).cast("int")).drop("_c")
    ranks = maybe_broadcast(ranks.withColumnsRenamed({"hub_id": "_h", "weight_kg": "_w"}))
    f = star.fact
    cond = f["hub_id"].eqNullSafe(ranks["_h"]) & f["weight_kg"].eqNullSafe(ranks["_w"])
    return f.join(ranks, cond).select("shipment_id", "hub_id", "weight_kg", "weight_rank")


def _hub_day(star: Star) -> DataFrame:
    return star.fact.groupBy("hub_id", "date_key")


def running_delivered(star: Star) -> DataFrame:
    """Deliveries per hub and date with their running total over the hub's dates."""
    daily = _hub_day(star).agg(F.count_if(F.col("status") == "DELIVERED").alias("delivered_today"))
    w = Window.partitionBy("hub_id").orderBy("date_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        daily.withColumn("running_delivered", F.sum("delivered_today").over(w).cast("long"))
        .orderBy("hub_id", "date_key")
    )


def delay_rate_change(star: Star) -> DataFrame:
    """Rounded delay percentage per hub and date, and its change since the hub's previous date."""
    daily = _hub_day(star).agg(
        pct(F.count_if("is_delayed"), F.count(F.lit(1))).alias("delay_pct")
    )
    w = Window.partitionBy("hub_id").orderBy("date_key")
    return daily.withColumn(
        "delay_pct_change", (F.col("delay_pct") - F.lag("delay_pct").over(w)).cast("decimal(6,2)")
    ).orderBy("hub_id", "date_key")


def partner_top_n(star: Star, n: int = 3) -> DataFrame:
    """The n heaviest facts per partner (null weight first), ties by the fact key."""
    w = Window.partitionBy("partner_id").orderBy(
        F.col("weight_kg").desc_nulls_first(), "shipment_id", "event_time", "status"
    )
    top = star.fact.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    return (
        top.join(_partners(star), "partner_id")
        .select("partner_name", "shipment_id", "weight_kg")
        .orderBy(F.col("partner_name").asc(), F.col("weight_kg").desc_nulls_first())
    )


def duplicate_events(star: Star) -> DataFrame:
    """Fact keys stored more than once (none after a correct load)."""
    return (
        star.fact.groupBy("shipment_id", "event_time", "status")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def hourly_volume(star: Star) -> DataFrame:
    """Facts per UTC hour of day; empty hours are absent."""
    return (
        star.fact.groupBy(F.hour("event_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy("hour_of_day")
    )


# --------------------------------------------------------------- further reports
NAMED_FACT_COLUMNS = (
    "shipment_id", "hub_code", "partner_name", "date_key", "event_time", "status", "weight_kg", "destination_pincode", "is_delayed",
)


def named_facts(star: Star) -> DataFrame:
    """All facts with the names of their hub and partner."""
    return star.fact.join(_hubs(star, "hub_code"), "hub_id", "left").join(_partners(star), "partner_id", "left")


def hub_stratified_sample(star: Star, n: int = 50, seed: int = 17) -> DataFrame:
    """Up to n facts per hub, chosen by a seeded hash order (a uniform subset)."""
    order = F.xxhash64(F.lit(seed), "shipment_id", "event_time", "status")
    w = Window.partitionBy("hub_id").orderBy(order, "shipment_id", "event_time", "status")
    return star.fact.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).select(*FACT_COLUMNS)


def weekly_region_volume(star: Star, hub_master: DataFrame) -> DataFrame:
    """Events, delays and weekend events per ISO week and hub region."""
    regions = maybe_broadcast(hub_regions(star.dim_hub, hub_master).select("hub_id", "region"))
    dates = maybe_broadcast(star.dim_date.select("date_key", "year", "week_of_year", "is_weekend"))
    agg = (
        star.fact.join(dates, "date_key")
        .join(regions, "hub_id", "left")
        .groupBy("year", "week_of_year", "region")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if("is_delayed").alias("delayed"),
            F.count_if("is_weekend").alias("weekend_events"),
        )
    )
    return agg.withColumn("delay_pct", pct("delayed", "events"))


def hub_capacity_utilization(star: Star, hub_master: DataFrame) -> DataFrame:
    """Daily events per hub against the master's planned capacity."""
    master = master_by_code(hub_master).where(F.col("daily_capacity").isNotNull())
    hubs = star.dim_hub.join(master.select(F.col("_code").alias("hub_code"), "daily_capacity"), "hub_code")
    daily = _hub_day(star).agg(F.count(F.lit(1)).alias("events"))
    return daily.join(maybe_broadcast(hubs.select("hub_id", "hub_code", "daily_capacity")), "hub_id").select(
        "hub_code",
        "date_key",
        "events",
        F.col("daily_capacity").cast("int").alias("daily_capacity"),
        pct("events", "daily_capacity", 12).alias("utilization_pct"),
        (F.col("events") > F.col("daily_capacity")).alias("over_capacity"),
    )


def _last_fact():
    # facts of a shipment ordered by event_time, ties by status: the last is the max
    return F.max(F.struct("event_time", "status", "hub_id", "partner_id"))


def shipment_lifecycle(star: Star) -> DataFrame:
    """One summary row per shipment."""
    agg = star.fact.groupBy("shipment_id").agg(
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("hub_id").alias("hubs"),
        F.count_if("is_delayed").alias("delayed_events"),
        F.min(F.when(F.col("status") == "PICKED_UP", F.col("event_time"))).alias("picked_up_at"),
        F.min(F.when(F.col("status") == "DELIVERED", F.col("event_time"))).alias("delivered_at"),
        _last_fact().alias("_last"),
    )
    return agg.select(
        "shipment_id",
        "first_event_time",
        "last_event_time",
        "events",
        "hubs",
        "delayed_events",
        "picked_up_at",
        "delivered_at",
        F.col("_last.status").alias("last_status"),
        hours_between("delivered_at", "picked_up_at").alias("transit_hours"),
    )


def shipment_current_status(star: Star) -> DataFrame:
    """Latest event of every shipment with its hub and partner names."""
    last = star.fact.groupBy("shipment_id").agg(_last_fact().alias("_l")).select("shipment_id", "_l.*")
    return (
        last.join(_hubs(star, "hub_code", "hub_city"), "hub_id", "left")
        .join(_partners(star), "partner_id", "left")
        .select("shipment_id", "event_time", "status", "hub_code", "hub_city", "partner_name")
    )


def _transits(star: Star) -> DataFrame:
    """Hours from pickup to delivery per shipment, with the partner of its first delivery (ties by partner id)."""
    at = lambda status, value: F.min(F.when(F.col("status") == status, value))
    per = star.fact.groupBy("shipment_id").agg(
        at("PICKED_UP", F.col("event_time")).alias("_picked_up_at"),
        at("DELIVERED", F.struct("event_time", "partner_id")).alias("_delivered"),
    )
    times = per.select(
        "shipment_id",
        "_delivered.partner_id",
        F.col("_delivered.event_time").alias("delivered_at"),
        hours_between("_delivered.event_time", "_picked_up_at").alias("transit_hours"),
    )
    return times.where(F.col("transit_hours") >= 0).join(_partners(star), "partner_id")


def transit_time_by_partner(star: Star) -> DataFrame:
    """Exact transit statistics per delivering partner and month of delivery."""
    g = ["partner_name", "delivery_month"]
    t = _transits(star).select("partner_name", month_start("delivered_at").alias("delivery_month"), "transit_hours")
    # The median takes several passes, so the fact is reduced to transits only once.
    spark = star.fact.sparkSession
    path = new_work_dir(spark, "transits")
    t.write.parquet(path)
    t = spark.read.schema(t.schema).parquet(path)
    stats = t.groupBy(*g).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg("transit_hours").alias("avg_hours"),
        F.max("transit_hours").alias("max_hours"),
    )
    med = median_continuous(t, g, "transit_hours", "median_hours")
    return stats.join(med, g).select("partner_name", "delivery_month", "shipments", "avg_hours", "median_hours", "max_hours")


def delivery_time_quantiles(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 transit hours per partner (rank error <= n/accuracy)."""
    t = _transits(star)
    return t.groupBy("partner_name").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.percentile_approx("transit_hours", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "partner_name",
        "shipments",
        F.col("_q")[0].alias("p50_hours"),
        F.col("_q")[1].alias("p90_hours"),
        F.col("_q")[2].alias("p99_hours"),
    )


def stuck_shipments(star: Star, hours: float = 72.0) -> DataFrame:
    """Undelivered shipments idle for more than ``hours`` before the newest event."""
    newest = star.fact.agg(F.max("event_time")).first()[0]
    per = star.fact.groupBy("shipment_id").agg(
        F.count_if(F.col("status").isin(*CLOSING_STATUSES)).alias("_done"),
        _last_fact().alias("_l"),
    )
    t = F.lit(newest).cast("timestamp_ntz")
    idle = hours_between(t, "_l.event_time")
    return per.where((F.col("_done") == 0) & (idle > F.lit(float(hours)))).select(
        "shipment_id",
        F.col("_l.event_time").alias("last_event_time"),
        F.col("_l.status").alias("last_status"),
        F.col("_l.hub_id").alias("last_hub_id"),
        idle.alias("hours_idle"),
    )


def partner_scorecard(star: Star) -> DataFrame:
    """Monthly events, shipments, deliveries, delay rate and mean weight per partner."""
    f = star.fact.join(_partners(star), "partner_id").withColumn("month", month_start("date_key"))
    # Counting per shipment first spares a copy of every row for each distinct count.
    shipments = f.groupBy("partner_name", "month", "shipment_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(F.col("status") == "DELIVERED").alias("_done"),
        F.count_if("is_delayed").alias("_delayed"),
        F.sum(hundredths_of("weight_kg")).alias("_w100"),
        F.count("weight_kg").alias("_wn"),
    )
    agg = shipments.groupBy("partner_name", "month").agg(
        F.count("shipment_id").alias("shipments"),
        F.count_if("_done").alias("delivered"),
        *[F.sum(c).alias(c) for c in ("events", "_delayed", "_w100", "_wn")],
    )
    return agg.select(
        "partner_name",
        "month",
        "events",
        "shipments",
        "delivered",
        pct("_delayed", "events").alias("delay_pct"),
        mean_2dp("_w100", "_wn").alias("avg_weight_kg"),
    )


def hub_partner_rollup(star: Star) -> DataFrame:
    """Events and delays by city and partner, with city subtotals and a grand total."""
    f = star.fact.join(_hubs(star, "hub_city"), "hub_id").join(_partners(star), "partner_id")
    agg = f.rollup("hub_city", "partner_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("is_delayed").alias("delayed"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    return agg.select("hub_city", "partner_name", level.cast("int").alias("level"), "events", "delayed")


def _with_next(star: Star) -> DataFrame:
    w = Window.partitionBy("shipment_id").orderBy("event_time", "status")
    return star.fact.select("shipment_id", "hub_id", "event_time", "status").withColumns(
        {"_next_hub": F.lead("hub_id").over(w), "_next_time": F.lead("event_time").over(w)}
    )


def hub_transfer_flows(star: Star) -> DataFrame:
    """Directed hub-to-hub movements between consecutive facts of a shipment."""
    moves = _with_next(star).where(
        F.col("hub_id").isNotNull() & F.col("_next_hub").isNotNull() & (F.col("hub_id") != F.col("_next_hub"))
    )
    # One row per shipment and pair first: its scans are together already, so no fact is shuffled again.
    per_shipment = moves.groupBy("shipment_id", F.col("hub_id").alias("from_hub_id"), F.col("_next_hub").alias("to_hub_id")).agg(
        F.count("*").alias("_movements"), F.sum(hours_between("_next_time", "event_time")).alias("_hours")
    )
    return per_shipment.groupBy("from_hub_id", "to_hub_id").agg(
        F.sum("_movements").alias("movements"), F.count("*").alias("shipments"),
        (F.sum("_hours") / F.sum("_movements")).alias("avg_hours"),
    )


def hub_scan_gaps(star: Star, gaps_path: str, hours: float = 48) -> DataFrame:
    """Lost handovers: per pair of hubs, consecutive scans of a shipment more than ``hours`` apart.

    Every gap is written to ``gaps_path`` with its shipment, hubs and scan times.
    """
    steps = _with_next(star).where(F.col("_next_time").isNotNull()).select(
        F.col("hub_id").alias("from_hub_id"), F.col("_next_hub").alias("to_hub_id"), "shipment_id",
        F.col("event_time").alias("from_time"), F.col("_next_time").alias("to_time"),
        hours_between("_next_time", "event_time").alias("hours"),
    )
    steps.where(F.col("hours") > hours).write.parquet(gaps_path)
    gaps = star.fact.sparkSession.read.schema(steps.schema).parquet(gaps_path)
    longest = F.struct(-F.col("hours"), F.col("shipment_id"))
    found = gaps.groupBy("from_hub_id", "to_hub_id").agg(
        F.count("*").alias("gaps"), F.count_distinct("shipment_id").alias("shipments"),
        F.max("hours").alias("max_gap_hours"), F.min_by("shipment_id", longest).alias("longest_shipment_id"),
    )
    pairs = steps.groupBy(F.col("from_hub_id").alias("_from"), F.col("to_hub_id").alias("_to")).agg(F.count("*").alias("scan_pairs"))
    same = F.col("from_hub_id").eqNullSafe(F.col("_from")) & F.col("to_hub_id").eqNullSafe(F.col("_to"))
    return found.join(pairs, same).select(
        "from_hub_id", "to_hub_id", "scan_pairs", "gaps", "shipments", "max_gap_hours", "longest_shipment_id"
    )


def shipment_timeline(star: Star, path: str) -> DataFrame:
    """One document per shipment with all its scans in order, stored at ``path``.

    The documents are sorted by shipment over all files, so looking one up reads only
    the row groups whose range holds its id.
    """
    scan = F.struct("event_time", "status", "hub_code", "hub_city", "partner_name", "is_delayed")
    scans = star.fact.join(_hubs(star, "hub_code", "hub_city"), "hub_id", "left").join(_partners(star), "partner_id", "left")
    documents = scans.groupBy("shipment_id").agg(F.array_sort(F.collect_list(scan)).alias("scans"))
    documents.repartitionByRange("shipment_id").sortWithinPartitions("shipment_id").write.parquet(path)
    return star.fact.sparkSession.read.schema(documents.schema).parquet(path)


CLOSING_STATUSES = ("DELIVERED", "RETURNED_TO_ORIGIN")


def hub_open_parcels(star: Star, first: dt.date, last: dt.date, idle_days: int = 3) -> DataFrame:
    """Undelivered shipments per hub at the end of each day from ``first`` to ``last``, and those idle for over ``idle_days``.

    A shipment stays at the hub of a scan from that day until the day of its next scan or of
    the scan that closes it.  Each stay adds one to its hub on its first day and takes one away
    after its last, so only the totals per hub are spread over the calendar.
    """
    scans = Window.partitionBy("shipment_id").orderBy("event_time", "status")
    day = F.to_date("event_time")
    stays = star.fact.select(
        "hub_id",
        day.alias("day"),
        F.lead(day).over(scans).alias("next_day"),
        F.min(F.when(F.col("status").isin(*CLOSING_STATUSES), day)).over(Window.partitionBy("shipment_id")).alias("closed"),
    )
    begin = F.greatest("day", F.lit(first))
    end = F.least("next_day", "closed", F.lit(last + dt.timedelta(days=1)))
    idle = F.least(F.greatest(F.date_add("day", idle_days), begin), end)
    changes = stays.select("hub_id", begin.alias("begin"), end.alias("end"), idle.alias("idle")).where("begin < end").select(
        "hub_id",
        F.inline(F.array(*[
            F.struct(F.col(when).alias("day"), F.lit(opened).alias("opened"), F.lit(idled).alias("idled"))
            for when, opened, idled in (("begin", 1, 0), ("idle", 0, 1), ("end", -1, -1))
        ])),
    )
    daily = changes.groupBy("hub_id", "day").agg(F.sum("opened").alias("opened"), F.sum("idled").alias("idled"))
    hub = Window.partitionBy("hub_id").orderBy("day")
    levels = daily.select(
        "hub_id", "day", F.lead("day").over(hub).alias("until"),
        F.sum("opened").over(hub).alias("open_shipments"), F.sum("idled").over(hub).alias("idle_shipments"),
    ).where("open_shipments > 0")
    return levels.select(
        F.explode(F.sequence("day", F.date_sub("until", 1))).alias("snapshot_date"), "hub_id", "open_shipments", "idle_shipments"
    )


def hub_dwell_time(star: Star) -> DataFrame:
    """Hours from each AT_HUB scan to the shipment's next scan, per hub."""
    visits = _with_next(star).where((F.col("status") == "AT_HUB") & F.col("_next_time").isNotNull())
    dwell = hours_between("_next_time", "event_time")
    return visits.groupBy("hub_id").agg(
        F.count(F.lit(1)).alias("visits"), F.avg(dwell).alias("avg_dwell_hours"), F.max(dwell).alias("max_dwell_hours")
    )


def partner_status_funnel(star: Star) -> DataFrame:
    """Shipments per partner that reached each lifecycle status, and their share."""
    f = star.fact.join(_partners(star), "partner_id")
    totals = f.groupBy("partner_name").agg(F.count_distinct("shipment_id").alias("_total"))
    reached = (
        f.where(F.col("status").isin(*LIFECYCLE_STATUSES))
        .groupBy("partner_name", "status")
        .agg(F.count_distinct("shipment_id").alias("shipments"))
    )
    grid = totals.withColumn("status", F.explode(F.array(*[F.lit(s) for s in LIFECYCLE_STATUSES])))
    return grid.join(reached, ["partner_name", "status"], "left").select(
        "partner_name",
        "status",
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
        pct(F.coalesce("shipments", F.lit(0)), "_total").alias("share_pct"),
    )


def top_destination_pincodes(star: Star, n: int = 20) -> DataFrame:
    """Top n destination codes by delivered shipments per hub city."""
    d = star.fact.where((F.col("status") == "DELIVERED") & F.col("destination_pincode").isNotNull())
    counts = (
        d.join(_hubs(star, "hub_city"), "hub_id")
        .groupBy("hub_city", "destination_pincode")
        .agg(F.count_distinct("shipment_id").alias("shipments"))
    )
    w = Window.partitionBy("hub_city").orderBy(F.col("shipments").desc(), F.col("destination_pincode").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def weight_outliers(star: Star, threshold: float = 10.0) -> DataFrame:
    """Facts whose weight is more than ``threshold`` MADs from the partner's median."""
    f = star.fact.where(F.col("weight_kg").isNotNull()).join(_partners(star), "partner_id")
    med = median_discrete(f, ["partner_name"], "weight_kg", "_m")
    dev = f.join(maybe_broadcast(med), "partner_name").withColumn("_dev", F.abs(F.col("weight_kg") - F.col("_m")))
    mad = median_discrete(dev, ["partner_name"], "_dev", "_mad")
    scored = dev.join(maybe_broadcast(mad), "partner_name").where(F.col("_mad") > 0).withColumn(
        "score", (F.col("_dev") / F.col("_mad")).cast("double")
    )
    return scored.where(F.col("score") > threshold).select(
        "shipment_id", "event_time", "status", "partner_name", "weight_kg", "score"
    )


def distinct_shipments_approx(star: Star, rsd: float = 0.01) -> DataFrame:
    """Facts and an HyperLogLog++ estimate of distinct shipments per hub and date."""
    return _hub_day(star).agg(
        F.count(F.lit(1)).alias("facts"), F.approx_count_distinct("shipment_id", rsd).alias("approx_shipments")
    )


def pincode_heavy_hitters(star: Star, share: float = 0.005) -> DataFrame:
    """Destination codes with at least ``share`` of delivered events.

    Counts are combined map-side per code, so the pass is a single aggregation
    whose output is bounded by the number of postal codes.
    """
    d = star.fact.where((F.col("status") == "DELIVERED") & F.col("destination_pincode").isNotNull())
    counts = d.groupBy("destination_pincode").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("_n"))
    return counts.join(F.broadcast(total), F.col("est_count") >= F.lit(share) * F.col("_n")).drop("_n")


def facts_with_hub_history(star: Star, versions: DataFrame, regions: DataFrame) -> DataFrame:
    """Every fact with the city its hub had on the event's date, its present city and its region.

    ``versions`` and ``regions`` hold the hub's history and present region by ``hub_code`` and ``hub_id``.
    Cities are looked up once per hub and date, so a fact meets one row.
    """
    hubs = star.dim_hub.select("hub_id", "hub_code", F.col("hub_city").alias("current_city"))
    hubs = hubs.join(regions.select("hub_id", "region"), "hub_id", "left")
    days = star.fact.select("hub_id", "date_key").distinct().join(hubs, "hub_id")
    cities = valid_at(days, versions.select("hub_code", "hub_city", F.col("valid_from").alias("version_from")), "hub_code", "date_key", "version_from")
    known = maybe_broadcast(days.join(cities, ["hub_code", "date_key"], "left"))
    return star.fact.join(known, ["hub_id", "date_key"], "left").select(
        "shipment_id", "event_time", "status", "hub_code", "hub_city", "version_from", "current_city", "region"
    )


def delivery_survival(star: Star) -> DataFrame:
    """Kaplan-Meier estimate per partner: the share of parcels still undelivered a number of hours after pickup.

    Parcels not delivered yet count as long as they have been watched, up to the newest fact.
    Parcels are first counted per partner and hour, so the running sums and products go over hours, never over parcels.
    """
    at = lambda status, value: F.min(F.when(F.col("status") == status, value))
    parcels = star.fact.groupBy("shipment_id").agg(
        at("PICKED_UP", F.struct("event_time", "partner_id")).alias("pickup"), at("DELIVERED", F.col("event_time")).alias("delivered_at")
    ).where("pickup IS NOT NULL")
    newest = star.fact.agg(F.max("event_time")).first()[0]
    until = F.coalesce("delivered_at", F.lit(newest).cast("timestamp_ntz"))
    waited = F.timestamp_diff("MICROSECOND", F.col("pickup.event_time"), until)
    counts = parcels.where(waited >= 0).groupBy("pickup.partner_id", int_div(waited, F.lit(3_600_000_000)).alias("hour")).agg(
        F.count("*").alias("parcels"), F.count("delivered_at").alias("delivered")
    )
    by_hour = Window.partitionBy("partner_id").orderBy("hour")
    still = F.sum("parcels").over(by_hour.rowsBetween(0, Window.unboundedFollowing))
    rows = counts.withColumn("at_risk", still).where("delivered > 0")
    share = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_hour.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("undelivered_share", share).join(_partners(star), "partner_id").select(
        "partner_name", "hour", "at_risk", "delivered", "undelivered_share"
    )
