"""Runnable jobs: each takes a session and the folder holding the input tables.

Input tables: ``scan_events`` (landed raw rows with their landing day, file
and line), ``landing_lines`` (raw text of a partner feed's files),
``hub_master``, and the warehouse's stored ``warehouse_hubs`` and
``warehouse_partners``.  Jobs that write use fresh folders under the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.operators import audits, checks, defects, dimensions, facts, graph
from parcelmart.operators.dedupe import repeated_keys
from parcelmart.operators.enrich import enrich
from parcelmart.operators.typos import typo_pairs
from parcelmart.operators.quality import quarantined_rows, valid_rows
from parcelmart.plans import derived, pipeline, reports, sql_reports, upkeep
from parcelmart.plans.ingest import Zones, daily_ingest as run_daily_ingest
from parcelmart.plans.star import Warehouse
from parcelmart.plans.transform import kept_rows, read_processed, transform_day as run_transform_day
from parcelmart.plans.transform import transform_range as run_transform_range
from parcelmart.schemas import EVENT_FIELDS, PROCESSED_COLUMNS, RAW_COLUMNS, TEXT_KEY
from parcelmart.session import ensure_utc, new_work_dir
from parcelmart.sources import archive, landing
from parcelmart.sources.tables import read_table
from parcelmart.sources.zones import read_zone


def _raw(spark, input_dir) -> DataFrame:
    ensure_utc(spark)
    return pipeline.raw_events(spark, input_dir)


def first_landing_day(raw: DataFrame) -> dt.date:
    return raw.agg(F.min("landing_date")).first()[0]


def landing_span(raw: DataFrame) -> tuple[dt.date, dt.date]:
    row = raw.agg(F.min("landing_date"), F.max("landing_date")).first()
    return row[0], row[1]


# ------------------------------------------------------------- quality and keys
def validate_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    return valid_rows(_raw(spark, input_dir)).select(*RAW_COLUMNS)


def quarantine_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    return quarantined_rows(_raw(spark, input_dir)).select("source_file", "line_no", "quarantine_reason")


def dedupe_keep_first(spark: SparkSession, input_dir: str) -> DataFrame:
    return kept_rows(valid_rows(_raw(spark, input_dir))).select(*RAW_COLUMNS)


def enrich_events(spark: SparkSession, input_dir: str) -> DataFrame:
    kept = kept_rows(valid_rows(_raw(spark, input_dir)))
    return enrich(kept).select("source_file", "line_no", "event_time", "event_date", "event_hour", "is_delayed")


def raw_duplicate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return repeated_keys(valid_rows(_raw(spark, input_dir)), ("landing_date", *TEXT_KEY))


def quarantine_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.quarantine_summary(_raw(spark, input_dir))


def name_variant_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.name_variants(_raw(spark, input_dir))


def name_typos(spark: SparkSession, input_dir: str) -> DataFrame:
    """City and partner names that one slip of the keyboard turns into each other."""
    return typo_pairs(_raw(spark, input_dir), ("hub_city", "delivery_partner"))


def inject_defects(spark: SparkSession, input_dir: str) -> DataFrame:
    return defects.inject_defects(_raw(spark, input_dir), "weight_kg", 0.05, -1.0, seed=7).select(*RAW_COLUMNS)


def inject_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    return defects.inject_duplicates(_raw(spark, input_dir), 0.02, seed=11).select(*RAW_COLUMNS)


def hub_city_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    return dimensions.hub_city_conflicts(pipeline.processed(spark, input_dir))


def late_event_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.late_event_report(pipeline.processed(spark, input_dir))


def uuid_canonical_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.typed_key_collisions(pipeline.processed(spark, input_dir))


def run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    raw = _raw(spark, input_dir)
    return audits.run_metrics(raw, pipeline.processed(spark, input_dir))


def trace_raw_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every landed row, whether it was loaded, and if not why, with the fact that holds its event."""
    return audits.trace_rows(_raw(spark, input_dir), _star(spark, input_dir).fact)


# ------------------------------------------------------------- the loaded star
def _star(spark, input_dir):
    return pipeline.loaded_star(spark, input_dir)


def dim_hub_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    return _star(spark, input_dir).dim_hub


def dim_partner_insert(spark: SparkSession, input_dir: str) -> DataFrame:
    return _star(spark, input_dir).dim_partner


def dim_date_build(spark: SparkSession, input_dir: str) -> DataFrame:
    return _star(spark, input_dir).dim_date


def load_range(spark: SparkSession, input_dir: str) -> DataFrame:
    return _star(spark, input_dir).fact


def fact_load(spark: SparkSession, input_dir: str) -> DataFrame:
    return _star(spark, input_dir).fact


def fact_projection(spark: SparkSession, input_dir: str) -> DataFrame:
    star = _star(spark, input_dir)
    resolved = facts.resolve_dim_keys(pipeline.processed(spark, input_dir), star.dim_hub, star.dim_partner)
    return facts.project_facts(resolved).drop("landing_date", "source_file", "line_no")


def resolve_dim_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    star = _star(spark, input_dir)
    resolved = facts.resolve_dim_keys(pipeline.processed(spark, input_dir), star.dim_hub, star.dim_partner)
    return resolved.select("source_file", "line_no", "hub_id", "partner_id")


def check_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rule violations in the rows a load of every landing day would write (nothing is written)."""
    processed = pipeline.processed(spark, input_dir)
    wh = pipeline.new_warehouse(spark, input_dir, "check-star")
    hub, new_partners, new_dates = wh.plan_dimensions(processed)
    partners = wh.dim_partner().unionByName(new_partners)
    dates = wh.dim_date().unionByName(new_dates)
    return checks.column_violations(processed, hub, partners, dates)


def check_unique(spark: SparkSession, input_dir: str) -> DataFrame:
    s = _star(spark, input_dir)
    return checks.duplicate_key_values(s.dim_hub, s.dim_partner, s.dim_date, s.fact)


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    s = _star(spark, input_dir)
    return checks.orphan_references(s.dim_hub, s.dim_partner, s.dim_date, s.fact)


def dim_hub_scd2(spark: SparkSession, input_dir: str) -> DataFrame:
    stored = read_table(spark, input_dir, "warehouse_hubs").select(
        F.col("hub_id").cast("int"), "hub_code", "hub_city", "region", "valid_from", "valid_to", "is_current"
    )
    return dimensions.hub_versions_scd2(stored, pipeline.processed(spark, input_dir))


def dim_hub_region(spark: SparkSession, input_dir: str) -> DataFrame:
    return dimensions.hub_regions(_star(spark, input_dir).dim_hub, read_table(spark, input_dir, "hub_master"))


def fact_hub_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every fact with the city that its hub had on the event's date."""
    return reports.facts_with_hub_history(_star(spark, input_dir), dim_hub_scd2(spark, input_dir), dim_hub_region(spark, input_dir))


def delivery_survival_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per partner, the share of parcels still undelivered so many hours after pickup."""
    return reports.delivery_survival(_star(spark, input_dir))


def hub_daily_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_daily_counts(_star(spark, input_dir))


def top_delayed_hubs(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_delayed_hubs(_star(spark, input_dir))


def hub_weight_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_weight_rank(_star(spark, input_dir))


def running_delivered(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.running_delivered(_star(spark, input_dir))


def delay_rate_change(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.delay_rate_change(_star(spark, input_dir))


def partner_top_n(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.partner_top_n(_star(spark, input_dir))


def duplicate_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.duplicate_events(_star(spark, input_dir))


def hourly_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hourly_volume(_star(spark, input_dir))


def hub_stratified_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_stratified_sample(_star(spark, input_dir), n=50, seed=17)


def weekly_region_volume(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.weekly_region_volume(_star(spark, input_dir), read_table(spark, input_dir, "hub_master"))


def hub_capacity_utilization(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_capacity_utilization(_star(spark, input_dir), read_table(spark, input_dir, "hub_master"))


def shipment_lifecycle(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.shipment_lifecycle(_star(spark, input_dir))


def shipment_current_status(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.shipment_current_status(_star(spark, input_dir))


def transit_time_by_partner(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.transit_time_by_partner(_star(spark, input_dir))


def delivery_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.delivery_time_quantiles(_star(spark, input_dir))


def stuck_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.stuck_shipments(_star(spark, input_dir), hours=72.0)


def partner_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.partner_scorecard(_star(spark, input_dir))


def hub_partner_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_partner_rollup(_star(spark, input_dir))


def hub_transfer_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_transfer_flows(_star(spark, input_dir))


def hub_scan_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hub pairs with scans of one shipment over 48 hours apart; the gaps themselves are written as a table."""
    return reports.hub_scan_gaps(_star(spark, input_dir), new_work_dir(spark, "scan-gaps"))


def shipment_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """One tracking document per shipment, stored sorted by shipment id."""
    return reports.shipment_timeline(_star(spark, input_dir), new_work_dir(spark, "timelines"))


def hub_open_parcels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Undelivered parcels per hub at the end of every day of the landing period."""
    return reports.hub_open_parcels(_star(spark, input_dir), *landing_span(_raw(spark, input_dir)))


def hub_dwell_time(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hub_dwell_time(_star(spark, input_dir))


def partner_status_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.partner_status_funnel(_star(spark, input_dir))


def top_destination_pincodes(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_destination_pincodes(_star(spark, input_dir))


def weight_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.weight_outliers(_star(spark, input_dir))


def distinct_shipments_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.distinct_shipments_approx(_star(spark, input_dir))


def pincode_heavy_hitters(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.pincode_heavy_hitters(_star(spark, input_dir))


def hub_network_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    flows = reports.hub_transfer_flows(_star(spark, input_dir))
    edges = flows.select(F.col("from_hub_id").alias("src"), F.col("to_hub_id").alias("dst"), F.col("movements").alias("weight"))
    return graph.pagerank(edges).select(F.col("node").cast("int").alias("hub_id"), "rank")


def hub_reachability(spark: SparkSession, input_dir: str) -> DataFrame:
    flows = reports.hub_transfer_flows(_star(spark, input_dir))
    edges = flows.select(F.col("from_hub_id").alias("src"), F.col("to_hub_id").alias("dst"))
    return graph.shortest_hops(edges).select(
        F.col("src").cast("int").alias("from_hub_id"), F.col("dst").cast("int").alias("to_hub_id"),
        F.col("hops").cast("int").alias("hops"),
    )


def sql_over_star(spark: SparkSession, input_dir: str) -> DataFrame:
    return sql_reports.compare_with_dataframes(spark, _star(spark, input_dir))


# ------------------------------------------------------------- zones and reloads
def _landed(spark, input_dir) -> tuple[DataFrame, str]:
    raw = _raw(spark, input_dir)
    root = new_work_dir(spark, "landing")
    landing.land_events(raw, root)
    return raw, root


def land_raw_events(spark: SparkSession, input_dir: str) -> DataFrame:
    _, root = _landed(spark, input_dir)
    events = landing.with_arrival_rank(landing.read_landed_range(spark, root))
    return events.select(*EVENT_FIELDS, "landing_date", "arrival_rank")


def day_partition_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, root = _landed(spark, input_dir)
    day = first_landing_day(raw)
    events = landing.with_arrival_rank(landing.read_landed_day(spark, root, day))
    return events.select(*EVENT_FIELDS, "landing_date", "arrival_rank")


def transform_day(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, root = _landed(spark, input_dir)
    day = first_landing_day(raw)
    out, bad = new_work_dir(spark, "processed"), new_work_dir(spark, "quarantine")
    run_transform_day(spark, root, out, bad, day)
    return read_processed(spark, out).select(*PROCESSED_COLUMNS)


def transform_range(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, root = _landed(spark, input_dir)
    first, last = landing_span(raw)
    out, bad = new_work_dir(spark, "processed"), new_work_dir(spark, "quarantine")
    run_transform_range(spark, root, out, bad, first, last)
    return read_processed(spark, out).select(*PROCESSED_COLUMNS, "landing_date")


def processed_overwrite(spark: SparkSession, input_dir: str) -> DataFrame:
    """Transform all days, then each day again on its own."""
    raw, root = _landed(spark, input_dir)
    first, last = landing_span(raw)
    out, bad = new_work_dir(spark, "processed"), new_work_dir(spark, "quarantine")
    run_transform_range(spark, root, out, bad, first, last)
    for (day,) in raw.select("landing_date").distinct().orderBy("landing_date").collect():
        run_transform_day(spark, root, out, bad, day)
    return read_processed(spark, out).select(*PROCESSED_COLUMNS, "landing_date")


def quarantine_sink(spark: SparkSession, input_dir: str) -> DataFrame:
    raw, root = _landed(spark, input_dir)
    first, last = landing_span(raw)
    out, bad = new_work_dir(spark, "processed"), new_work_dir(spark, "quarantine")
    run_transform_range(spark, root, out, bad, first, last)
    run_transform_range(spark, root, out, bad, first, last)
    return read_zone(spark, bad).select(*EVENT_FIELDS, "quarantine_reason", "landing_date")


def daily_ingest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land, transform and load every landing day; then run the whole job again."""
    raw = _raw(spark, input_dir)
    first, last = landing_span(raw)
    zones = Zones.under(new_work_dir(spark, "ingest"))
    wh = pipeline.new_warehouse(spark, input_dir, "ingest-star")
    run_daily_ingest(spark, raw, zones, wh, first, last)
    run_daily_ingest(spark, raw, zones, wh, first, last)
    return wh.fact()


def fact_load_replay(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.plans.ingest import replay_report

    wh = pipeline.new_warehouse(spark, input_dir, "replay-star")
    zone = new_work_dir(spark, "replay-processed")
    pipeline.processed_to_load(spark, input_dir).hint("rebalance", "landing_date").write.partitionBy("landing_date").parquet(zone)
    processed = spark.read.parquet(zone)
    wh.load(processed, reread=True)
    return replay_report(spark, wh, processed)


def surrogate_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.plans.ingest import id_stability

    wh = pipeline.new_warehouse(spark, input_dir, "ids-star")
    return id_stability(spark, wh, pipeline.processed_to_load(spark, input_dir), dt.date(2026, 4, 15))


def load_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the first landing day into the stored warehouse; return the facts it inserted."""
    from parcelmart.plans.ingest import load_one_day

    processed = pipeline.processed(spark, input_dir)
    first = first_landing_day(_raw(spark, input_dir))
    wh = pipeline.new_warehouse(spark, input_dir, "day-star")
    return load_one_day(wh, processed, first)


# ------------------------------------------------------------- upkeep of the warehouse
def _own_warehouse(spark: SparkSession, input_dir: str, label: str) -> Warehouse:
    """A loaded warehouse that the job may change."""
    wh = pipeline.new_warehouse(spark, input_dir, label)
    wh.load(pipeline.processed_to_load(spark, input_dir))
    return wh


def publish_star_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Name the loaded star's tables for other sessions, and list their columns from one of them."""
    wh = pipeline.loaded_warehouse(spark, input_dir)
    database = wh.root.rsplit("/", 1)[-1].replace("-", "_")
    wh.publish(database)
    return sql_reports.published_columns(spark, database)


def fact_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Order each date's facts by hub and status in few files; report the files before and after."""
    _raw(spark, input_dir)
    return upkeep.compact_facts(_own_warehouse(spark, input_dir, "compacted-star"))


def merge_name_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge hubs and partners spelt alike; return the facts with the members they now have."""
    _raw(spark, input_dir)
    wh = _own_warehouse(spark, input_dir, "merged-star")
    upkeep.merge_name_variants(wh, new_work_dir(spark, "merged-members"))
    return reports.named_facts(wh.star()).select(
        "shipment_id", "event_time", "status", "hub_id", "hub_code", "partner_id", "partner_name"
    )


def restate_day(spark: SparkSession, input_dir: str, day: dt.date = dt.date(2026, 4, 15)) -> DataFrame:
    """Correct a landing day in a loaded warehouse: every tenth line withdrawn, impossible weights emptied."""
    raw = _raw(spark, input_dir)
    zones = Zones.under(new_work_dir(spark, "restated"))
    wh = pipeline.new_warehouse(spark, input_dir, "restated-star")
    run_daily_ingest(spark, raw, zones, wh, *landing_span(raw))
    corrected = raw.where((F.col("landing_date") == F.lit(day)) & (F.col("line_no") % 10 != 0)).withColumn(
        "weight_kg", F.when(F.col("weight_kg") <= 0, F.lit(None)).otherwise(F.col("weight_kg"))
    )

    def land_and_transform():
        landing.land_events(corrected, zones.raw, [day])
        run_transform_day(spark, zones.raw, zones.processed, zones.quarantine, day)

    upkeep.restate_day(wh, zones.processed, day, land_and_transform, new_work_dir(spark, "restated-facts"))
    return reports.named_facts(wh.star()).select("event_id", *reports.NAMED_FACT_COLUMNS)


def hub_daily_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the landing days one by one, refreshing a stored summary per hub and date after each."""
    _raw(spark, input_dir)
    wh = pipeline.new_warehouse(spark, input_dir, "refreshed-star")
    zone = new_work_dir(spark, "refresh-processed")
    pipeline.processed_to_load(spark, input_dir).hint("rebalance", "landing_date").write.partitionBy("landing_date").parquet(zone)
    processed = spark.read.parquet(zone)
    summary = upkeep.HubDailySummary(wh, new_work_dir(spark, "hub-daily"))
    for (day,) in processed.select("landing_date").distinct().orderBy("landing_date").collect():
        rows = processed.where(F.col("landing_date") == F.lit(day))
        summary.refresh(day, wh.load(rows, reread=True).dates)
    return summary.rows()


def distinct_shipments_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimated shipments of each hub in the 7 and 28 days up to each date, from stored sketches."""
    sketches = derived.ShipmentSketches(pipeline.loaded_warehouse(spark, input_dir), new_work_dir(spark, "shipment-sketches"))
    sketches.refresh()
    return sketches.trailing()


def fact_by_shipment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store the facts a second time grouped by shipment; return the size of each group."""
    wh = pipeline.loaded_warehouse(spark, input_dir)
    copy = derived.FactsByShipment(wh, wh.root.rsplit("/", 1)[-1].replace("-", "_") + "_by_shipment")
    copy.add_new()
    return copy.group_sizes()


# ------------------------------------------------------------- partner feed text
def raw_archive(spark: SparkSession, input_dir: str) -> DataFrame:
    """Archive the feed's events with all their fields; report each field's types and when they occur."""
    root = new_work_dir(spark, "raw-archive")
    archive.archive_lines(read_table(spark, input_dir, "landing_lines"), root)
    return archive.field_types(archive.read_archive(spark, root))


def landing_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.operators import feed

    return feed.file_audit(read_table(spark, input_dir, "landing_lines"))


def raw_field_inventory(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.operators import feed

    return feed.field_inventory(read_table(spark, input_dir, "landing_lines"))


# ------------------------------------------------------------- models
def status_path_mining(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sequences of statuses that at least one shipment in a hundred goes through."""
    from parcelmart.operators import paths

    return paths.frequent_patterns(_star(spark, input_dir).fact, new_work_dir(spark, "shipment-paths"))


MODEL_SPLIT = dt.datetime(2026, 5, 1)


def delivery_eta_model(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.operators import models

    return models.eta_model(_star(spark, input_dir), MODEL_SPLIT)


def delay_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.operators import models

    return models.delay_risk_model(_star(spark, input_dir), read_table(spark, input_dir, "hub_master"), MODEL_SPLIT)


def hub_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    from parcelmart.operators import models

    return models.volume_forecast(
        _star(spark, input_dir), dt.date(2026, 3, 2), dt.date(2026, 5, 17), dt.date(2026, 5, 31)
    )


def partner_late_landing(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.partner_late_landing(pipeline.processed(spark, input_dir))
