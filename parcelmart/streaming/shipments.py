"""Alerts about single shipments, from the processed zone read as a stream.

As for the window jobs, run a query once after each landing day's transform
(``windows.run_day``), so that a day is one micro-batch.  Silent shipments come out the same
when several whole days make up one.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcelmart.functions.keys import canonical_uuid
from parcelmart.streaming.windows import DELAY

FINAL_STATUSES = ("DELIVERED", "RETURNED_TO_ORIGIN")
_FOLLOWED = ["shipment_id", "event_time", "status", "hub_code", "since", "reported", "ended"]

ALERT = "shipment_id string, last_event_time timestamp_ntz, alert_date date, last_status string, hub_code string"
# Shipments are followed in groups, as a call of Python for each shipment takes far longer than its work.
GROUPS = 256
# A group's shipments as a table: the latest scan, the landing day that brought it, and whether its silence was reported or the shipment has ended.
_STATE = "shipments binary"


# ------------------------------------------------------------- silent shipments
def silent_shipments(rows: DataFrame, hours: int = 72) -> DataFrame:
    """One alert per silence: an undelivered shipment whose latest scan is over ``hours`` before the end of a day.

    A day ends the silence of shipments it has scans of, and the watermark, which follows the landing
    days, wakes all others when their time is up.  So late scans count like any other, and
    the state, which holds one scan per shipment, is all that a restart needs.
    """
    scans = rows.where("shipment_id IS NOT NULL AND event_time IS NOT NULL").select(
        canonical_uuid("shipment_id").alias("shipment_id"), "event_time", "status", "hub_code", "landing_date", "source_file", "line_no",
        F.date_add("landing_date", 1).cast("timestamp").alias("day_end"),
    )
    grouped = scans.withColumn("group", F.pmod(F.xxhash64("shipment_id"), F.lit(GROUPS)))
    return (
        grouped.withWatermark("day_end", "0 seconds").groupBy("group")
        .applyInPandasWithState(_follow(pd.Timedelta(hours=hours)), ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    )


def _follow(limit: pd.Timedelta):
    """What is done with a group; its steps are nested here so that they reach executors that lack this library."""
    def latest_by_day(scans: pd.DataFrame) -> pd.DataFrame:
        """Each shipment's latest scan of a landing day; of scans at one time, the greatest status and then the first arrival."""
        scans = scans.assign(since=pd.to_datetime(scans.landing_date), ended=scans.status.isin(FINAL_STATUSES))
        scans = scans.sort_values(["source_file", "line_no"], ascending=False)
        scans = scans.sort_values(["shipment_id", "since", "event_time", "status"], na_position="first")
        scans["ended"] = scans.groupby(["shipment_id", "since"]).ended.transform("any")
        return scans.drop_duplicates(["shipment_id", "since"], keep="last").assign(reported=False)[_FOLLOWED]

    def after(known: pd.DataFrame | None, scans: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
        """The shipments after new scans, and those whose silence was ended by one of these scans before it was reported."""
        steps = latest_by_day(scans).assign(day=lambda new: new.since)
        if known is not None:
            steps = pd.concat([known.assign(day=known.since), steps])
        steps = steps.sort_values("shipment_id", kind="stable", ignore_index=True)  # what was known first, then day by day
        of_shipment = steps.groupby("shipment_id")
        latest = of_shipment.event_time.cummax()
        newer = ~steps.shipment_id.duplicated() | (latest > latest.shift())
        silence = newer.cumsum()
        # A scan at the same time as the latest one takes its place if its status is greater.
        rank = steps.status.rank(method="dense").fillna(0).where(steps.event_time == latest, -1)
        best = rank.groupby(silence).cummax()
        shown = pd.Series(steps.index, steps.index).where(newer | (best > best.shift())).ffill().astype(int)
        now = steps.loc[shown, ["status", "hub_code"]].set_axis(steps.index).assign(
            shipment_id=steps.shipment_id, event_time=latest, since=steps.since.where(newer).ffill(), ended=of_shipment.ended.cummax(),
            reported=steps.reported.groupby(silence).cummax(),
        )
        missed = ~now.ended & ~now.reported & (alert_day(now) < of_shipment.day.shift(-1))
        now["reported"] |= missed.groupby(silence).cummax()
        return now[~now.shipment_id.duplicated(keep="last")][_FOLLOWED], now[missed & ~silence.where(missed).duplicated()]

    def alert_day(shipments: pd.DataFrame) -> pd.Series:
        """The first day whose end is more than the limit after the latest scan, once that was known."""
        day = (shipments.event_time + limit).dt.normalize()
        return day.where(day > shipments.since, shipments.since)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        shipments = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else None
        watermark = max(state.getCurrentWatermarkMs(), 0)
        if state.hasTimedOut:
            silent = ~shipments.ended & ~shipments.reported & (shipments.event_time + limit < pd.Timestamp(watermark, unit="ms"))
            alerts = shipments[silent]
            shipments["reported"] |= silent
        else:
            shipments, alerts = after(shipments, pd.concat(batches))
        stored = io.BytesIO()
        shipments.reset_index(drop=True).to_feather(stored)
        state.update((stored.getvalue(),))
        waiting = shipments.event_time[~shipments.ended & ~shipments.reported]
        if len(waiting):
            due = (waiting.min() + limit - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)
            state.setTimeoutTimestamp(max(int(due), watermark + 1))
        if len(alerts):
            yield pd.DataFrame({
                "shipment_id": alerts.shipment_id, "last_event_time": alerts.event_time, "alert_date": alert_day(alerts).dt.date,
                "last_status": alerts.status, "hub_code": alerts.hub_code,
            })

    return run


# ------------------------------------------------------------- late deliveries
def late_deliveries(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Parcels that went out for delivery and were not delivered within ``hours``, each once.

    Both sides forget a scan when the watermark shows that no partner can come any more; that is also
    when a parcel without a delivery is given out.  Scans older than the watermark are dropped.
    """
    timed = rows.select(
        canonical_uuid("shipment_id").alias("shipment_id"), "event_time", "status", "hub_code", "delivery_partner",
        F.struct("landing_date", "source_file", "line_no").alias("arrival"), F.col("event_time").cast("timestamp").alias("at"),
    ).withWatermark("at", DELAY)
    # All scans move the watermark.  A filter on the status alone would run before it; one that needs the time does not.
    status = F.when(F.col("at").isNotNull(), F.col("status"))
    first = F.min(F.struct("arrival", "hub_code", "delivery_partner")).alias("scan")
    out = timed.where(status == "OUT_FOR_DELIVERY").groupBy("shipment_id", F.window("at", "1 microsecond").alias("moment")).agg(first)
    out = out.select("shipment_id", F.window_time("moment").alias("out_at"), "scan.hub_code", "scan.delivery_partner")
    delivered = timed.where(status == "DELIVERED").select(F.col("shipment_id").alias("delivered_id"), F.col("at").alias("delivered_at"))
    within = F.expr(f"shipment_id = delivered_id AND delivered_at >= out_at AND delivered_at <= out_at + INTERVAL {hours} HOURS")
    return out.join(delivered, within, "left_outer").where("delivered_id IS NULL").select(
        "shipment_id", F.col("out_at").cast("timestamp_ntz").alias("out_at"), "hub_code", "delivery_partner"
    )
