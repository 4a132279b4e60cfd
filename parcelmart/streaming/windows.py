"""Event-time windows over the processed zone, read as a stream.

Run a query once after each landing day's transform (``run_day``), so that a day is one
micro-batch.  Before the next day, Spark moves the watermark to the newest event time seen
minus the allowed delay, drops what arrives older than that, and emits each window once,
when the watermark passes its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart.functions.times import hours_between
from parcelmart.session import path_exists
from parcelmart.sources.landing import day_folder

PROCESSED_FIELDS = (
    "shipment_id string, status string, delivery_partner string, hub_code string, event_time timestamp_ntz, is_delayed boolean, source_file string, line_no int, "
    "year string, month string, day string"
)
# Spark drops rows at the watermark too; an event exactly 48 hours old still counts.
DELAY = "48 hours 1 millisecond"


def processed_stream(spark: SparkSession, processed_root: str) -> DataFrame:
    """Rows of the processed zone as their landing days appear."""
    rows = spark.readStream.schema(T.StructType.fromDDL(PROCESSED_FIELDS)).parquet(processed_root)
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return rows.withColumn("landing_date", day).drop("year", "month", "day")


def on_time(rows: DataFrame, delay: str = DELAY) -> DataFrame:
    """Rows no older than the watermark, each line once, with their time ``at``.

    A window count alone would also take late rows whose window is still open; removing
    repeated lines by their time tests each row against the watermark.
    """
    timed = rows.withColumn("at", F.col("event_time").cast("timestamp")).withWatermark("at", delay)
    return timed.dropDuplicates(["landing_date", "source_file", "line_no", "at"]).where("hub_code IS NOT NULL")


def _start(window: str) -> Column:
    return F.col(f"{window}.start").cast("timestamp_ntz").alias("window_start")


def hub_hour_counts(rows: DataFrame) -> DataFrame:
    """Events per hub code in tumbling windows of one hour."""
    counts = on_time(rows).groupBy("hub_code", F.window("at", "1 hour")).agg(F.count("*").alias("event_count"))
    return counts.select("hub_code", _start("window"), F.col("window.end").cast("timestamp_ntz").alias("window_end"), "event_count")


def hub_delay_alerts(rows: DataFrame, min_events: int = 50, min_share: float = 0.20) -> DataFrame:
    """Six-hour windows, one starting each hour, in which a hub's share of delayed events is high."""
    counts = on_time(rows).groupBy("hub_code", F.window("at", "6 hours", "1 hour")).agg(
        F.count("*").alias("events"), F.count_if("is_delayed").alias("delayed")
    )
    share = F.col("delayed").cast("double") / F.col("events")
    return counts.where((F.col("events") >= min_events) & (share >= min_share)).select(
        "hub_code", _start("window"), "events", "delayed", share.alias("delayed_share")
    )


def run_day(results: DataFrame, out: str, checkpoint: str) -> None:
    """Process what has arrived since the last run, append closed windows to ``out``, then stop."""
    results.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start(out).awaitTermination()


def end_feed(spark: SparkSession, processed_root: str, after: dt.date) -> None:
    """Let the next run emit the windows still open, when no landing day follows ``after``.

    A row without a hub, a year later, moves the watermark past all of them; it is not counted.
    """
    day = after + dt.timedelta(days=366)
    row = [(None, dt.datetime(day.year, day.month, day.day), None, "end", 1)]
    schema = "hub_code string, event_time timestamp_ntz, is_delayed boolean, source_file string, line_no int"
    spark.createDataFrame(row, schema).coalesce(1).write.mode("overwrite").parquet(day_folder(processed_root, day))


class LateArrivals:
    """``foreachBatch``-style handler that counts a landing day's rows too late for the window jobs.

    Each micro-batch holds one landing day and writes one row to its own folder, so a
    replayed batch replaces what it wrote.  A row is late if it is older than the newest event
    of all earlier days by more than the allowed delay.
    """

    SCHEMA = "landing_date date, processed_rows bigint, late_rows bigint, oldest timestamp_ntz, newest timestamp_ntz, newest_before timestamp_ntz"

    def __init__(self, spark: SparkSession, root: str, delay_hours: int = 48):
        self.spark, self.root, self.delay = spark, root.rstrip("/"), dt.timedelta(hours=delay_hours)

    def _days(self) -> DataFrame:
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.SCHEMA + ", batch_id int")
        return self.spark.read.schema(self.SCHEMA + ", batch_id int").parquet(self.root)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        newest_before = self._days().where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        watermark = F.lit(newest_before - self.delay if newest_before else None).cast("timestamp_ntz")
        rows.groupBy("landing_date").agg(
            F.count("*").alias("processed_rows"), F.count_if(F.col("event_time") < watermark).alias("late_rows"),
            F.min("event_time").alias("oldest"), F.max("event_time").alias("newest"),
        ).withColumn("newest_before", F.lit(newest_before).cast("timestamp_ntz")).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/batch_id={batch_id}"
        )

    def report(self) -> DataFrame:
        """Per landing day its watermark, rows, late rows, and the shortest delay that would have kept all of them."""
        late_by = hours_between("newest_before", "oldest")
        return self._days().select(
            "landing_date",
            (F.col("newest_before") - F.lit(self.delay)).alias("watermark"),
            "processed_rows",
            "late_rows",
            F.when(late_by.isNotNull(), F.greatest(late_by, F.lit(0.0))).alias("needed_delay_hours"),
        )
