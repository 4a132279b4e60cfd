"""The raw landing zone: JSON Lines files under ``year=YYYY/month=MM/day=DD``.

Writing keeps null fields as explicit ``null`` and keeps arrival order: rows are
range-partitioned and sorted by (landing day, source file, line), so reading a
day's files in name order, lines in order, gives the arrival order back.
Re-landing a day replaces only that day's folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.schemas import EVENT_FIELDS, RAW_SCHEMA
from parcelmart.session import maybe_broadcast, observed, path_exists
from parcelmart.sources.lines import non_blank, parse_events, read_lines


def day_folder(root: str, day: dt.date) -> str:
    """Zero-padded partition folder of a landing day."""
    return f"{root.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def partition_columns(date_col: str = "landing_date") -> dict:
    """Zero-padded text partition values of a date column."""
    d = F.col(date_col)
    return {
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MM"),
        "day": F.date_format(d, "dd"),
    }


def land_events(raw: DataFrame, root: str, days: Iterable[dt.date] = ()) -> None:
    """Write raw events (eight fields + arrival columns) as JSON Lines per landing day.

    ``days`` are those that were sent.  One that had landed before, and now has no rows, is
    left with an empty folder.
    """
    landed = Observation()
    order = ["year", "month", "day", "source_file", "line_no"]
    sent = raw.observe(landed, F.collect_set("landing_date").alias("days"))
    out = sent.withColumns(partition_columns()).repartitionByRange("landing_date", "source_file", "line_no")
    (
        out.sortWithinPartitions(*order)
        .select(*EVENT_FIELDS, "year", "month", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy("year", "month", "day")
        .json(root)
    )
    spark = raw.sparkSession
    for day in sorted(set(days) - set((observed(landed) or {}).get("days") or ())):
        if path_exists(spark, day_folder(root, day)):
            spark.createDataFrame([], RAW_SCHEMA).write.mode("overwrite").json(day_folder(root, day))


def _date_of_path() -> F.Column:
    return F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))


def read_day_lines(spark: SparkSession, root: str, day: dt.date, exact: bool = False) -> DataFrame:
    """Lines of one landing day's ``*.json`` files; a missing day is an error.

    Only with ``exact`` is ``line_no`` the line's number in its file; otherwise it gives their order.
    """
    folder = day_folder(root, day)
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"no landing partition for {day.isoformat()}: {folder}")
    return read_lines(spark, folder, glob="*.json", exact=exact).withColumn("landing_date", F.lit(day))


def read_range_lines(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None, exact: bool = False
) -> DataFrame:
    """Lines of the ``*.json`` files of every landing day in [first, last]; other days are not read.

    ``exact`` is as in :func:`read_day_lines`.
    """
    selected = F.lit(True)
    if first is not None:
        selected &= _date_of_path() >= F.lit(first)
    if last is not None:
        selected &= _date_of_path() <= F.lit(last)
    lines = read_lines(spark, root, glob="*.json", base_path=root, where=selected, exact=exact)
    return lines.withColumn("landing_date", _date_of_path()).drop("year", "month", "day")


def events_from_lines(lines: DataFrame) -> DataFrame:
    """Raw events from landed lines: blank lines skipped, malformed lines fail.

    ``source_file`` is the landed file's name; ``line_no`` orders its lines.
    """
    events = parse_events(non_blank(lines), strict=True)
    return events.select(*EVENT_FIELDS, "landing_date", F.col("file_name").alias("source_file"), "line_no")


def read_landed_day(spark: SparkSession, root: str, day: dt.date, exact: bool = False) -> DataFrame:
    return events_from_lines(read_day_lines(spark, root, day, exact))


def read_landed_range(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    return events_from_lines(read_range_lines(spark, root, first, last))


def with_arrival_rank(events: DataFrame) -> DataFrame:
    """Add ``arrival_rank``: 1-based position in (source_file, line_no) order within the day.

    Ranks inside a file come from a per-file window; each file's offset within
    its day comes from a small table of per-file counts, so no task holds a
    whole day.
    """
    per_file = events.groupBy("landing_date", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    w_day = Window.partitionBy("landing_date").orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.withColumn("_offset", F.coalesce(F.sum("_n").over(w_day), F.lit(0))).drop("_n")
    w_file = Window.partitionBy("landing_date", "source_file").orderBy("line_no")
    ranked = events.withColumn("_in_file", F.row_number().over(w_file))
    return ranked.join(maybe_broadcast(offsets), ["landing_date", "source_file"]).withColumn(
        "arrival_rank", (F.col("_offset") + F.col("_in_file")).cast("long")
    ).drop("_offset", "_in_file")
