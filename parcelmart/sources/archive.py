"""The feed's raw events kept whole: every field, known or not, by landing day.

An event is stored as a ``VARIANT``, so fields may appear, nest or change their type
without a change of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelmart.operators.feed import is_event_file, is_json_object
from parcelmart.sources.lines import BLANK
from parcelmart.sources.zones import write_days

SCHEMA = "file_name string, line_no int, event variant, text string, year string, month string, day string"
# Numbers of over 38 digits or with an exponent: a VARIANT keeps them as doubles only.
_INEXACT = r"[:\[,]\s*-?(\d[\d.]{38}|[\d.]+[eE])"
_REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def archive_lines(lines: DataFrame, root: str, days=None) -> None:
    """Store the lines of ``.json`` files that are one JSON object, replacing the landing days they are from.

    ``days`` are cleared where they bring no such line.  Of a name repeated within an object, the
    last value counts.  ``text`` keeps the line as it came where a ``VARIANT`` would not hold it exactly.
    """
    spark = lines.sparkSession
    events = lines.where(is_event_file() & ~F.col("line").rlike(BLANK) & is_json_object())
    event = F.try_parse_json("line")
    stored = events.select(
        "landing_date", "file_name", F.col("line_no").cast("int").alias("line_no"), event.alias("event"),
        F.when(event.isNull() | F.col("line").rlike(_INEXACT), F.col("line")).alias("text"),
    )
    before = spark.conf.get(_REPEATED_NAMES)
    spark.conf.set(_REPEATED_NAMES, "true")
    try:
        write_days(stored, root, days)
    finally:
        spark.conf.set(_REPEATED_NAMES, before)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """``landing_date``, ``file_name``, ``line_no``, ``event`` and ``text`` of every archived line."""
    day = F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"))
    return spark.read.schema(SCHEMA).parquet(root).select(day.alias("landing_date"), "file_name", "line_no", "event", "text")


def archived_text() -> Column:
    """An archived line as JSON text again."""
    return F.coalesce("text", F.to_json("event"))


def _fields(value: Column) -> Column:
    """The fields of an object as an array of (``key``, ``value``)."""
    return F.map_entries(value.cast("map<string,variant>"))


def _json_type(value: Column) -> Column:
    kind = F.regexp_extract(F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "^[A-Z]+", 0)
    names = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
    return F.coalesce(F.create_map(*(F.lit(x) for pair in names.items() for x in pair))[kind], F.lit("number"))


def _inner_fields(fields: Column) -> Column:
    """The fields one level further in, named from the outside in."""
    def named(outer: Column) -> Column:
        return F.transform(_fields(outer["value"]), lambda f: F.struct(F.concat(outer["key"], F.lit("."), f["key"]).alias("key"), f["value"].alias("value")))

    return F.flatten(F.transform(F.filter(fields, lambda f: _json_type(f["value"]) == "object"), named))


def field_types(archive: DataFrame) -> DataFrame:
    """Per field, also of nested objects, and JSON type: its lines, first and last landing day, and whether its type changes.

    Each line is opened where it lies, level by level; only counts are shuffled.
    """
    levels = [_fields(F.col("event"))]
    while not archive.where(F.size(inner := _inner_fields(levels[-1])) > 0).isEmpty():
        levels.append(inner)
    seen = [F.transform(level, lambda f: F.struct(f["key"].alias("field"), _json_type(f["value"]).alias("json_type"))) for level in levels]
    found = archive.where("event IS NOT NULL").select("landing_date", F.explode(F.array_distinct(F.concat(*seen))).alias("seen"))
    counts = found.groupBy("seen.field", "seen.json_type").agg(
        F.count("*").alias("lines"), F.min("landing_date").alias("first_day"), F.max("landing_date").alias("last_day")
    )
    types = F.count(F.when(F.col("json_type") != "null", 1)).over(Window.partitionBy("field"))
    return counts.withColumn("type_changes", types > 1)
