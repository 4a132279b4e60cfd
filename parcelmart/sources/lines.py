"""Text lines of landed files, with their exact 1-based line numbers.

Spark's text reader gives no line numbers.  Each file split is read in order,
so a row's position inside its split is its ``monotonically_increasing_id``
minus the smallest id of that split; a split's first line number is the count
of lines in the file's earlier splits.  The per-split counts form a small
table (one row per split), so the whole computation stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelmart.schemas import EVENT_FIELDS, RAW_SCHEMA
from parcelmart.session import maybe_broadcast

BLANK = r"(?U)^\s*$"


def with_file_metadata(text: DataFrame) -> DataFrame:
    """Text rows (``value``) with the file path, name and split start of each line."""
    return text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        *[c for c in ("year", "month", "day") if c in text.columns],
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add the 1-based ``line_no`` of each line in its file (see the module doc).

    ``lines`` must come straight from a file scan (no shuffle in between), with
    ``file_path`` and ``block_start`` as given by :func:`with_file_metadata`.
    """
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    numbered = raw.join(maybe_broadcast(splits.drop("_n")), ["file_path", "block_start"])
    return numbered.withColumn(
        "line_no", (F.col("_before") + F.col("_pos") - F.col("_first_pos") + 1).cast("int")
    ).drop("_before", "_pos", "_first_pos", "block_start")


def order_lines(lines: DataFrame) -> DataFrame:
    """Add a ``line_no`` that only rises from line to line of a file, without a second scan or a join.

    A split's rows count up from its first byte.  As a scan task holds at most one
    split's size in bytes, and a line has at least two, no split reaches the next.
    """
    in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return lines.withColumn("line_no", F.col("block_start") + in_task + 1).drop("block_start")


def read_lines(
    spark: SparkSession, paths, glob: str | None = None, base_path: str | None = None, where=None, exact: bool = True
) -> DataFrame:
    """Rows ``file_path, file_name, line_no, line`` for every line of the files.

    ``glob`` filters file names (e.g. ``*.json``), and ``where`` the folders by their
    partition columns.  Blank lines are kept so that numbering matches the file;
    callers drop them.  Without ``exact``, ``line_no`` gives only the lines' order.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if base_path:
        reader = reader.option("basePath", base_path)
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = reader.text(paths)
    lines = with_file_metadata(text if where is None else text.where(where))
    return number_lines(lines) if exact else order_lines(lines)


def non_blank(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("line").rlike(BLANK))


_CORRUPT = "_corrupt_record"
_FIELD = T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))
_OBJECTS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def is_one_object(line) -> F.Column:
    """True when the text is exactly one complete JSON object, white space around it aside.

    As the only element of an array, it leaves no room for a second one or for text
    after it, unless that text closes the array itself; as the only field of an
    object, it leaves no room for that.
    """
    elements = F.from_json(F.concat(F.lit("["), line, F.lit("]")), _OBJECTS)
    field = F.from_json(F.concat(F.lit('{"line":'), line, F.lit("}")), _FIELD)
    return F.coalesce((F.size(elements) == 1) & elements[0].isNotNull() & field["line"].isNotNull(), F.lit(False))


def parse_events(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Parse non-blank JSON lines with the event schema; fields match by name.

    Absent fields are null, unknown fields are dropped.  With ``strict`` a
    malformed line raises; otherwise ``malformed`` marks lines that are not one
    complete JSON object and their fields are null.
    """
    if strict:
        out = lines.withColumn("_e", F.from_json("line", RAW_SCHEMA, {"mode": "FAILFAST"}))
        # The filter references the whole parsed struct, so the parse (and its
        # failure on a malformed line) cannot be pruned away.
        ok = F.when(
            ~is_one_object(F.col("line")),
            F.raise_error(F.concat(F.lit("malformed JSON line in "), F.col("file_name"), F.lit(": "), F.col("line"))),
        ).otherwise(F.col("_e").isNotNull())
        return out.where(ok).select(
            *[c for c in lines.columns if c != "line"], *[F.col(f"_e.{f}").alias(f) for f in EVENT_FIELDS]
        )
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField(_CORRUPT, T.StringType())])
    parsed = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    out = lines.withColumn("_e", parsed)
    bad = F.col("_e").isNull() | F.col(f"_e.{_CORRUPT}").isNotNull() | ~is_one_object(F.col("line"))
    return out.select(
        *lines.columns,
        *[F.when(~bad, F.col(f"_e.{f}")).alias(f) for f in EVENT_FIELDS],
        bad.alias("malformed"),
    )
