"""Event-time parsing to UTC wall-clock time.

Event times arrive as ISO-8601 text with or without fractional seconds and with
no offset (meaning UTC), ``Z``, or ``+HH:MM``.  The result is the UTC wall-clock
time as ``timestamp_ntz``.  Spark's own ISO cast does the parsing; text
without an offset is read as UTC whatever the session time zone is.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A date and a time of day; a cast alone would fill in what is missing.
_DATE_AND_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}"
_OFFSET = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"


def _session_is_utc() -> bool:
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "GMT", "Z")


def try_parse_event_time(col) -> Column:
    """UTC wall time of an ISO-8601 string, or null when the text does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    c = F.when(c.rlike(_DATE_AND_TIME), c)
    if _session_is_utc():
        # the session reads offset-less text as UTC and renders instants in UTC
        return c.try_cast("timestamp").cast("timestamp_ntz")
    text = F.when(c.rlike(_OFFSET), c).otherwise(F.concat(c, F.lit("Z")))
    # microseconds since the epoch are zone-free; add them to the epoch's wall time
    micros = F.unix_micros(text.try_cast("timestamp"))
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def parse_event_time(col) -> Column:
    """Like :func:`try_parse_event_time` but raises on text that does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = try_parse_event_time(c)
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparsable event_time: "), c)).cast("timestamp_ntz"))
    )


def format_ntz(col) -> Column:
    """Text form yyyy-MM-dd HH:mm:ss.SSSSSS of a timestamp_ntz."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def hours_between(later, earlier) -> Column:
    """(later - earlier) in hours as a double, exact to the microsecond."""
    l = F.col(later) if isinstance(later, str) else later
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.timestamp_diff("MICROSECOND", e, l).cast("double") / F.lit(3_600_000_000.0)
