"""Derived columns of a processed event."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelmart.functions.times import parse_event_time


def enrich(df: DataFrame) -> DataFrame:
    """Parse ``event_time`` to UTC ``timestamp_ntz`` and add date, hour and delay flag.

    An unparsable time raises.  ``is_delayed`` is true only for the exact text
    ``DELAYED``; other spellings and nulls give false.  The landed text is kept
    as ``event_time_text`` for audits.
    """
    return df.withColumn("event_time_text", F.col("event_time")).withColumn(
        "event_time", parse_event_time("event_time")
    ).withColumns(
        {
            "event_date": F.to_date("event_time"),
            "event_hour": F.hour("event_time"),
            "is_delayed": F.coalesce(F.col("status") == F.lit("DELAYED"), F.lit(False)),
        }
    )
