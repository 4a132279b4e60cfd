"""Hand-built raw rows for the tests (made up for the tests; ids are synthetic)."""

import datetime as dt

from pyspark.sql import types as T

RAW_TYPE = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("hub_code", T.StringType()),
        T.StructField("hub_city", T.StringType()),
        T.StructField("delivery_partner", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("destination_pincode", T.StringType()),
        T.StructField("landing_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)


def uid(n: int) -> str:
    return f"00000000-0000-4000-8000-{n:012d}"


DAY = dt.date(2024, 1, 5)

# (shipment_id, event_time, hub_code, status, weight_kg) in arrival order, one file.
QUALITY_CASES = [
    (uid(1), "2024-01-05T10:00:00", "HUB_0", "PICKED_UP", 5.5),  # clean
    (uid(1), "2024-01-05T10:00:00", "HUB_0", "PICKED_UP", 5.5),  # repeat
    (uid(1), "2024-01-05T10:00:00", "HUB_0", "PICKED_UP", 9.9),  # repeat, other weight
    (uid(1), "2024-01-05T10:00:00", "HUB_0", "DELAYED", 5.5),  # clean: other status
    (None, "2024-01-05T11:00:00", "HUB_0", "AT_HUB", 3.0),  # missing id
    (None, "2024-01-05T11:00:00", "HUB_0", "AT_HUB", 3.0),  # missing id, repeated
    (uid(2), "2024-01-05T12:00:00", "HUB_0", "AT_HUB", -1.0),  # bad weight
    (uid(2), "2024-01-05T12:00:00", "HUB_0", "AT_HUB", 2.0),  # clean, same key as a bad row
    (uid(3), "2024-01-05T13:00:00", "HUB_0", "AT_HUB", 0.0),  # zero weight
    (uid(4), "2024-01-05T14:00:00", None, "AT_HUB", 4.0),  # missing hub
    (None, "2024-01-05T15:00:00", None, "AT_HUB", -1.0),  # all three rules
    (uid(5), "2024-01-05T16:00:00", "HUB_0", "IN_TRANSIT", None),  # null weight is valid
    (uid(6), "2024-01-05T17:00:00", "HUB_0", "IN_TRANSIT", 0.004),  # rounds to 0.00
    (uid(7), "2024-01-06T01:30:00", "HUB_0", "DELIVERED", 1.005),  # rounds to 1.01
]


def quality_rows(day=DAY, source_file="shipments_a.json"):
    return [
        (sid, t, hub, "CITY_0", "PARTNER_0", status, w, "012345", day, source_file, i + 1)
        for i, (sid, t, hub, status, w) in enumerate(QUALITY_CASES)
    ]


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_TYPE)
