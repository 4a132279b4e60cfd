"""Schemas, column lists and the names of the star's tables."""

from pyspark.sql import types as T

# The eight fields of a scanner event, in landing order.
EVENT_FIELDS = (
    "shipment_id",
    "event_time",
    "hub_code",
    "hub_city",
    "delivery_partner",
    "status",
    "weight_kg",
    "destination_pincode",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("hub_code", T.StringType()),
        T.StructField("hub_city", T.StringType()),
        T.StructField("delivery_partner", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("destination_pincode", T.StringType()),
    ]
)

# Columns that say where a raw row came from; together they give arrival order.
ARRIVAL = ("landing_date", "source_file", "line_no")

RAW_COLUMNS = EVENT_FIELDS + ARRIVAL

# Text key used to drop repeats within one landing day.
TEXT_KEY = ("shipment_id", "event_time", "status")

# Columns of the processed zone as returned to readers.
PROCESSED_COLUMNS = EVENT_FIELDS + ("event_date", "event_hour", "is_delayed")

DIM_HUB_COLUMNS = ("hub_id", "hub_code", "hub_city", "region", "valid_from", "valid_to", "is_current")
DIM_PARTNER_COLUMNS = ("partner_id", "partner_name")
DIM_DATE_COLUMNS = ("date_key", "week_of_year", "month", "year", "is_weekend")
FACT_COLUMNS = (
    "event_id",
    "shipment_id",
    "hub_id",
    "partner_id",
    "date_key",
    "event_time",
    "status",
    "weight_kg",
    "destination_pincode",
    "is_delayed",
)
# The fact's natural key: canonical shipment id, event instant, exact status.
FACT_KEY = ("shipment_id", "event_time", "status")

DIM_HUB_SCHEMA = T.StructType(
    [
        T.StructField("hub_id", T.IntegerType()),
        T.StructField("hub_code", T.StringType()),
        T.StructField("hub_city", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
DIM_PARTNER_SCHEMA = T.StructType(
    [T.StructField("partner_id", T.IntegerType()), T.StructField("partner_name", T.StringType())]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)
FACT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("shipment_id", T.StringType()),
        T.StructField("hub_id", T.IntegerType()),
        T.StructField("partner_id", T.IntegerType()),
        T.StructField("date_key", T.DateType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("weight_kg", T.DecimalType(6, 2)),
        T.StructField("destination_pincode", T.StringType()),
        T.StructField("is_delayed", T.BooleanType()),
    ]
)

# Declared text limits of the warehouse columns (VARCHAR lengths).
MAX_LENGTHS = (
    ("dim_hub", "hub_code", 20),
    ("dim_hub", "hub_city", 100),
    ("dim_hub", "region", 50),
    ("dim_partner", "partner_name", 100),
    ("fact_shipment_events", "status", 30),
    ("fact_shipment_events", "destination_pincode", 10),
)

# Lifecycle statuses in their usual order, from pickup to delivery.
LIFECYCLE_STATUSES = ("PICKED_UP", "IN_TRANSIT", "AT_HUB", "OUT_FOR_DELIVERY", "DELIVERED", "DELAYED")
