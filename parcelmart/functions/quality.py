"""The quality rules a raw event must pass, in the order their names are reported."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (rule name, failing condition).  A missing weight passes; empty text passes.
RULES = (
    ("missing_shipment_id", lambda: F.col("shipment_id").isNull()),
    ("invalid_weight", lambda: F.coalesce(F.col("weight_kg") <= 0, F.lit(False))),
    ("missing_hub_code", lambda: F.col("hub_code").isNull()),
)


def reason_column(rules=RULES) -> Column:
    """Comma-joined names of the failed rules, in rule order; '' when all pass."""
    return F.concat_ws(",", *[F.when(fails(), F.lit(name)) for name, fails in rules])
