"""Calendar attributes of a date, as the warehouse's date dimension stores them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date_col: str = "date_key") -> dict[str, Column]:
    """ISO week number, calendar month and year, and Saturday/Sunday flag."""
    d = F.col(date_col)
    return {
        "week_of_year": F.weekofyear(d),
        "month": F.month(d),
        "year": F.year(d),
        # weekday(): Monday = 0 ... Sunday = 6
        "is_weekend": F.weekday(d) >= 5,
    }


def month_start(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")
