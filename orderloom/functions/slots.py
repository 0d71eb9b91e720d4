"""The weekly grid of (weekday, hour) slots and the lookup key for published forecasts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = range(7)
HOURS = range(24)


def is_valid_slot() -> Column:
    """Check that ``day_of_week`` and ``hour_of_day`` are both in range. The result is never null."""
    is_valid_day = F.col("day_of_week").between(WEEKDAYS[0], WEEKDAYS[-1])
    is_valid_hour = F.col("hour_of_day").between(HOURS[0], HOURS[-1])
    return (is_valid_day & is_valid_hour).eqNullSafe(True)


def forecast_key() -> Column:
    """Build the 'weekday:hour:category' key without zero padding; null if any part is null."""
    colon = F.lit(":")
    return F.concat(
        F.col("day_of_week").cast("string"),
        colon,
        F.col("hour_of_day").cast("string"),
        colon,
        "category",
    )
