"""Deterministic summation, formatting and parsing of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_money(amount: Column) -> Column:
    """Sum monetary amounts stored as doubles, returning 0 if there are none.

    Whole cents sum without rounding error, so the total does not depend on how rows are partitioned.
    Fractional cents are preserved by summing them separately.
    """
    cents = F.rint(amount * 100)
    remainder = F.nanvl(amount - cents / 100, F.lit(0.0))
    return F.coalesce(F.sum(cents) / 100 + F.sum(remainder), F.lit(0.0))


def format_two_decimals(value: Column) -> Column:
    """Format a double with one or two decimal places, such as '4.0' or '0.67', rounding half to even."""
    return F.call_function("format_number", value, F.lit("0.0#"))


def parse_finite_double(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not a finite number."""
    number = text.try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)
