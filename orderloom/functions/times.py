"""Helpers for timestamps without a time zone, which is how all tables in this project store them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would be shifted by the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def count_cutoffs_before(timestamp: Column, cutoffs: Sequence[datetime]) -> Column:
    """Count the ``cutoffs`` that are strictly earlier than ``timestamp``."""
    return sum(
        ((timestamp > timestamp_ntz_literal(cutoff)).cast("int") for cutoff in cutoffs),
        start=F.lit(0),
    )
