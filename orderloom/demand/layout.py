"""Storage layout of raw basket files and demand totals. Does not import Spark, so a no-op poll can exit early."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from pathlib import Path

# Maximum number of digits in a day number or field value.
MAX_DIGITS = 9

DEMAND_TABLE = "demand"

# CSV export of the totals, relative to their location. An empty marker file in the table directory marks it as current.
DEMAND_CSV = "processed/orders.csv"
PUBLISHED_MARKER = "_PUBLISHED"

# State key for the highest day partition ingested, set when the incremental job maintains the totals.
WATERMARK_KEY = "last_day"


def day_files(max_digits: int) -> str:
    return rf"[0-9]{{1,{max_digits}}}/[^/]+\.csv"


# Path patterns relative to the raw directory: CSV files in any subdirectory, and in numbered day partitions.
RAW_FILE_PATTERN = r"[^/]+/[^/]+\.csv"
DAY_FILE_PATTERN = day_files(MAX_DIGITS)


def filter_days_after_watermark(
    watermark: int, names: Iterable[str], max_digits: int = MAX_DIGITS
) -> list[str]:
    """Return the directory entry names that are day numbers greater than ``watermark``."""
    return [
        name
        for name in names
        if re.fullmatch(f"[0-9]{{1,{max_digits}}}", name) and int(name) > watermark
    ]


def is_up_to_date(raw_dir: str, location: str) -> bool:
    """Return whether both paths are local, no day partition is above the watermark, and the totals are published."""
    try:
        latest_path = Path(location, "commits")
        while latest_path.is_dir():
            latest_path = max(latest_path.glob("[0-9]*"))
        commit = json.loads(latest_path.read_text())
        names = [path.name for path in Path(raw_dir).iterdir()]
    except (OSError, ValueError):
        return False
    watermark = commit["state"].get(WATERMARK_KEY)
    if watermark is None or filter_days_after_watermark(watermark, names):
        return False
    return Path(
        commit["tables"][DEMAND_TABLE]["folders"][0].removeprefix("file:"),
        PUBLISHED_MARKER,
    ).exists()
