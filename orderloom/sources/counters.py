"""Track the last assigned id per table in the commit state, to avoid a table scan in every batch."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import functions as F

from orderloom.operators.merge import stack
from orderloom.sources.snapshots import Snapshot

LAST_IDS = "last_ids"


def last_ids(snapshot: Snapshot, tables: Iterable[str]) -> dict[str, int]:
    """Return all stored counters, plus the maximum id of each of ``tables`` that has rows but no counter yet.

    The id is a table's first column. Commit the updated counters under ``LAST_IDS`` with the rows that use the new ids.
    """
    counters = snapshot.state.get(LAST_IDS, {})
    untracked_tables = {
        name: snapshot.read(name)
        for name in tables
        if name not in counters and snapshot.has(name)
    }
    if not untracked_tables:
        return dict(counters)
    ids_df = stack(
        df.select(F.lit(name).alias("table"), df[0].alias("id"))
        for name, df in untracked_tables.items()
    )
    return {**counters, **dict(ids_df.groupBy("table").max("id").collect())}
