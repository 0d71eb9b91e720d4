"""Migrate existing customers, orders and deliveries to new tables, enforcing primary and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.constraints import find_orphans
from orderloom.operators.joins import broadcast_if_small, join_per_key, salted_lookup
from orderloom.operators.merge import stack
from orderloom.session import checkpoint
from orderloom.sources.snapshots import Snapshot
from orderloom.store.tables import (
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_ROWS,
    SCHEMAS,
    recreate_tables,
)
from orderloom.store.writes import call_logs_without_writes

# Maps each table to its foreign key to the preceding table, in dependency order (parents first).
REFERENCES = {CUSTOMERS: None, ORDERS: "customer_id", DELIVERIES: "order_id"}


def migrate_store(
    spark: SparkSession, tables: Mapping[str, DataFrame], location: str
) -> Snapshot:
    """Atomically overwrite the store's three tables with the valid rows of ``tables``, preserving ids.

    Invalid rows are written in full to ``rejected_rows`` with the first matching reason: 'missing_value' for a null
    id or foreign key, 'duplicate_id' for all rows that share an id, 'no_parent' if the parent is missing from the
    input, and 'parent_rejected' if the parent was itself rejected.
    """
    loaded = {}
    quarantine = []
    loaded_parents = None
    rejected_parents = None
    for name, foreign_key in REFERENCES.items():
        validated = checkpoint(
            _with_rejection_reason(
                tables[name].to(SCHEMAS[name]), foreign_key, loaded_parents
            )
        )
        loaded[name], rejected = validated.filter("reason IS NULL"), checkpoint(
            validated.filter("reason IS NOT NULL")
        )
        classified = (
            rejected
            if foreign_key is None
            else _with_parent_rejected(rejected, foreign_key, rejected_parents)
        )
        quarantine.append(classified.withColumn("table_name", F.lit(name)))
        loaded_parents = loaded[name]
        rejected_parents = rejected
    store = Snapshot.latest(spark, location)
    return recreate_tables(
        store,
        {**loaded, **call_logs_without_writes(store), REJECTED_ROWS: stack(quarantine)},
    )


def _with_rejection_reason(
    df: DataFrame, foreign_key: str | None, loaded_parents: DataFrame | None
) -> DataFrame:
    """Add a rejection ``reason`` (null for valid rows), using 'no_parent' for any parent that was not loaded.

    Violations are detected from the key columns alone. Full rows are shuffled only if there are too many violating
    keys to broadcast.
    """
    duplicate_ids = (
        df.groupBy("id").agg(F.count("*").alias("_copies")).filter("_copies > 1")
    )
    flagged = join_per_key(df, broadcast_if_small(duplicate_ids), ["id"], "left")
    reason = F.when(
        F.col("id").isNull() | F.col(foreign_key or "id").isNull(), "missing_value"
    )
    reason = reason.when(F.col("_copies").isNotNull(), "duplicate_id")
    if foreign_key is not None:
        orphan_keys = find_orphans(
            df.select(foreign_key).distinct(), foreign_key, loaded_parents.select("id")
        )
        orphan_flags = broadcast_if_small(
            orphan_keys.withColumn("_dangling", F.lit(True))
        )
        flagged = join_per_key(flagged, orphan_flags, [foreign_key], "left")
        reason = reason.when(F.col("_dangling"), "no_parent")
    return flagged.select(*df.columns, reason.alias("reason"))


def _with_parent_rejected(
    rejected: DataFrame, foreign_key: str, rejected_parents: DataFrame
) -> DataFrame:
    """Reclassify 'no_parent' as 'parent_rejected' where the parent is in the input but was rejected."""
    lookup = rejected_parents.select(
        F.col("id").alias(foreign_key), F.lit("parent_rejected").alias("_fate")
    )
    reason = F.coalesce(
        F.when(F.col("reason") == "no_parent", F.col("_fate")), "reason"
    )
    return (
        salted_lookup(rejected, lookup, [foreign_key], spread_by="id")
        .withColumn("reason", reason)
        .drop("_fate")
    )
