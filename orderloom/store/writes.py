"""Apply a batch of write calls to the store, with the same result as applying them sequentially.

Each call type depends only on its parent type: an order references a customer, a delivery an order and a status
update a delivery. A batch is therefore resolved in four steps, one per type, rather than call by call.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.constraints import find_existing_keys, with_key_conflict
from orderloom.operators.id_sets import with_membership
from orderloom.operators.joins import size_aware_lookup, unseen
from orderloom.operators.merge import stack
from orderloom.operators.numbering import with_next_ids
from orderloom.schemas import BIGINT, STORE_CALLS, TEXT, schema
from orderloom.session import checkpoint, empty_dataframe
from orderloom.sources.counters import LAST_IDS, last_ids
from orderloom.sources.snapshots import Append, Replace, Snapshot, Upsert
from orderloom.store.tables import (
    ANSWERS,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_CALLS,
    SCHEMAS,
    DEFERRED_CALLS,
    nameable_ids,
    read_table,
    read_rows_by_id,
)

ADD_CUSTOMER = "add_customer"
ADD_ORDER = "add_order"
ADD_DELIVERY = "add_delivery"
UPDATE_STATUS = "update_delivery_status"
WRITE_OPS = (ADD_CUSTOMER, ADD_ORDER, ADD_DELIVERY, UPDATE_STATUS)

# Maps each parent type to its table and insert operation.
_PARENTS = dict(
    customer=(CUSTOMERS, ADD_CUSTOMER),
    order=(ORDERS, ADD_ORDER),
    delivery=(DELIVERIES, ADD_DELIVERY),
)

# Schema of calls after validation. ``reason`` is null for accepted calls.
_RESOLVED_CALLS_SCHEMA = schema(
    STORE_CALLS, row_id=BIGINT, parent_id=BIGINT, reason=TEXT
)
_WAITING = "waiting"

# Upper bound on the broadcast size of one parent reference and its resolved id.
_ID_BYTES = 64


def apply_store_calls(
    spark: SparkSession,
    calls: DataFrame,
    location: str,
    unique_by: Sequence[str] = (),
    wait_for_parents: bool = False,
    ids_up_to: Mapping[str, int] | None = None,
) -> Snapshot:
    """Atomically apply customer, order and delivery inserts and status updates to a store.

    A call references its parent by an existing id, or by ``parent_seq``, the earlier call that inserted it. New
    rows get sequential ids in ``seq`` order. With ``unique_by``, a customer is rejected if it duplicates a stored
    or earlier customer on those columns. Each call's result is recorded in ``answers``, which also makes
    replays idempotent; rejected calls are written to ``rejected_calls`` with a reason.

    With ``wait_for_parents``, a call whose parent call is still unresolved is deferred to ``waiting_calls`` and
    retried with each later batch. ``ids_up_to`` sets the maximum id per table that a call may reference directly.
    """
    store = Snapshot.latest(spark, location)
    calls = calls.to(STORE_CALLS).filter(F.col("op").isin(*WRITE_OPS))
    calls = (
        calls.union(read_table(store, DEFERRED_CALLS)) if wait_for_parents else calls
    )
    calls = checkpoint(unseen(calls, read_table(store, ANSWERS), "seq"))
    op_stats = calls.groupBy("op").agg(F.count("*"), F.min("parent_seq")).collect()
    counts, min_parent_seqs = (
        {row[0]: row[column] for row in op_stats} for column in (1, 2)
    )
    if not counts:
        return store
    counters = last_ids(
        store, [table for table, op in _PARENTS.values() if op in counts]
    )

    def resolve_parents(op: str, parent: str, parent_inserts: DataFrame) -> DataFrame:
        id_bitmap = nameable_ids(store, parent, ids_up_to)
        parent_calls = _get_parent_calls(
            store, parent, calls, parent_inserts, min_parent_seqs[op]
        )
        return _resolve_parent_ids(
            calls.filter(F.col("op") == op),
            counts[op],
            parent,
            id_bitmap,
            parent_calls,
            wait_for_parents,
        )

    def assign_ids(validated: DataFrame, table: str) -> DataFrame:
        is_accepted = F.col("reason").isNull()
        estimated_rows = max(counts.values())
        numbered, counters[table] = with_next_ids(
            validated,
            "row_id",
            counters.get(table, 0),
            is_accepted,
            "seq",
            about=estimated_rows,
        )
        return numbered

    customers = orders = deliveries = updates = empty_dataframe(
        spark, _RESOLVED_CALLS_SCHEMA
    )
    writes = {}
    if ADD_CUSTOMER in counts:
        customers = assign_ids(
            _validate_customers(
                calls.filter(F.col("op") == ADD_CUSTOMER), store, unique_by
            ),
            CUSTOMERS,
        )
        writes[CUSTOMERS] = Append(_build_insert_rows(customers, CUSTOMERS))
    if ADD_ORDER in counts:
        orders = assign_ids(resolve_parents(ADD_ORDER, "customer", customers), ORDERS)
        writes[ORDERS] = Append(
            _build_insert_rows(
                orders.withColumn("customer_id", F.col("parent_id")), ORDERS
            )
        )
    if ADD_DELIVERY in counts:
        deliveries = assign_ids(
            resolve_parents(ADD_DELIVERY, "order", orders), DELIVERIES
        )
    if UPDATE_STATUS in counts:
        updates = checkpoint(
            resolve_parents(UPDATE_STATUS, "delivery", deliveries).withColumnRenamed(
                "parent_id", "row_id"
            )
        )
    if ADD_DELIVERY in counts or UPDATE_STATUS in counts:
        new_deliveries = _build_insert_rows(
            deliveries.withColumn("order_id", F.col("parent_id")), DELIVERIES
        )
        affected = read_rows_by_id(
            store, DELIVERIES, updates.selectExpr("row_id AS id")
        ).unionByName(new_deliveries)
        writes[DELIVERIES] = Upsert(_with_latest_status(affected, updates), ["id"])

    processed = stack([customers, orders, deliveries, updates])
    is_deferred = F.col("reason").eqNullSafe(_WAITING)
    resolved = processed.filter(~is_deferred).withColumn(
        "accepted", F.col("reason").isNull()
    )
    writes[ANSWERS] = Append(resolved.to(SCHEMAS[ANSWERS]))
    writes[REJECTED_CALLS] = Append(
        resolved.filter("NOT accepted").to(SCHEMAS[REJECTED_CALLS])
    )
    if wait_for_parents:
        writes[DEFERRED_CALLS] = Replace(processed.filter(is_deferred).to(STORE_CALLS))
    return store.commit(writes, **{LAST_IDS: counters})


def call_logs_without_writes(store: Snapshot) -> dict[str, DataFrame]:
    """Return the call logs without ``WRITE_OPS`` calls, so these can be reapplied once their tables are overwritten."""
    logs = filter(store.has, (ANSWERS, REJECTED_CALLS, DEFERRED_CALLS))
    return {log: store.read(log).filter(~F.col("op").isin(*WRITE_OPS)) for log in logs}


def _validate_customers(
    calls: DataFrame, store: Snapshot, unique_by: Sequence[str]
) -> DataFrame:
    if not unique_by:
        return calls.withColumn("reason", F.lit(None).cast(TEXT))
    validated = with_key_conflict(
        calls, find_existing_keys(read_table(store, CUSTOMERS), calls, unique_by)
    )
    return validated.withColumn(
        "reason", F.when(F.col("clash").isNotNull(), "duplicate_customer")
    )


def _get_parent_calls(
    store: Snapshot,
    parent: str,
    batch: DataFrame,
    parent_inserts: DataFrame,
    min_seq: int | None,
) -> DataFrame:
    """Return candidate parent calls from ``min_seq`` onward; ``parent_id`` is null unless one inserted a ``parent``."""
    _, op = _PARENTS[parent]
    batch_calls = [
        parent_inserts.filter(~F.col("reason").eqNullSafe(_WAITING)),
        batch.filter(F.col("op") != op),
    ]
    calls = stack([read_table(store, ANSWERS), *batch_calls]).filter(
        F.col("seq") >= F.lit(min_seq)
    )
    parent_id = F.when(F.col("op") == op, F.col("row_id"))
    return calls.select("seq", parent_id, F.lit(True)).toDF(
        "_named", "parent_id", "_known"
    )


def _resolve_parent_ids(
    calls: DataFrame,
    num_calls: int,
    parent: str,
    id_bitmap: DataFrame,
    parent_calls: DataFrame,
    wait_for_parents: bool,
) -> DataFrame:
    """Look up each call's ``parent_id`` in ``id_bitmap`` or ``parent_calls``, and set ``reason`` if it is unmatched."""
    parent_seq = F.col("parent_seq")
    foreign_key = f"{parent}_id"
    keyed_calls = calls.withColumn(
        "_named", F.when(parent_seq < F.col("seq"), parent_seq)
    )
    joined = size_aware_lookup(
        keyed_calls,
        parent_calls,
        ["_named"],
        spread_by="seq",
        size=num_calls * _ID_BYTES,
    )
    joined = with_membership(
        joined, "_stored", foreign_key, id_bitmap, row_id="seq", count=num_calls
    )
    parent_id = F.when(parent_seq.isNotNull(), F.col("parent_id")).when(
        F.col("_stored"), F.col(foreign_key)
    )
    should_defer = (
        (parent_seq < F.col("seq")) & F.col("_known").isNull() & wait_for_parents
    )
    reason = F.when(should_defer, _WAITING).when(
        parent_id.isNull(), f"unknown_{parent}"
    )
    return joined.withColumns({"parent_id": parent_id, "reason": reason}).drop(
        "_named", "_known", "_stored"
    )


def _build_insert_rows(resolved: DataFrame, table: str) -> DataFrame:
    return (
        resolved.filter("reason IS NULL")
        .withColumnRenamed("row_id", "id")
        .to(SCHEMAS[table])
    )


def _with_latest_status(deliveries: DataFrame, updates: DataFrame) -> DataFrame:
    """Set each delivery's status from the update with the highest seq across batches, even if that status is null."""
    latest_updates = (
        updates.filter("reason IS NULL")
        .groupBy(F.col("row_id").alias("id"))
        .agg(
            F.max(F.struct(F.col("seq").alias("status_seq"), "status")).alias("_update")
        )
    )
    latest_status = F.greatest(F.struct("status_seq", "status"), "_update")
    return (
        deliveries.join(latest_updates, "id", "left")
        .withColumns(
            {
                "status": latest_status["status"],
                "status_seq": latest_status["status_seq"],
            }
        )
        .drop("_update")
    )
