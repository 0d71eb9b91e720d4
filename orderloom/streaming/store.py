"""Streaming jobs that process store calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.constraints import with_parent_exists
from orderloom.operators.joins import unseen
from orderloom.schemas import BIGINT, STORE_CALLS, schema
from orderloom.session import checkpoint
from orderloom.sources.snapshots import Append, Replace, Snapshot, Upsert, Write
from orderloom.store.engagement import (
    ADD_CART_ITEM,
    ADD_REVIEW,
    add_cart_items,
    add_reviews,
)
from orderloom.store.reports import order_totals, spend_per_customer
from orderloom.store.tables import (
    ANSWERS,
    CUSTOMERS,
    IDS_AT_START,
    ORDERS,
    REJECTED_CALLS,
    SCHEMAS,
    freeze_referenceable_ids,
    read_table,
)
from orderloom.store.writes import ADD_ORDER, WRITE_OPS, apply_store_calls
from orderloom.streaming.batches import (
    TriggerConfig,
    read_parquet_stream,
    start_idempotent_sink,
    start_foreach_batch,
)

KNOWN_OPS = (*WRITE_OPS, ADD_CART_ITEM, ADD_REVIEW)

SPEND = "customer_spend"
COUNTED_CALLS = "counted_calls"


def start_store_calls(
    spark: SparkSession,
    input_dir: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
    only: Column | None = None,
) -> StreamingQuery:
    """Apply incoming calls, optionally filtered by ``only``, to the store at ``location``.

    Arrival order and batch boundaries affect only the generated ids, not which calls are accepted. To guarantee this,
    a call can reference by id only rows that existed when the stream first started, and a call that arrives before
    its parent stays in ``waiting_calls`` until the parent is accepted or rejected. Duplicate calls are applied once,
    and a late status update never overwrites a newer one.
    """
    store = Snapshot.latest(spark, location)
    if store.state.get(IDS_AT_START) is None:
        store = freeze_referenceable_ids(store)
    calls = read_parquet_stream(spark, input_dir, STORE_CALLS, trigger)
    max_ids = store.state[IDS_AT_START]

    def process_batch(batch: DataFrame, _: int) -> None:
        session = batch.sparkSession
        op = F.when(F.col("op").isin(*KNOWN_OPS), F.col("op"))
        batch_ops = {name for (name,) in batch.select(op).distinct().collect()}
        if ADD_CART_ITEM in batch_ops:
            add_cart_items(session, batch, location, max_ids)
        if ADD_REVIEW in batch_ops:
            add_reviews(session, batch, location, max_ids)
        if None in batch_ops:
            _reject_unknown_ops(
                batch.filter(op.isNull()), Snapshot.latest(session, location)
            )
        apply_store_calls(
            session, batch, location, wait_for_parents=True, ids_up_to=max_ids
        )

    return start_foreach_batch(
        calls if only is None else calls.filter(only),
        location,
        "store_calls",
        trigger,
        process_batch,
    )


def start_customer_spend(
    spark: SparkSession,
    input_dir: str,
    store_location: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update each existing customer's order count and spend as orders arrive.

    The report is initialized from the latest store snapshot on the first run. Each batch upserts only the
    customers with new orders. Orders for unknown customers go to ``rejected_calls``.
    """
    report = Snapshot.latest(spark, location)
    if not report.has(SPEND):
        store = Snapshot.latest(spark, store_location)
        initial_spend = spend_per_customer(store.read(CUSTOMERS), store.read(ORDERS))
        report.commit(
            {
                SPEND: Replace(
                    _spend_columns(initial_spend, new_orders=F.lit(0).cast(BIGINT))
                )
            }
        )
    calls = read_parquet_stream(spark, input_dir, STORE_CALLS, trigger)
    orders = calls.filter((F.col("op") == ADD_ORDER) & F.col("parent_seq").isNull())
    return start_idempotent_sink(orders, location, SPEND, trigger, _build_spend_writes)


def _reject_unknown_ops(calls: DataFrame, store: Snapshot) -> None:
    rejection_cols = {"accepted": F.lit(False), "reason": F.lit("unknown_op")}
    rejected_calls = checkpoint(
        unseen(calls, read_table(store, ANSWERS), "seq")
    ).withColumns(rejection_cols)
    store.commit(
        {
            table: Append(rejected_calls.to(SCHEMAS[table]))
            for table in (ANSWERS, REJECTED_CALLS)
        }
    )


def _build_spend_writes(batch: DataFrame, report: Snapshot) -> dict[str, Write]:
    orders = checkpoint(
        unseen(batch, report.read(COUNTED_CALLS, or_empty=schema(seq=BIGINT)), "seq")
    )
    existing_df = checkpoint(report.read(SPEND, keys=orders.select("customer_id")))
    checked_orders = checkpoint(
        with_parent_exists(
            orders,
            "known",
            "customer_id",
            existing_df.select("customer_id"),
            row_id="seq",
        )
    )
    batch_totals = _spend_columns(
        order_totals(checked_orders.filter("known")),
        new_orders=F.col("number_of_orders"),
    )
    updated_df = (
        existing_df.union(batch_totals)
        .groupBy("customer_id")
        .agg(*(F.sum(name).alias(name) for name in existing_df.columns[1:]))
    )
    unmatched_orders = checked_orders.filter("NOT known").to(STORE_CALLS)
    return {
        SPEND: Upsert(updated_df, ["customer_id"]),
        COUNTED_CALLS: Append(orders.select("seq")),
        REJECTED_CALLS: Append(
            unmatched_orders.withColumn("reason", F.lit("unknown_customer"))
        ),
    }


def _spend_columns(totals: DataFrame, new_orders: Column) -> DataFrame:
    return totals.select(
        "customer_id", "number_of_orders", new_orders.alias("new_orders"), "total_spent"
    )
