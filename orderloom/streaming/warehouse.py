"""Streaming jobs that process warehouse calls and newly loaded facts.

Dimensions are re-read for each micro-batch of facts, so lookups include versions created after the stream started.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.schemas import BIGINT, FACT_ORDERS, TEXT, TIME, WAREHOUSE_CALLS, schema
from orderloom.sources.snapshots import Replace, Snapshot, Write, Writes
from orderloom.streaming.batches import (
    TriggerConfig,
    read_parquet_stream,
    start_idempotent_sink,
    start_foreach_batch,
    start_periodic_job,
)
from orderloom.warehouse.load import apply_warehouse_calls
from orderloom.warehouse.reports import TOTAL_MONEY, city_totals, merge_city_totals
from orderloom.warehouse.summary import SUMMARY_TABLE, sync_summary, upsert_documents
from orderloom.warehouse.tables import CUSTOMER, read_star_schema_for_facts

CITY_TOTALS = "city_totals"
CITY_TOTALS_COLUMNS = schema(
    city=TEXT, order_count=BIGINT, total_amount=TOTAL_MONEY, last_loaded_at=TIME
)


def read_city_totals(report: Snapshot) -> DataFrame:
    return report.read(CITY_TOTALS, or_empty=CITY_TOTALS_COLUMNS)


def start_warehouse_calls(
    spark: SparkSession,
    input_dir: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
    only: Column | None = None,
    summary_location: str | None = None,
) -> StreamingQuery:
    """Apply incoming calls, optionally filtered by ``only``, to the warehouse at ``location``.

    Handles late and duplicate calls. After each batch, the dimension, fact and quarantine tables match the result
    of applying every call so far exactly once in ``seq`` order; only the version ids may differ.

    If ``summary_location`` is set, the summary is synced at startup and after each batch, including corrections.
    """
    if summary_location is not None and Snapshot.latest(spark, location).version:
        sync_summary(spark, location, summary_location)
    calls = read_parquet_stream(spark, input_dir, WAREHOUSE_CALLS, trigger)

    def process_batch(batch: DataFrame, _: int) -> None:
        warehouse = apply_warehouse_calls(batch.sparkSession, batch, location)
        if summary_location is not None and warehouse.version:
            sync_summary(batch.sparkSession, location, summary_location)

    return start_foreach_batch(
        calls if only is None else calls.filter(only),
        location,
        "warehouse_calls",
        trigger,
        process_batch,
    )


def start_summary_follower(
    spark: SparkSession,
    warehouse_location: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Poll the warehouse and sync the summary after new commits from any job."""

    def poll_warehouse() -> None:
        if Snapshot.latest(spark, warehouse_location).version:
            sync_summary(spark, warehouse_location, location)

    return start_periodic_job(spark, SUMMARY_TABLE, trigger, poll_warehouse)


def start_summary_sync(
    spark: SparkSession,
    input_dir: str,
    warehouse_location: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Upsert a document into the summary for each incoming fact."""

    def build_writes(facts: DataFrame, summary: Snapshot) -> Writes:
        warehouse = Snapshot.latest(facts.sparkSession, warehouse_location)
        return {
            SUMMARY_TABLE: upsert_documents(
                summary, read_star_schema_for_facts(facts, warehouse)
            )
        }

    return start_idempotent_sink(
        read_parquet_stream(spark, input_dir, FACT_ORDERS, trigger),
        location,
        SUMMARY_TABLE,
        trigger,
        build_writes,
    )


def start_city_totals(
    spark: SparkSession,
    input_dir: str,
    warehouse_location: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Incrementally update order count and revenue per city as facts arrive."""

    def build_writes(facts: DataFrame, report: Snapshot) -> dict[str, Write]:
        warehouse = Snapshot.latest(facts.sparkSession, warehouse_location)
        batch_totals = city_totals(
            facts,
            warehouse.read(
                CUSTOMER.table, keys=facts.selectExpr("customer_dim_id AS id")
            ),
        )
        return {
            CITY_TOTALS: Replace(
                merge_city_totals(batch_totals.union(read_city_totals(report)))
            )
        }

    facts = read_parquet_stream(spark, input_dir, FACT_ORDERS, trigger).select(
        "customer_dim_id", "amount", "loaded_at"
    )
    return start_idempotent_sink(facts, location, CITY_TOTALS, trigger, build_writes)
