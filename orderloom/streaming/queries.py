"""Queries that replay the tables of a data directory through the streaming jobs.

Each table arrives in several batches, and the stream is stopped and restarted between them. Streams
write to new scratch locations, and each query returns the final stored result.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.demand.queries import RUN_TIMES, raw_arrivals
from orderloom.demand.totals import read_demand
from orderloom.forecast.model import ModelStore
from orderloom.forecast.publish import read_forecasts
from orderloom.functions.times import count_cutoffs_before
from orderloom.operators.joins import salted_lookup
from orderloom.operators.merge import stack
from orderloom.plans.demand_service import DemandService, TriggerIntervals
from orderloom.schemas import STORE_DELIVERIES
from orderloom.session import scratch_folder
from orderloom.sources.inputs import read_input
from orderloom.sources.snapshots import Snapshot
from orderloom.store.tables import (
    ANSWERS,
    DELIVERIES,
    DEFERRED_CALLS,
    attach_store,
    read_table,
    read_rows_by_id,
)
from orderloom.store.writes import ADD_DELIVERY, UPDATE_STATUS
from orderloom.streaming.batches import AVAILABLE_NOW
from orderloom.streaming.demand import start_basket_demand, start_file_demand
from orderloom.streaming.forecast import start_publishing, start_retraining
from orderloom.streaming.replay import deliver_batches, replay
from orderloom.streaming.store import SPEND, start_customer_spend, start_store_calls
from orderloom.streaming.warehouse import (
    read_city_totals,
    start_city_totals,
    start_summary_sync,
    start_warehouse_calls,
)
from orderloom.warehouse.summary import (
    bootstrap_summary,
    join_star_schema,
    read_summary,
)
from orderloom.warehouse.tables import (
    CUSTOMER,
    FACT_TABLE,
    StarSchema,
    bootstrap_warehouse,
    read_star_schema,
)

log = logging.getLogger(__name__)


def stream_store_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all store calls from a stream and return the results. Calls whose parent never arrived are not accepted."""
    location = attach_store(spark, data_dir, scratch_folder(spark, "store")).location
    calls = read_input(spark, data_dir, "store_calls")
    replay(
        calls,
        lambda input_dir: start_store_calls(spark, input_dir, location, AVAILABLE_NOW),
    )
    store = Snapshot.latest(spark, location)
    deferred = read_table(store, DEFERRED_CALLS).select(
        "seq", "op", F.lit(False).alias("accepted")
    )
    log.info(
        "%d calls still wait for their parent in %s at %s",
        deferred.count(),
        DEFERRED_CALLS,
        location,
    )
    delivery_id = F.when(F.col("op").isin(ADD_DELIVERY, UPDATE_STATUS), F.col("row_id"))
    answers = stack([read_table(store, ANSWERS), deferred]).withColumn(
        "id", delivery_id
    )
    statuses = read_rows_by_id(store, DELIVERIES, answers).select(
        "id", F.col("status").alias("final_status")
    )
    delivery_answers = salted_lookup(
        answers.filter("id IS NOT NULL"), statuses, ["id"], spread_by="seq"
    )
    return stack([answers.filter("id IS NULL"), delivery_answers]).drop("id")


def stream_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored customer's order count and spend, updated incrementally from the stream of new orders."""
    store = attach_store(spark, data_dir, scratch_folder(spark, "store")).location
    location = scratch_folder(spark, "spend")
    calls = read_input(spark, data_dir, "store_calls")
    replay(
        calls,
        lambda input_dir: start_customer_spend(
            spark, input_dir, store, location, AVAILABLE_NOW
        ),
    )
    return Snapshot.latest(spark, location).read(SPEND)


def stream_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored deliveries after streaming status updates, which may be late or duplicated."""
    store = attach_store(spark, data_dir, scratch_folder(spark, "store")).location
    calls = read_input(spark, data_dir, "store_calls")
    is_update_by_id = (F.col("op") == UPDATE_STATUS) & F.col("parent_seq").isNull()
    replay(
        calls,
        lambda input_dir: start_store_calls(
            spark, input_dir, store, AVAILABLE_NOW, only=is_update_by_id
        ),
    )
    deliveries = Snapshot.latest(spark, store).read(DELIVERIES)
    return deliveries.select(
        *STORE_DELIVERIES.names, F.col("status_seq").alias("last_seq")
    )


def stream_scd2_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 customer history after streaming inserts and city changes, which may be late or duplicated."""
    star = _star_after_stream(
        spark, data_dir, only=F.col("op").isin(CUSTOMER.add_op, CUSTOMER.update_op)
    )
    return star.customers.drop("id", "to_seq")


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders accepted from the call stream, with the city and price as of each order's sequence number."""
    accepted = join_star_schema(_star_after_stream(spark, data_dir)).filter(
        "seq IS NOT NULL"
    )
    return accepted.select(
        "order_id",
        "seq",
        "order_date",
        "customer_id",
        "customer_city",
        "product_id",
        "product_price",
        "amount",
    )


def stream_calls_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order documents, synced with the warehouse as its calls stream in, including late corrections."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    calls = read_input(spark, data_dir, "warehouse_calls")
    summary = bootstrap_summary(
        spark, data_dir, scratch_folder(spark, "summary")
    ).location
    replay(
        calls,
        lambda input_dir: start_warehouse_calls(
            spark, input_dir, warehouse, AVAILABLE_NOW, None, summary
        ),
    )
    return read_summary(Snapshot.latest(spark, summary))


def stream_summary_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order documents, synced continuously as facts are loaded."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    facts = read_input(spark, data_dir, FACT_TABLE)
    location = bootstrap_summary(
        spark, data_dir, scratch_folder(spark, "summary")
    ).location
    replay(
        facts,
        lambda input_dir: start_summary_sync(
            spark, input_dir, warehouse, location, AVAILABLE_NOW
        ),
    )
    return read_summary(Snapshot.latest(spark, location))


def stream_amount_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city, updated incrementally as facts are loaded."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    facts = read_input(spark, data_dir, FACT_TABLE)
    location = scratch_folder(spark, "cities")
    replay(
        facts,
        lambda input_dir: start_city_totals(
            spark, input_dir, warehouse, location, AVAILABLE_NOW
        ),
    )
    return read_city_totals(Snapshot.latest(spark, location))


def demand_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the demand table, updated incrementally as baskets arrive."""
    baskets = read_input(spark, data_dir, "baskets")
    location = scratch_folder(spark, "demand")
    replay(
        baskets,
        lambda input_dir: start_basket_demand(
            spark, input_dir, baskets.schema, location, AVAILABLE_NOW
        ),
    )
    return read_demand(Snapshot.latest(spark, location))


def stream_demand_files(
    spark: SparkSession, data_dir: str, restarts: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Return the demand table, updated incrementally as raw files arrive, including late ones."""
    location = scratch_folder(spark, "demand")
    for raw_dir in raw_arrivals(spark, data_dir, restarts):
        start_file_demand(spark, raw_dir, location, AVAILABLE_NOW).awaitTermination()
    return read_demand(Snapshot.latest(spark, location))


def ml_refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast table, retraining the model and republishing after every batch of baskets."""
    baskets = read_input(spark, data_dir, "baskets")
    models = ModelStore(spark, scratch_folder(spark, "models"))
    demand = scratch_folder(spark, "demand")
    forecasts = scratch_folder(spark, "forecasts")

    def refresh(input_dir: str) -> StreamingQuery:
        start_basket_demand(
            spark, input_dir, baskets.schema, demand, AVAILABLE_NOW
        ).awaitTermination()
        start_retraining(demand, models, AVAILABLE_NOW).awaitTermination()
        return start_publishing(demand, models, forecasts, AVAILABLE_NOW)

    replay(baskets, refresh)
    return read_forecasts(Snapshot.latest(spark, forecasts)).select("key", "value")


def files_to_served_forecasts(
    spark: SparkSession, data_dir: str, restart: datetime = RUN_TIMES[-1]
) -> DataFrame:
    """Run the demand service on the input that arrived by ``restart``, then on the rest, and return all responses.

    Raises an error if there is no demand data, because no model can be trained.
    """
    requests = read_input(spark, data_dir, "forecast_requests")
    requests_dir = scratch_folder(spark, "inbox")
    batch_index = count_cutoffs_before(F.col("requested_at"), [restart])
    request_batches = deliver_batches(
        requests.withColumn("delivery_no", batch_index), requests_dir, deliveries=2
    )
    root = scratch_folder(spark, "service")
    intervals = TriggerIntervals(ingest=1, retrain=0.25, publish=0.25, answer=0.25)
    for raw_dir in raw_arrivals(spark, data_dir, [restart]):
        with DemandService(spark, raw_dir, requests_dir, root, intervals) as service:
            # Send requests only once the forecasts are up to date, so the responses do not depend on timing.
            service.catch_up()
            next(request_batches)
            service.catch_up()
    service.models.load()
    return service.answers()


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> str:
    return bootstrap_warehouse(
        spark, data_dir, scratch_folder(spark, "warehouse")
    ).location


def _star_after_stream(
    spark: SparkSession, data_dir: str, only: Column | None = None
) -> StarSchema:
    warehouse = _create_scratch_warehouse(spark, data_dir)
    calls = read_input(spark, data_dir, "warehouse_calls")
    replay(
        calls,
        lambda input_dir: start_warehouse_calls(
            spark, input_dir, warehouse, AVAILABLE_NOW, only
        ),
    )
    return read_star_schema(Snapshot.latest(spark, warehouse))
