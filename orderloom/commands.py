"""CLI commands that wrap the jobs and take only paths and plain values.

Batches of calls and requests are read from Parquet or JSON Lines; streaming input directories contain Parquet.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.demand import incremental, totals
from orderloom.demand.baskets import read_baskets, split_by_weekday
from orderloom.forecast.evaluation import tune_forest
from orderloom.forecast.model import (
    ForestSettings,
    ModelStore,
    predict,
    train_model,
    filter_training_cells,
)
from orderloom.forecast.publish import publish_forecasts, read_forecasts
from orderloom.forecast.serve import (
    answer_with_fallback,
    deduplicate_requests,
    look_up_forecasts,
)
from orderloom.plans.calls_to_summary import carry_calls_to_summary
from orderloom.plans.demand_service import DemandService, TriggerIntervals
from orderloom.plans.split_to_demand import split_and_publish
from orderloom.schemas import FORECAST_REQUESTS, STORE_CALLS, WAREHOUSE_CALLS
from orderloom.sources.archive import archived_lines, restore_files
from orderloom.sources.formats import read_records
from orderloom.sources.inputs import read_input, register_views
from orderloom.sources.jdbc import Database
from orderloom.sources.snapshots import Snapshot
from orderloom.store.csv_load import count_rejected_lines, load_store
from orderloom.store.database import append_new_customers
from orderloom.store.engagement import add_cart_items, add_reviews
from orderloom.store.migration import REFERENCES, migrate_store
from orderloom.store.tables import attach_store
from orderloom.store.writes import apply_store_calls
from orderloom.streaming.batches import TriggerConfig
from orderloom.streaming.demand import start_basket_demand, start_file_demand
from orderloom.streaming.forecast import (
    start_serving,
    start_publishing,
    start_retraining,
)
from orderloom.streaming.store import start_customer_spend, start_store_calls
from orderloom.streaming.warehouse import (
    start_city_totals,
    start_summary_follower,
    start_summary_sync,
    start_warehouse_calls,
)
from orderloom.warehouse.load import apply_warehouse_calls
from orderloom.warehouse.summary import (
    bootstrap_summary,
    export_documents,
    extract_orders,
    sync_summary,
)
from orderloom.warehouse.tables import bootstrap_warehouse

SOME_LINES_FAILED = 3


def store_adopt(spark: SparkSession, data_dir: str, store: str) -> Snapshot:
    """Initialize a store from the Parquet tables in a data directory."""
    return attach_store(spark, data_dir, store)


def store_migrate(spark: SparkSession, data_dir: str, store: str) -> Snapshot:
    """Overwrite a store's tables with the source rows that satisfy their key and foreign key constraints."""
    return migrate_store(
        spark, {name: read_input(spark, data_dir, name) for name in REFERENCES}, store
    )


def store_load(spark: SparkSession, csv_dir: str, store: str) -> int:
    """Overwrite a store's tables from three CSV files. Exit with code 3 if any line is rejected."""
    rejected_counts = count_rejected_lines(load_store(spark, csv_dir, store))
    for (file_name, reason), count in rejected_counts.items():
        print(f"{file_name}: {count} {reason}")
    print(f"{sum(rejected_counts.values())} lines failed")
    return SOME_LINES_FAILED if rejected_counts else 0


def store_apply(
    spark: SparkSession, calls: str, store: str, unique_by: Sequence[str] = ()
) -> Snapshot:
    """Apply a batch of calls to a store: inserts and status updates, then cart items, then reviews."""
    calls_df = read_records(spark, calls, STORE_CALLS)
    apply_store_calls(spark, calls_df, store, unique_by)
    add_cart_items(spark, calls_df, store)
    return add_reviews(spark, calls_df, store)


def store_to_database(
    spark: SparkSession,
    calls: str,
    url: str,
    schema: str | None = None,
    properties_file: str | None = None,
) -> None:
    """Append new customers from a batch of calls to a relational database."""
    append_new_customers(
        spark,
        read_records(spark, calls, STORE_CALLS),
        _load_database_config(url, schema, properties_file),
    )


def warehouse_adopt(spark: SparkSession, data_dir: str, warehouse: str) -> Snapshot:
    """Initialize a warehouse from the Parquet tables in a data directory."""
    return bootstrap_warehouse(spark, data_dir, warehouse)


def warehouse_apply(
    spark: SparkSession, calls: str, warehouse: str, summary: str | None = None
) -> Snapshot:
    """Apply a batch of calls to a warehouse and optionally propagate the changes to a summary."""
    calls_df = read_records(spark, calls, WAREHOUSE_CALLS)
    if summary is None:
        return apply_warehouse_calls(spark, calls_df, warehouse)
    return carry_calls_to_summary(spark, calls_df, warehouse, summary)


def warehouse_extract(
    spark: SparkSession,
    url: str,
    location: str,
    schema: str | None = None,
    properties_file: str | None = None,
) -> Snapshot:
    """Extract denormalized orders from a star schema in a relational database."""
    return extract_orders(
        spark, _load_database_config(url, schema, properties_file), location
    )


def summary_adopt(
    spark: SparkSession,
    data_dir: str,
    summary: str,
    synced_until: datetime | None = None,
) -> Snapshot:
    """Initialize a summary from the order documents in a data directory."""
    return bootstrap_summary(spark, data_dir, summary, synced_until)


def summary_sync(
    spark: SparkSession, warehouse: str, summary: str, full: bool = False
) -> Snapshot:
    """Upsert the orders loaded since the last sync, or all orders, into a summary."""
    return sync_summary(spark, warehouse, summary, full)


def summary_export(spark: SparkSession, warehouse: str, location: str) -> str:
    """Export a warehouse's orders as JSON Lines."""
    return export_documents(spark, warehouse, location)


def baskets_split(spark: SparkSession, baskets: str, location: str) -> str:
    """Partition Parquet or CSV baskets into one directory of CSV files per weekday."""
    return split_by_weekday(
        spark, read_baskets(spark, baskets, as_written=True), location
    )


def baskets_publish(
    spark: SparkSession, baskets: str, location: str, first_run_up_to: int = 3
) -> DataFrame:
    """Partition baskets by weekday, run the full and incremental demand jobs, and publish their CSV output."""
    return split_and_publish(
        spark, read_baskets(spark, baskets), location, first_run_up_to
    )


def demand_full(spark: SparkSession, baskets: str, demand: str) -> Snapshot:
    """Rebuild the demand table from Parquet or CSV baskets."""
    return totals.rebuild_from_baskets(spark, read_baskets(spark, baskets), demand)


def demand_from_files(spark: SparkSession, raw_dir: str, demand: str) -> Snapshot:
    """Rebuild the demand table from all directories of raw basket files."""
    return totals.rebuild_from_files(spark, raw_dir, demand)


def demand_ingest(
    spark: SparkSession, raw_dir: str, demand: str, recount: bool = False
) -> Snapshot:
    """Ingest new day partitions into the demand table, or reset the watermark and reprocess all partitions."""
    if recount:
        incremental.reset_watermark(spark, demand)
    return incremental.ingest_new_days(spark, raw_dir, demand)


def demand_publish(spark: SparkSession, demand: str) -> Snapshot:
    """Refresh the demand table's CSV export, for example after a streaming run."""
    return totals.publish_demand(totals.find_first_demand_snapshot(spark, [demand]))


def model_train(
    spark: SparkSession,
    models: str,
    demand: Sequence[str],
    num_trees: int = ForestSettings.num_trees,
    max_depth: int = ForestSettings.max_depth,
) -> Snapshot:
    """Train a model on the first demand table that exists and save it."""
    return train_model(
        demand, ModelStore(spark, models), ForestSettings(num_trees, max_depth)
    )


def model_tune(spark: SparkSession, models: str, demand: Sequence[str]) -> DataFrame:
    """Tune random forest hyperparameters on held-out demand and save a model trained with the best ones."""
    training_df = filter_training_cells(
        totals.read_demand(totals.find_first_demand_snapshot(spark, demand))
    )
    return tune_forest(training_df, ModelStore(spark, models))


def forecasts_publish(
    spark: SparkSession, models: str, forecasts: str, demand: Sequence[str]
) -> Snapshot:
    """Publish the saved model's forecast for every weekday, hour and known category."""
    return publish_forecasts(demand, ModelStore(spark, models), forecasts)


def forecasts_answer(
    spark: SparkSession,
    requests: str,
    forecasts: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Serve requests from published forecasts, a saved model, or forecasts with the model as a fallback."""
    return _answer_requests(
        deduplicate_requests(read_records(spark, requests, FORECAST_REQUESTS)),
        forecasts,
        models,
    )


def forecasts_ask(
    spark: SparkSession,
    day: int,
    hour: int,
    category: str,
    forecasts: str | None = None,
    models: str | None = None,
) -> DataFrame:
    """Serve one request from published forecasts, a saved model, or forecasts with the model as a fallback."""
    request_df = spark.sql(
        "SELECT ? AS day_of_week, ? AS hour_of_day, ? AS category",
        [day, hour, category],
    )
    return _answer_requests(request_df, forecasts, models)


def stream_store(
    spark: SparkSession, inbox: str, store: str, every: float = 4, once: bool = False
) -> StreamingQuery:
    """Apply store calls as they arrive."""
    return start_store_calls(spark, inbox, store, _build_trigger(every, once))


def stream_spend(
    spark: SparkSession,
    inbox: str,
    store: str,
    location: str,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Update spend per customer as store calls arrive."""
    return start_customer_spend(
        spark, inbox, store, location, _build_trigger(every, once)
    )


def stream_warehouse(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    summary: str | None = None,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Apply warehouse calls as they arrive and optionally propagate the changes to a summary."""
    return start_warehouse_calls(
        spark, inbox, warehouse, _build_trigger(every, once), summary_location=summary
    )


def stream_follow(
    spark: SparkSession,
    warehouse: str,
    summary: str,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Keep a summary in sync with a warehouse written by other jobs."""
    return start_summary_follower(
        spark, warehouse, summary, _build_trigger(every, once)
    )


def stream_summary(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    summary: str,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Sync a summary as fact rows arrive."""
    return start_summary_sync(
        spark, inbox, warehouse, summary, _build_trigger(every, once)
    )


def stream_cities(
    spark: SparkSession,
    inbox: str,
    warehouse: str,
    location: str,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Update revenue per city as fact rows arrive."""
    return start_city_totals(
        spark, inbox, warehouse, location, _build_trigger(every, once)
    )


def stream_baskets(
    spark: SparkSession,
    inbox: str,
    columns_from: str,
    demand: str,
    every: float = 4,
    once: bool = False,
    publish_csv: bool = False,
) -> StreamingQuery:
    """Update the demand table as baskets arrive, using the schema of a given basket file."""
    basket_schema = read_baskets(spark, columns_from).schema
    return start_basket_demand(
        spark, inbox, basket_schema, demand, _build_trigger(every, once), publish_csv
    )


def stream_files(
    spark: SparkSession,
    raw_dir: str,
    demand: str,
    every: float = 4,
    once: bool = False,
    publish_csv: bool = False,
) -> StreamingQuery:
    """Update the demand table as raw files land in day partitions."""
    return start_file_demand(
        spark, raw_dir, demand, _build_trigger(every, once), publish_csv
    )


def stream_models(
    spark: SparkSession, demand: str, models: str, every: float = 20, once: bool = False
) -> StreamingQuery:
    """Retrain whenever the demand table changes."""
    return start_retraining(
        demand, ModelStore(spark, models), _build_trigger(every, once)
    )


def stream_forecasts(
    spark: SparkSession,
    demand: str,
    models: str,
    forecasts: str,
    every: float = 20,
    once: bool = False,
) -> StreamingQuery:
    """Republish whenever a new model is saved or the forecasts are missing."""
    return start_publishing(
        demand, ModelStore(spark, models), forecasts, _build_trigger(every, once)
    )


def stream_answers(
    spark: SparkSession,
    inbox: str,
    forecasts: str,
    location: str,
    every: float = 4,
    once: bool = False,
) -> StreamingQuery:
    """Serve incoming requests from the published forecasts."""
    return start_serving(spark, inbox, forecasts, location, _build_trigger(every, once))


def serve(
    spark: SparkSession,
    raw_dir: str,
    inbox: str,
    root: str,
    poll: float = 4,
    refresh: float = 20,
) -> None:
    """Run file ingestion, retraining, publishing and request serving concurrently until stopped."""
    intervals = TriggerIntervals(
        ingest=poll, retrain=refresh, publish=refresh, answer=poll
    )
    with DemandService(spark, raw_dir, inbox, root, intervals) as service:
        service.run()


def restore(spark: SparkSession, data_dir: str, folder: str, root: str) -> None:
    """Restore one directory's files from the landing archive."""
    restore_files(archived_lines(spark, data_dir, folder), root)


def status(spark: SparkSession, location: str) -> Snapshot:
    """Show the version, state and table paths of a location's latest snapshot."""
    return Snapshot.latest(spark, location)


def compact(spark: SparkSession, location: str) -> Snapshot:
    """Compact each fragmented table at a location into a single plain Parquet directory."""
    return Snapshot.latest(spark, location).compact()


def sql(spark: SparkSession, statement: str, folders: Sequence[str]) -> DataFrame:
    """Run Spark SQL over the tables in the given data directories and snapshot locations."""
    for folder in folders:
        register_views(spark, folder)
    return spark.sql(statement)


def _answer_requests(
    requests_df: DataFrame, forecasts: str | None, models: str | None
) -> DataFrame:
    if forecasts is None and models is None:
        raise ValueError("give --forecasts, --models or both")
    model = (
        None
        if models is None
        else ModelStore(requests_df.sparkSession, models).load().model
    )
    if forecasts is None:
        return predict(model, requests_df)
    forecasts_df = read_forecasts(Snapshot.latest(requests_df.sparkSession, forecasts))
    return (
        look_up_forecasts(requests_df, forecasts_df)
        if model is None
        else answer_with_fallback(requests_df, forecasts_df, model)
    )


def _build_trigger(every: float, once: bool) -> TriggerConfig:
    return TriggerConfig(None if once else every)


def _load_database_config(
    url: str, schema: str | None, properties_file: str | None
) -> Database:
    """Build the database config, reading credentials from a JSON file to keep them out of the process list."""
    return Database(
        url,
        json.loads(Path(properties_file).read_text()) if properties_file else {},
        schema,
    )
