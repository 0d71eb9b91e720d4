"""Warehouse reports and jobs that run against the tables in a data directory.

Jobs write to a new scratch location and return the stored output. The data directory is never modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.constraints import (
    find_orphans,
    find_existing_keys,
    with_key_conflict,
)
from orderloom.operators.history import get_current_versions
from orderloom.operators.merge import stack
from orderloom.schemas import FACT_ORDERS, TEXT, schema
from orderloom.session import run_concurrently, scratch_folder
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.snapshots import Snapshot
from orderloom.warehouse import audits, reports, summary
from orderloom.warehouse.summary import SUMMARY_TABLE
from orderloom.warehouse.tables import (
    CUSTOMER,
    DIMENSIONS,
    FACT_TABLE,
    OUTCOMES,
    PRODUCT,
    STAR_TABLES,
    Dimension,
    StarSchema,
    bootstrap_warehouse,
    read_table,
)

CALLS = "warehouse_calls"

# Foreign keys as (child table, child column, parent table). Each references the parent's id column.
REFERENCES = (
    ("store_orders", "customer_id", "store_customers"),
    ("store_deliveries", "order_id", "store_orders"),
    (FACT_TABLE, CUSTOMER.fact_column, CUSTOMER.table),
    (FACT_TABLE, PRODUCT.fact_column, PRODUCT.table),
)


def amount_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the customer's city at the time the order was loaded."""
    return reports.revenue_per_city(
        *read_inputs(spark, data_dir, FACT_TABLE, CUSTOMER.table)
    )


def revenue_by_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue by the customer's city at order time with revenue by their current city."""
    return reports.revenue_by_historical_and_current_city(
        *read_inputs(spark, data_dir, FACT_TABLE, CUSTOMER.table)
    )


def approx_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of customers who ordered from each city."""
    return reports.customers_per_city(
        *read_inputs(spark, data_dir, FACT_TABLE, CUSTOMER.table)
    )


def cities_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities in each customer's full version history."""
    return reports.city_counts(read_input(spark, data_dir, CUSTOMER.table))


def city_history_versus_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cities each customer has lived in with the cities they ordered from."""
    return reports.residence_and_order_cities(
        *read_inputs(spark, data_dir, FACT_TABLE, CUSTOMER.table)
    )


def customer_order_history(
    spark: SparkSession, data_dir: str, customer_id: str = "C1"
) -> DataFrame:
    """Return a customer's orders with the city and list price that applied to each."""
    return reports.order_history(_read_input_star(spark, data_dir), customer_id)


def total_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum list price minus amount paid across all orders."""
    return reports.price_gap(*read_inputs(spark, data_dir, FACT_TABLE, PRODUCT.table))


def price_gap_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum list price minus amount paid for each product."""
    return reports.price_gap_per_product(
        *read_inputs(spark, data_dir, FACT_TABLE, PRODUCT.table)
    )


def summary_amount_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by city from the stored order documents."""
    return reports.document_revenue_per_city(read_input(spark, data_dir, SUMMARY_TABLE))


def summary_cities_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cities each customer ordered from, using the stored order documents."""
    return reports.document_city_counts(read_input(spark, data_dir, SUMMARY_TABLE))


def summary_order_history(
    spark: SparkSession, data_dir: str, customer_id: str = "C1"
) -> DataFrame:
    """Return a customer's orders from the stored order documents."""
    return reports.document_order_history(
        read_input(spark, data_dir, SUMMARY_TABLE), customer_id
    )


def summary_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum list price minus amount paid across the stored order documents."""
    return reports.document_price_gap(read_input(spark, data_dir, SUMMARY_TABLE))


def filter_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every customer and product."""
    return _union_dimensions(
        [
            get_current_versions(read_input(spark, data_dir, dim.table), dim.key)
            for dim in DIMENSIONS
        ]
    )


def orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the star schema into one nine-column row per order."""
    return summary.order_documents(_read_input_star(spark, data_dir))


def upsert_orders_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order documents for all facts and return the updated summary table."""
    location = summary.bootstrap_summary(
        spark, data_dir, scratch_folder(spark, "summary")
    ).location
    return summary.sync_summary(
        spark, _create_scratch_warehouse(spark, data_dir), location, full=True
    ).read(SUMMARY_TABLE)


def summary_sync_since(
    spark: SparkSession, data_dir: str, last_sync: datetime = datetime(2025, 10, 1)
) -> DataFrame:
    """Incrementally sync facts loaded since ``last_sync`` and return all order documents with a ``synced`` flag."""
    pre_sync = summary.bootstrap_summary(
        spark, data_dir, scratch_folder(spark, "summary"), last_sync
    )
    post_sync = summary.sync_summary(
        spark, _create_scratch_warehouse(spark, data_dir), pre_sync.location
    )
    synced_ids_df = post_sync.ever_written(
        SUMMARY_TABLE, schema(order_id=TEXT), skip=pre_sync.folders(SUMMARY_TABLE)
    ).distinct()
    flagged_df = post_sync.read(SUMMARY_TABLE).join(
        synced_ids_df.withColumn("synced", F.lit(True)), "order_id", "left"
    )
    return flagged_df.fillna({"synced": False})


def document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every order as a JSON document and read the documents back."""
    export = summary.export_documents(
        spark,
        _create_scratch_warehouse(spark, data_dir),
        scratch_folder(spark, "export"),
    )
    return summary.read_exported_documents(spark, export)


def summary_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored document has drifted from the warehouse."""
    return audits.find_document_drift(
        orders_summary(spark, data_dir), read_input(spark, data_dir, SUMMARY_TABLE)
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product SCD2 versions with validity gaps, overlaps, or an incorrect current flag."""

    def audit_dimension(dimension: Dimension) -> DataFrame:
        return audits.find_scd2_violations(
            read_input(spark, data_dir, dimension.table), dimension
        )

    return stack(run_concurrently(spark, audit_dimension, DIMENSIONS))


def backdated_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reference a customer or product version that was not effective on the order date."""

    def audit_dimension(dimension: Dimension) -> DataFrame:
        return audits.find_version_mismatches(
            *read_inputs(spark, data_dir, FACT_TABLE, dimension.table), dimension
        )

    return stack(run_concurrently(spark, audit_dimension, DIMENSIONS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store and warehouse rows whose foreign key has no matching parent row."""

    def check_foreign_key(
        child_table: str, child_column: str, parent_table: str
    ) -> DataFrame:
        child_df, parent_df = read_inputs(spark, data_dir, child_table, parent_table)
        return find_orphans(child_df, child_column, parent_df.select("id")).select(
            F.lit(child_table).alias("child_table"),
            F.lit(child_column).alias("child_column"),
            F.col(child_df.columns[0]).cast("string").alias("child_key"),
            F.col(child_column).alias("missing_id"),
        )

    return stack(check_foreign_key(*reference) for reference in REFERENCES)


def _read_input_star(spark: SparkSession, data_dir: str) -> StarSchema:
    return StarSchema(*read_inputs(spark, data_dir, *STAR_TABLES))


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> str:
    return bootstrap_warehouse(
        spark, data_dir, scratch_folder(spark, "warehouse")
    ).location


def _union_dimensions(versions: Sequence[DataFrame]) -> DataFrame:
    """Union customer and product versions into a single DataFrame."""
    dimension_dfs = (
        df.withColumn("dimension", F.lit(dimension.name)).withColumnRenamed(
            dimension.key, "business_key"
        )
        for dimension, df in zip(DIMENSIONS, versions)
    )
    columns = [
        "dimension",
        "business_key",
        "id",
        "name",
        "email",
        "city",
        "category",
        "price",
        "start_date",
    ]
    return stack(dimension_dfs).select(columns)
