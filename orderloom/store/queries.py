"""Entry points that run the store's reports and jobs on the tables in a data directory.

Jobs write to a new scratch location and return the data written there. The data directory is never modified.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.merge import stack
from orderloom.operators.numbering import with_row_number
from orderloom.schemas import STORE_CUSTOMERS, STORE_DELIVERIES
from orderloom.session import scratch_folder
from orderloom.sources.archive import archived_lines, restore_files
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.snapshots import Snapshot
from orderloom.store import reports
from orderloom.store.csv_load import STORE_FILES, load_store
from orderloom.store.engagement import (
    add_cart_items,
    add_reviews,
    cart_calls_with_defaults,
)
from orderloom.store.migration import REFERENCES, migrate_store
from orderloom.store.tables import (
    ANSWERS,
    CART_ITEMS,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_CALLS,
    REJECTED_LINES,
    REJECTED_ROWS,
    REVIEWS,
    attach_store,
    read_table,
    recreate_tables,
)
from orderloom.store.writes import (
    ADD_CUSTOMER,
    ADD_ORDER,
    UPDATE_STATUS,
    apply_store_calls,
)

CALLS = "store_calls"


def list_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers sorted by name."""
    return reports.customers_by_name(read_input(spark, data_dir, CUSTOMERS))


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of orders."""
    return reports.order_count(read_input(spark, data_dir, ORDERS))


def orders_by_customer_name(
    spark: SparkSession, data_dir: str, name: str = "Orsolene Vantrick"
) -> DataFrame:
    """Return the orders of all customers with the given name, sorted by date."""
    return reports.orders_for_customer_name(
        *read_inputs(spark, data_dir, CUSTOMERS, ORDERS), name
    )


def undelivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deliveries with their order and customer details."""
    return reports.open_deliveries(
        *read_inputs(spark, data_dir, CUSTOMERS, ORDERS, DELIVERIES)
    ).drop("delivery_id")


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend per customer, highest spend first."""
    return reports.customers_by_spend(*read_inputs(spark, data_dir, CUSTOMERS, ORDERS))


def repeat_customers(
    spark: SparkSession, data_dir: str, min_orders: int = 2
) -> DataFrame:
    """Return order count and spend for customers with at least ``min_orders`` orders."""
    return reports.frequent_customers(
        *read_inputs(spark, data_dir, CUSTOMERS, ORDERS), min_orders
    )


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and sales per product category."""
    return reports.sales_per_category(read_input(spark, data_dir, ORDERS))


def top_category(spark: SparkSession, data_dir: str, count: int = 1) -> DataFrame:
    """Return the top ``count`` product categories by sales."""
    return reports.best_selling_categories(read_input(spark, data_dir, ORDERS), count)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of order value per category."""
    return reports.order_value_quantiles(read_input(spark, data_dir, ORDERS))


def store_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store's CSV files and return the outcome of each line."""
    store = _load_archived_store(spark, data_dir)
    rejected = store.read(REJECTED_LINES).select(
        F.substring_index("file_path", ".", 1).alias("table_name"),
        F.col("line_no").alias("id"),
        F.col("reason").alias("outcome"),
    )
    return stack(
        [rejected, _loaded_records(store).withColumn("outcome", F.lit("loaded"))]
    )


def typed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the store's CSV files and return the typed rows of all three tables."""
    return _loaded_records(_load_archived_store(spark, data_dir))


def customer_spend_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer and order CSV files and report each customer's order count and spend."""
    store = _load_archived_store(spark, data_dir, with_deliveries=False)
    return reports.spend_per_customer(store.read(CUSTOMERS), store.read(ORDERS))


def recreate_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Recreate a store's orders table with the declared schema and return its contents."""
    store = attach_store(spark, data_dir, location or scratch_folder(spark, "store"))
    return (
        recreate_tables(store, {ORDERS: read_input(spark, data_dir, ORDERS)})
        .read(ORDERS)
        .drop("seq")
    )


def migrate_store_with_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate customers, orders and deliveries, enforcing key constraints, and return the outcome of each row."""
    tables = {name: read_input(spark, data_dir, name) for name in REFERENCES}
    store = migrate_store(spark, tables, scratch_folder(spark, "store"))
    results = []
    for name, foreign_key in REFERENCES.items():
        df = stack(
            [
                store.read(name),
                store.read(REJECTED_ROWS).filter(F.col("table_name") == name),
            ]
        )
        parent_id = F.col(foreign_key) if foreign_key else F.lit(None)
        results.append(
            df.select(
                F.lit(name.removeprefix("store_")),
                "id",
                parent_id,
                F.nvl("reason", F.lit("loaded")),
            )
        )
    return stack(
        result.toDF("table_name", "id", "parent_id", "outcome") for result in results
    )


def store_apply_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending inserts and status updates and return the outcome of each call."""
    return read_table(_store_after_calls(spark, data_dir), ANSWERS)


def append_customers(
    spark: SparkSession, data_dir: str, unique_by: Sequence[str] = ("email",)
) -> DataFrame:
    """Apply the pending customer inserts, rejecting duplicates on ``unique_by``, and return all customers."""
    return _store_after_calls(
        spark, data_dir, F.col("op") == ADD_CUSTOMER, unique_by
    ).read(CUSTOMERS)


def append_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending customer and order inserts and return all orders."""
    return _store_after_calls(
        spark, data_dir, F.col("op").isin(ADD_CUSTOMER, ADD_ORDER)
    ).read(ORDERS)


def append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending calls and return the deliveries with their final statuses."""
    return _store_after_calls(spark, data_dir).read(DELIVERIES).drop("status_seq")


def update_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending status updates to existing deliveries and return each delivery with its update count."""
    store = _store_after_calls(
        spark, data_dir, (F.col("op") == UPDATE_STATUS) & F.col("parent_seq").isNull()
    )
    updates = (
        read_table(store, ANSWERS)
        .filter("accepted")
        .groupBy(F.col("row_id").alias("id"))
    )
    return (
        store.read(DELIVERIES)
        .select(STORE_DELIVERIES.names)
        .join(updates.agg(F.count("*").alias("update_count")), "id", "left")
        .fillna({"update_count": 0})
    )


def undelivered_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending calls and return the deliveries that are still open."""
    store = _store_after_calls(spark, data_dir)
    return reports.open_deliveries(
        store.read(CUSTOMERS), store.read(ORDERS), store.read(DELIVERIES)
    )


def category_sales_after_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and sales per category before and after inserting the pending orders."""
    return reports.category_sales_change(
        append_orders(spark, data_dir), is_new=F.col("seq").isNotNull()
    )


def load_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cart items from the pending calls and return the outcome of each call."""
    store = add_cart_items(
        spark,
        read_input(spark, data_dir, CALLS),
        _create_scratch_store(spark, data_dir),
    )
    return _read_call_outcomes(store, CART_ITEMS)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews from the pending calls and return the outcome of each call."""
    store = add_reviews(
        spark,
        read_input(spark, data_dir, CALLS),
        _create_scratch_store(spark, data_dir),
    )
    return _read_call_outcomes(store, REVIEWS)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cart items and reviews, then report each product's sales, cart demand and rating."""
    calls = read_input(spark, data_dir, CALLS)
    location = _create_scratch_store(spark, data_dir)
    add_cart_items(spark, calls, location)
    store = add_reviews(spark, calls, location)
    return reports.product_metrics(
        *(read_table(store, name) for name in (ORDERS, CART_ITEMS, REVIEWS))
    )


def next_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending new customers with the ids they will be assigned."""
    calls = read_input(spark, data_dir, CALLS).filter(F.col("op") == ADD_CUSTOMER)
    new_customers = calls.select("seq", "name", "email", "phone", "address").distinct()
    last_id = read_input(spark, data_dir, CUSTOMERS).agg(F.max("id")).first()[0] or 0
    return with_row_number(new_customers, "id", "seq", after=last_id).select(
        *STORE_CUSTOMERS.names, "seq"
    )


def pending_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending cart items with defaults applied."""
    items = cart_calls_with_defaults(read_input(spark, data_dir, CALLS))
    return items.select(
        "seq", "customer_id", "product_id", "quantity", "added_at"
    ).distinct()


def _load_archived_store(
    spark: SparkSession, data_dir: str, with_deliveries: bool = True
) -> Snapshot:
    """Restore the store's CSV files from the landing archive and load them into a new store.

    Empty files are not recorded in the archive, so a missing file is treated as empty.
    """
    patterns = [
        re.escape(file.name)
        for file in STORE_FILES
        if with_deliveries or file.table != DELIVERIES
    ]
    csv_dir = restore_files(
        archived_lines(spark, data_dir, "store", "|".join(patterns))
    )
    return load_store(
        spark, csv_dir, scratch_folder(spark, "store"), with_deliveries, missing_ok=True
    )


def _loaded_records(store: Snapshot) -> DataFrame:
    return stack(
        store.read(file.table).select(
            F.lit(file.name.removesuffix(".csv")).alias("table_name"),
            *file.columns.names,
        )
        for file in STORE_FILES
    )


def _create_scratch_store(spark: SparkSession, data_dir: str) -> str:
    return attach_store(spark, data_dir, scratch_folder(spark, "store")).location


def _store_after_calls(
    spark: SparkSession,
    data_dir: str,
    only: Column | None = None,
    unique_by: Sequence[str] = (),
) -> Snapshot:
    calls = read_input(spark, data_dir, CALLS)
    location = _create_scratch_store(spark, data_dir)
    return apply_store_calls(
        spark, calls if only is None else calls.filter(only), location, unique_by
    )


def _read_call_outcomes(store: Snapshot, table: str) -> DataFrame:
    loaded = read_table(store, table)
    rejected = read_table(store, REJECTED_CALLS).withColumnRenamed("reason", "outcome")
    calls = stack([loaded.withColumn("outcome", F.lit("loaded")), rejected])
    return calls.select("seq", "outcome", *loaded.drop("seq").columns)
