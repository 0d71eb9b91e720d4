"""Listing queries over the tables in a data directory or storage location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand.queries import unpivot_categories
from orderloom.forecast.serve import deduplicate_requests
from orderloom.functions.numbers import parse_finite_double, format_two_decimals
from orderloom.functions.slots import HOURS, WEEKDAYS, forecast_key
from orderloom.operators.joins import join_per_key
from orderloom.session import scratch_folder
from orderloom.sources.formats import read_csv, write_single_csv
from orderloom.sources.inputs import read_input, read_inputs
from orderloom.sources.snapshots import Export, Snapshot
from orderloom.store.reports import DELIVERED, delivery_details
from orderloom.store.tables import CUSTOMERS, DELIVERIES, ORDERS
from orderloom.store.writes import ADD_ORDER
from orderloom.warehouse.summary import SUMMARY_TABLE, flatten_orders
from orderloom.warehouse.tables import (
    CUSTOMER,
    FACT_TABLE,
    PRODUCT,
    STAR_TABLES,
    StarSchema,
)

_ORDER_FIELDS = [
    "customer_id",
    "order_date",
    "total_amount",
    "product_id",
    "product_category",
    "product_name",
]


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's date, product and amount, without customer columns."""
    return read_input(spark, data_dir, ORDERS).selectExpr(
        "id AS order_id",
        "order_date",
        "product_category AS category",
        "product_name AS product",
        "total_amount",
    )


def orders_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines sorted by date ascending, nulls last."""
    return order_lines(spark, data_dir).orderBy(
        F.asc_nulls_last("order_date"), "order_id"
    )


def deliveries_in_status(
    spark: SparkSession, data_dir: str, status: str = DELIVERED
) -> DataFrame:
    """Return deliveries whose status exactly matches ``status``."""
    return read_input(spark, data_dir, DELIVERIES).filter(F.col("status") == status)


def deliveries_in_other_status(
    spark: SparkSession, data_dir: str, status: str = DELIVERED
) -> DataFrame:
    """Return deliveries with a non-null status other than ``status``."""
    return read_input(spark, data_dir, DELIVERIES).filter(F.col("status") != status)


def deliveries_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries per raw status value, which also reveals misspelled statuses."""
    return (
        read_input(spark, data_dir, DELIVERIES)
        .groupBy("status")
        .agg(F.count("*").alias("deliveries"))
    )


def deliveries_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each order's deliveries, both in total and with a non-null delivery date."""
    orders, deliveries = read_inputs(spark, data_dir, ORDERS, DELIVERIES)
    counts = deliveries.groupBy("order_id").agg(
        F.count("id").alias("deliveries"),
        F.count("delivery_date").alias("dated_deliveries"),
    )
    return (
        orders.selectExpr("id AS order_id")
        .join(counts, "order_id", "left")
        .fillna(0, counts.columns[1:])
    )


def orders_in_several_deliveries(
    spark: SparkSession, data_dir: str, min_deliveries: int = 2
) -> DataFrame:
    """Return orders with at least ``min_deliveries`` deliveries."""
    counts = (
        read_input(spark, data_dir, DELIVERIES)
        .groupBy("order_id")
        .agg(F.count("*").alias("deliveries"))
    )
    return counts.filter(F.col("deliveries") >= min_deliveries)


def all_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivery to its order and customer."""
    return delivery_details(
        *read_inputs(spark, data_dir, CUSTOMERS, ORDERS, DELIVERIES)
    )


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer, dropping unmatched orders."""
    customers, orders = read_inputs(spark, data_dir, CUSTOMERS, ORDERS)
    order_details = orders.selectExpr(
        "customer_id", "id AS order_id", "order_date", "total_amount"
    )
    return _select_customer_columns(customers).join(order_details, "customer_id")


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to orders. A customer without orders appears once, with null order columns."""
    customers, orders = read_inputs(spark, data_dir, CUSTOMERS, ORDERS)
    # Spark cannot split a skewed key on the nullable side of an outer join, so union an inner and an anti join.
    unmatched = _select_customer_columns(customers).join(
        orders.select("customer_id").distinct(), "customer_id", "anti"
    )
    return orders_with_customer(spark, data_dir).unionByName(
        unmatched, allowMissingColumns=True
    )


def pending_orders_of_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending orders that reference an existing customer by ID."""
    calls, customers = read_inputs(spark, data_dir, "store_calls", CUSTOMERS)
    orders = calls.filter((F.col("op") == ADD_ORDER) & F.col("parent_seq").isNull())
    return (
        orders.select("seq", *_ORDER_FIELDS)
        .distinct()
        .join(customers, F.col("customer_id") == F.col("id"), "semi")
    )


def stored_and_pending_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and pending orders. Separate orders with identical values are not deduplicated."""
    orders, calls = read_inputs(spark, data_dir, ORDERS, "store_calls")
    pending_orders = (
        calls.filter(F.col("op") == ADD_ORDER).select("seq", *_ORDER_FIELDS).distinct()
    )
    return orders.select(_ORDER_FIELDS).union(pending_orders.select(_ORDER_FIELDS))


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per day and product category."""
    by_day_and_category = read_input(spark, data_dir, ORDERS).groupBy(
        "order_date", "product_category"
    )
    return by_day_and_category.agg(F.sum("total_amount").alias("total_sales_amount"))


def average_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per product category, as a decimal."""
    by_category = read_input(spark, data_dir, ORDERS).groupBy("product_category")
    return by_category.agg(F.avg("total_amount").alias("average_order_value"))


def buyers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct customer count per product category."""
    by_category = read_input(spark, data_dir, ORDERS).groupBy("product_category")
    return by_category.agg(F.count_distinct("customer_id").alias("buyers"))


def products_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products sorted by order count, then by sales, both descending."""
    return (
        read_input(spark, data_dir, ORDERS)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("number_of_orders"),
            F.sum("total_amount").alias("total_sales_amount"),
        )
        .orderBy(
            F.desc("number_of_orders"),
            F.desc_nulls_first("total_sales_amount"),
            F.asc_nulls_last("product_id"),
        )
    )


def most_ordered_products(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` most ordered products. Each task keeps only its top rows, avoiding a full sort."""
    return products_by_orders(spark, data_dir).limit(count)


def pinned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact row to the customer and product versions it references, keeping amounts as exact decimals."""
    return flatten_orders(StarSchema(*read_inputs(spark, data_dir, *STAR_TABLES)))


def order_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's discount as the list price minus the amount paid."""
    facts, products = read_inputs(spark, data_dir, FACT_TABLE, PRODUCT.table)
    orders_with_price = facts.join(products, F.col("id") == F.col("product_dim_id"))
    return orders_with_price.selectExpr(
        "order_id", "price", "amount", "price - amount AS price_minus_amount"
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the amount paid across the fact table; null if the table is empty."""
    return read_input(spark, data_dir, FACT_TABLE).agg(
        F.sum("amount").alias("total_amount")
    )


def converted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each amount to a double (document format), then to a string (key-value format), and parse it back."""
    return (
        read_input(spark, data_dir, FACT_TABLE)
        .select("order_id", "amount", F.col("amount").cast("double").alias("as_double"))
        .withColumn("as_text", format_two_decimals(F.col("as_double")))
        .withColumn("read_back", parse_finite_double(F.col("as_text")))
    )


def pending_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending warehouse inserts for customers that have no current dimension row."""
    calls, customers = read_inputs(spark, data_dir, "warehouse_calls", CUSTOMER.table)
    current_ids = customers.filter("is_current").select("customer_id").distinct()
    inserts = join_per_key(
        calls.filter(F.col("op") == CUSTOMER.add_op),
        current_ids,
        ["customer_id"],
        "anti",
    )
    return inserts.select("seq", "customer_id", "name", "email", "city").distinct()


def ordered_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct non-null cities in each customer's summary documents into a sorted array."""
    cities = (
        read_input(spark, data_dir, SUMMARY_TABLE)
        .select("customer_id", "customer_city")
        .distinct()
    )
    return cities.groupBy("customer_id").agg(
        F.sort_array(F.collect_set("customer_city")).alias("cities")
    )


def moving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered from more than one city, ignoring nulls."""
    return (
        ordered_cities(spark, data_dir)
        .withColumn("city_count", F.size("cities"))
        .filter("city_count > 1")
    )


def sold_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories with at least one item sold."""
    return unpivot_categories(spark, data_dir).select("category").distinct()


def items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum items sold per category, excluding zero, negative and null counts."""
    return (
        unpivot_categories(spark, data_dir)
        .groupBy("category")
        .agg(F.sum("items_count").alias("items_count"))
    )


def hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's average demand per hour of the week, with the same rounding as forecasts."""
    rate = format_two_decimals(
        F.col("items_count") / (len(WEEKDAYS) * len(HOURS))
    ).cast("double")
    return items_per_category(spark, data_dir).select(
        "category", rate.alias("items_per_hour")
    )


def items_per_category_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export :func:`items_per_category` as a single CSV file with a header, and read that file back."""
    totals = items_per_category(spark, data_dir)
    csv_export = Export(
        lambda folder: write_single_csv(totals, folder, "items_per_category.csv")
    )
    snapshot = Snapshot.latest(spark, scratch_folder(spark, "export")).commit(
        {"items_per_category": csv_export}
    )
    return read_csv(
        spark, snapshot.path("items_per_category"), totals.schema, multi_line=True
    )


def request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate forecast requests and add their lookup keys."""
    return deduplicate_requests(
        read_input(spark, data_dir, "forecast_requests")
    ).withColumn("key", forecast_key())


def _select_customer_columns(customers: DataFrame) -> DataFrame:
    return customers.selectExpr("id AS customer_id", "name AS customer_name", "email")
