"""Reports over the star schema, and their counterparts over the denormalized order documents.

Facts are pre-aggregated by dimension version, so each dimension join processes one row per version
regardless of how many orders a customer or product has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.functions.numbers import sum_money
from orderloom.operators.history import get_current_versions
from orderloom.operators.joins import broadcast_if_small, join_per_key
from orderloom.operators.merge import stack
from orderloom.session import checkpoint
from orderloom.warehouse.tables import CUSTOMER, PRODUCT, Dimension, StarSchema

TOTAL_MONEY = DecimalType(20, 2)
HISTORY_COLUMNS = [
    "order_id",
    "order_date",
    "customer_city",
    "product_name",
    "product_price",
    "amount",
]

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def city_totals(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order count, revenue and latest load time, grouped by the customer's city at load time."""
    version_totals = _aggregate_by_version(
        facts,
        customers,
        CUSTOMER,
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return merge_city_totals(version_totals)


def merge_city_totals(partial_totals: DataFrame) -> DataFrame:
    """Combine partial results of :func:`city_totals`."""
    return partial_totals.groupBy("city").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").cast(TOTAL_MONEY).alias("total_amount"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def revenue_per_city(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue by the customer's city at load time, highest first."""
    return (
        city_totals(facts, customers)
        .select("city", "total_amount")
        .orderBy(F.desc("total_amount"), "city")
    )


def revenue_by_historical_and_current_city(
    facts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return revenue per city, attributed both by the customer's city at order time and by their current city."""
    revenue = _aggregate_by_version(
        facts, customers, CUSTOMER, F.sum("amount").alias("paid")
    )
    revenue = checkpoint(revenue.select("customer_id", "city", "paid"))
    current_cities = get_current_versions(
        customers.select("id", "customer_id", "city", "is_current"), "customer_id"
    )
    historical_revenue = revenue.select(
        "city", F.col("paid").alias("historical_amount")
    )
    current_revenue = (
        revenue.groupBy("customer_id")
        .agg(F.sum("paid").alias("current_amount"))
        .join(current_cities, "customer_id", "left")
    )
    agg_exprs = (
        F.zeroifnull(F.sum(name)).cast(TOTAL_MONEY).alias(name)
        for name in ("historical_amount", "current_amount")
    )
    return (
        stack([historical_revenue, current_revenue.select("city", "current_amount")])
        .groupBy("city")
        .agg(*agg_exprs)
    )


def customers_per_city(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the exact order count and approximate distinct customer count per city."""
    # Hash the id first because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS)
    return (
        _aggregate_by_version(facts, customers, CUSTOMER, F.count("*").alias("orders"))
        .groupBy("city")
        .agg(
            F.sum("orders").alias("order_count"),
            F.hll_sketch_estimate(sketch).alias("approx_customers"),
        )
    )


def city_counts(customers: DataFrame) -> DataFrame:
    """Count the distinct cities in each customer's history, excluding nulls."""
    return (
        customers.groupBy("customer_id")
        .agg(F.count_distinct("city").alias("city_count"))
        .orderBy("customer_id")
    )


def residence_and_order_cities(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """List the cities each customer lived in and those they ordered from, to reconcile the two city count reports."""
    referenced_ids = (
        facts.select(F.col("customer_dim_id").alias("id"))
        .distinct()
        .withColumn("used", F.lit(True))
    )
    city, has_orders = F.col("city"), F.col("ordered")
    return (
        customers.join(referenced_ids, "id", "left")
        .groupBy("customer_id", "city")
        .agg((F.count("used") > 0).alias("ordered"))
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(city)).alias("lived_cities"),
            F.sort_array(F.collect_list(F.when(has_orders, city))).alias(
                "ordered_cities"
            ),
            F.count(F.when(~has_orders, city))
            .cast("int")
            .alias("cities_without_orders"),
            F.bool_or(has_orders & city.isNull()).alias("ordered_without_city"),
        )
    )


def order_history(star: StarSchema, customer_id: str) -> DataFrame:
    """Return a customer's orders, oldest first, with the city and list price that applied to each."""
    versions = star.customers.filter(F.col("customer_id") == customer_id)
    cities = broadcast_if_small(
        versions.selectExpr("id AS customer_dim_id", "city AS customer_city")
    )
    products = star.products.selectExpr(
        "id AS product_dim_id", "name AS product_name", "price AS product_price"
    )
    return (
        star.facts.join(cities, "customer_dim_id")
        .join(products, "product_dim_id")
        .select(HISTORY_COLUMNS)
        .orderBy("order_date", "order_id")
    )


def price_gap(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sum list price at load time minus amount paid over all orders. The total is null if there are no orders."""
    version_totals = _aggregate_by_version(
        facts,
        products,
        PRODUCT,
        F.count("*").alias("orders"),
        F.sum("amount").alias("paid"),
    )
    total_gap = F.sum(F.col("price") * F.col("orders") - F.col("paid"))
    return version_totals.agg(
        total_gap.cast("decimal(21,2)").alias("total_price_minus_amount")
    )


def price_gap_per_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Return :func:`price_gap` per product, with the number of discounted orders."""
    order_count = F.col("orders")
    counts_by_amount = facts.groupBy(F.col("product_dim_id").alias("id"), "amount").agg(
        F.count("*").alias("orders")
    )
    return (
        join_per_key(counts_by_amount, products, ["id"])
        .groupBy("product_id")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.count_distinct("id").alias("versions_sold"),
            F.sum(
                F.when(F.col("amount") < F.col("price"), order_count).otherwise(0)
            ).alias("discounted_orders"),
            F.sum(F.col("price") * order_count).cast(TOTAL_MONEY).alias("list_total"),
            F.sum(F.col("amount") * order_count).cast(TOTAL_MONEY).alias("paid_total"),
        )
        .withColumn("price_minus_amount", F.col("list_total") - F.col("paid_total"))
    )


def document_revenue_per_city(documents: DataFrame) -> DataFrame:
    """Return revenue per city, highest first. Revenue is 0 for a city whose amounts are all null."""
    return (
        documents.groupBy(F.col("customer_city").alias("city"))
        .agg(sum_money(F.col("amount")).alias("total_amount"))
        .orderBy(F.desc("total_amount"), "city")
    )


def document_city_counts(documents: DataFrame) -> DataFrame:
    """Count the distinct cities each customer ordered from. Unlike in :func:`city_counts`, null counts as a city."""
    cities = documents.select("customer_id", "customer_city").distinct()
    return (
        cities.groupBy("customer_id")
        .agg(F.count("*").alias("city_count"))
        .orderBy("customer_id")
    )


def document_order_history(documents: DataFrame, customer_id: str) -> DataFrame:
    """Return a customer's orders in ascending date order, nulls first."""
    customer_orders = documents.filter(F.col("customer_id") == customer_id)
    return customer_orders.select(HISTORY_COLUMNS).orderBy("order_date", "order_id")


def document_price_gap(documents: DataFrame) -> DataFrame:
    """Sum list price minus amount paid over documents where both are non-null. Empty input returns no rows."""
    total_gap = sum_money(F.col("product_price") - F.col("amount")).alias(
        "total_price_minus_amount"
    )
    return (
        documents.agg(total_gap, F.count("*").alias("documents"))
        .filter("documents > 0")
        .drop("documents")
    )


def _aggregate_by_version(
    facts: DataFrame, versions: DataFrame, dimension: Dimension, *agg_exprs: Column
) -> DataFrame:
    return (
        facts.groupBy(F.col(dimension.fact_column).alias("id"))
        .agg(*agg_exprs)
        .join(versions, "id")
    )
