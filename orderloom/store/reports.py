"""Reports over customers, orders and deliveries.

Nulls sort as in a relational database: last when ascending, first when descending. Every sort ends with a
unique tiebreaker column, which makes the order deterministic and lets Spark spread ties across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.numbering import with_rank
from orderloom.schemas import STORE_CUSTOMERS, STORE_MONEY

DELIVERED = "Delivered"

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The KLL sketch is exact up to this many values. Beyond that, the rank error is at most about 0.0004.
QUANTILE_SKETCH_SIZE = 8192


def customers_by_name(customers: DataFrame) -> DataFrame:
    """Return all customers sorted by name, with ``name_rank``. Equal names share a rank."""
    return with_rank(
        customers.select(STORE_CUSTOMERS.names),
        "name_rank",
        "name",
        F.asc_nulls_last,
        "id",
    )


def order_count(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count("*").alias("total_orders"))


def orders_for_customer_name(
    customers: DataFrame, orders: DataFrame, name: str
) -> DataFrame:
    """Return the orders of all customers whose name exactly matches ``name``, oldest first."""
    matched = customers.filter(F.col("name") == name).selectExpr(
        "id AS customer_id", "name AS customer_name", "email"
    )
    return (
        orders.join(broadcast_if_small(matched), "customer_id")
        .select(
            F.col("id").alias("order_id"),
            "order_date",
            "total_amount",
            "product_id",
            "product_category",
            "product_name",
            "customer_name",
            "email",
        )
        .orderBy(F.asc_nulls_last("order_date"), "order_id")
    )


def delivery_details(
    customers: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Join each delivery to its order and customer, dropping deliveries that are missing either."""
    return (
        deliveries.selectExpr(
            "id AS delivery_id",
            "order_id",
            "delivery_date",
            "status AS delivery_status",
        )
        .join(orders.withColumnRenamed("id", "order_id"), "order_id")
        .join(
            customers.selectExpr("id AS customer_id", "name AS customer_name"),
            "customer_id",
        )
        .select(
            "delivery_id",
            "order_id",
            "order_date",
            "total_amount",
            "product_name",
            "customer_name",
            "delivery_date",
            "delivery_status",
        )
    )


def open_deliveries(
    customers: DataFrame, orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return details of the deliveries whose status is neither null nor 'Delivered', oldest order first."""
    details = delivery_details(
        customers, orders, deliveries.filter(F.col("status") != DELIVERED)
    )
    return details.orderBy(F.asc_nulls_last("order_date"), "order_id", "delivery_id")


def order_totals(orders: DataFrame) -> DataFrame:
    """Return order count and spend per ``customer_id``. Aggregating before a join avoids skew from hot keys."""
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("number_of_orders"),
        F.sum("total_amount").alias("total_spent"),
    )


def spend_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count and spend per customer. Customers without orders get a count of 0 and null spend."""
    return (
        customers.selectExpr("id AS customer_id", "name AS customer_name", "email")
        .join(order_totals(orders), "customer_id", "left")
        .fillna({"number_of_orders": 0})
    )


def customers_by_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return :func:`spend_per_customer` sorted by descending spend, with ``spend_rank``."""
    spend = spend_per_customer(customers, orders)
    return with_rank(
        spend, "spend_rank", "total_spent", F.desc_nulls_first, "customer_id"
    )


def frequent_customers(
    customers: DataFrame, orders: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Return customers with at least ``min_orders`` orders, sorted by order count and then spend, descending."""
    totals = order_totals(orders)
    contact_details = customers.selectExpr(
        "id AS customer_id", "name AS customer_name", "email", "phone"
    )
    if min_orders > 0:
        frequent = contact_details.join(
            totals.filter(F.col("number_of_orders") >= min_orders), "customer_id"
        )
    else:
        frequent = contact_details.join(totals, "customer_id", "left").fillna(
            {"number_of_orders": 0}
        )
    return frequent.orderBy(
        F.desc("number_of_orders"), F.desc_nulls_first("total_spent"), "customer_id"
    )


def sales_per_category(orders: DataFrame) -> DataFrame:
    """Return order count and sales per product category, sorted by descending order count."""
    return _category_totals(orders).orderBy(
        F.desc("number_of_orders"), F.asc_nulls_last("product_category")
    )


def best_selling_categories(orders: DataFrame, top_n: int = 1) -> DataFrame:
    """Return the ``top_n`` categories by sales, with their average order value."""
    average = F.try_divide(
        F.sum("total_amount").cast("double"), F.count("total_amount")
    )
    return (
        _category_totals(orders, average.alias("average_order_value"))
        .orderBy(
            F.desc_nulls_first("total_sales_amount"),
            F.asc_nulls_last("product_category"),
        )
        .limit(top_n)
    )


def category_sales_change(orders: DataFrame, is_new: Column) -> DataFrame:
    """Return order count and sales per category, both excluding and including the orders matching ``is_new``."""
    return orders.groupBy("product_category").agg(
        F.count_if(~is_new).alias("orders_before"),
        F.sum(F.when(~is_new, F.col("total_amount"))).alias("sales_before"),
        F.count("*").alias("orders_after"),
        F.sum("total_amount").alias("sales_after"),
    )


def product_metrics(
    orders: DataFrame, cart_items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return sales, cart demand and rating per ordered product. Each input is aggregated before the join."""
    sales = orders.filter("product_id IS NOT NULL").groupBy("product_id")
    sales = sales.agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("total_sales")
    )
    cart_stats = cart_items.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("cart_customers"),
        F.sum("quantity").alias("cart_quantity"),
    )
    review_stats = reviews.groupBy("product_id")
    review_stats = review_stats.agg(
        F.count("*").alias("review_count"), F.avg("rating").alias("average_rating")
    )
    joined = sales.join(cart_stats, "product_id", "left").join(
        review_stats, "product_id", "left"
    )
    return joined.fillna(0, ["cart_customers", "cart_quantity", "review_count"])


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of order value per category.

    KLL sketches are shuffled instead of raw amounts. They store integer cents rather than doubles, so
    every estimate is an actual order amount, with no precision loss for large values.
    """
    sketch = F.kll_sketch_agg_bigint(
        (F.col("total_amount") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    quantile_cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(ORDER_VALUE_QUANTILES.values()))
    )
    quantiles = (
        (F.col("cents")[index].cast("decimal(20,0)") / 100)
        .cast(STORE_MONEY)
        .alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    return (
        orders.filter(F.col("total_amount").isNotNull())
        .groupBy("product_category")
        .agg(F.count("*").alias("amount_count"), quantile_cents.alias("cents"))
        .select("product_category", "amount_count", *quantiles)
    )


def _category_totals(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    return orders.groupBy("product_category").agg(
        F.count("*").alias("number_of_orders"),
        F.sum("total_amount").alias("total_sales_amount"),
        *extra_aggs,
    )
