"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()
STORE_MONEY = DecimalType(18, 2)
WAREHOUSE_MONEY = DecimalType(10, 2)
UNCHECKED_MONEY = DecimalType(12, 2)


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORE_CUSTOMERS = schema(id=BIGINT, name=TEXT, email=TEXT, phone=TEXT, address=TEXT)
STORE_ORDERS = schema(
    id=BIGINT,
    customer_id=BIGINT,
    order_date=DATE,
    total_amount=STORE_MONEY,
    product_id=BIGINT,
    product_category=TEXT,
    product_name=TEXT,
)
STORE_DELIVERIES = schema(id=BIGINT, order_id=BIGINT, delivery_date=DATE, status=TEXT)

_CALL_COLUMNS = schema(seq=BIGINT, called_at=TIME, op=TEXT)
STORE_CALLS = schema(
    _CALL_COLUMNS,
    parent_seq=BIGINT,
    customer_id=BIGINT,
    order_id=BIGINT,
    delivery_id=BIGINT,
    name=TEXT,
    email=TEXT,
    phone=TEXT,
    address=TEXT,
    order_date=DATE,
    total_amount=STORE_MONEY,
    product_id=BIGINT,
    product_category=TEXT,
    product_name=TEXT,
    delivery_date=DATE,
    status=TEXT,
    quantity=INT,
    added_at=TIME,
    rating=INT,
    review_comment=TEXT,
    review_date=DATE,
)

_VALIDITY_COLUMNS = schema(start_date=TIME, end_date=TIME, is_current=BOOLEAN)
DIM_CUSTOMERS = schema(
    schema(id=BIGINT, customer_id=TEXT, name=TEXT, email=TEXT, city=TEXT),
    _VALIDITY_COLUMNS,
)
DIM_PRODUCTS = schema(
    schema(id=BIGINT, product_id=TEXT, name=TEXT, category=TEXT, price=WAREHOUSE_MONEY),
    _VALIDITY_COLUMNS,
)
FACT_ORDERS = schema(
    order_id=TEXT,
    product_dim_id=BIGINT,
    customer_dim_id=BIGINT,
    order_date=TIME,
    amount=WAREHOUSE_MONEY,
    loaded_at=TIME,
)
WAREHOUSE_CALLS = schema(
    _CALL_COLUMNS,
    customer_id=TEXT,
    product_id=TEXT,
    order_id=TEXT,
    name=TEXT,
    email=TEXT,
    city=TEXT,
    category=TEXT,
    price=UNCHECKED_MONEY,
    amount=UNCHECKED_MONEY,
    order_date=TIME,
)
ORDER_DOCUMENT = schema(
    order_id=TEXT,
    order_date=TIME,
    customer_id=TEXT,
    customer_name=TEXT,
    customer_city=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    product_price=DOUBLE,
    amount=DOUBLE,
)
SUMMARY_DOCS = schema(ORDER_DOCUMENT, note=TEXT)

LANDING_LINES = schema(file_path=TEXT, line_no=BIGINT, arrived_at=TIME, line_text=TEXT)
FORECAST_REQUESTS = schema(
    request_id=BIGINT,
    requested_at=TIME,
    day_of_week=INT,
    hour_of_day=INT,
    category=TEXT,
)

# Baskets have no declared schema: their category columns are inferred from the files.
INPUT_TABLES: dict[str, StructType | None] = {
    "store_customers": STORE_CUSTOMERS,
    "store_orders": STORE_ORDERS,
    "store_deliveries": STORE_DELIVERIES,
    "store_calls": STORE_CALLS,
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_orders": FACT_ORDERS,
    "warehouse_calls": WAREHOUSE_CALLS,
    "summary_docs": SUMMARY_DOCS,
    "baskets": None,
    "landing_lines": LANDING_LINES,
    "forecast_requests": FORECAST_REQUESTS,
}
