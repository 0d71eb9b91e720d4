"""Warehouse table definitions and readers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.history import Scd2Config
from orderloom.schemas import (
    BIGINT,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    TEXT,
    WAREHOUSE_CALLS,
    schema,
)
from orderloom.sources.inputs import attach_inputs
from orderloom.sources.snapshots import Snapshot


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension and its add and update operations."""

    name: str
    table: str
    columns: StructType
    versioning: Scd2Config
    add_op: str
    update_op: str

    @property
    def key(self) -> str:
        return self.versioning.key

    @property
    def fact_column(self) -> str:
        """The fact table's foreign key column, which references a version of this dimension."""
        return f"{self.name}_dim_id"


CUSTOMER = Dimension(
    name="customer",
    table="dim_customers",
    columns=DIM_CUSTOMERS,
    versioning=Scd2Config(key="customer_id", tracked="city", carried=("name", "email")),
    add_op="add_customer",
    update_op="update_customer_city",
)
PRODUCT = Dimension(
    name="product",
    table="dim_products",
    columns=DIM_PRODUCTS,
    versioning=Scd2Config(
        key="product_id", tracked="price", carried=("name", "category")
    ),
    add_op="add_product",
    update_op="update_product_price",
)
DIMENSIONS = (CUSTOMER, PRODUCT)

FACT_TABLE = "fact_orders"
RECEIVED_CALLS = "received_calls"
OUTCOMES = "outcomes"
REJECTED_CALLS = "rejected_calls"
STAR_TABLES = (FACT_TABLE, CUSTOMER.table, PRODUCT.table)

# For lineage, rows written by calls record those calls' sequence numbers. Facts also record their commit number.
SCHEMAS = {
    CUSTOMER.table: schema(DIM_CUSTOMERS, from_seq=BIGINT, to_seq=BIGINT),
    PRODUCT.table: schema(DIM_PRODUCTS, from_seq=BIGINT, to_seq=BIGINT),
    FACT_TABLE: schema(FACT_ORDERS, seq=BIGINT, commit_no=BIGINT),
    RECEIVED_CALLS: WAREHOUSE_CALLS,
    OUTCOMES: schema(seq=BIGINT, op=TEXT, outcome=TEXT, version_id=BIGINT),
    REJECTED_CALLS: schema(WAREHOUSE_CALLS, outcome=TEXT),
}


class StarSchema(NamedTuple):
    """The fact table and its two dimension tables."""

    facts: DataFrame
    customers: DataFrame
    products: DataFrame

    def dimensions(self) -> list[tuple[Dimension, DataFrame]]:
        return [(CUSTOMER, self.customers), (PRODUCT, self.products)]


def read_table(
    warehouse: Snapshot, name: str, keys: DataFrame | None = None, unique: bool = False
) -> DataFrame:
    """Read a warehouse table, optionally filtered to ``keys``. Return an empty DataFrame if it does not exist yet."""
    return warehouse.read(name, or_empty=SCHEMAS[name], keys=keys, unique=unique)


def read_star_schema(warehouse: Snapshot) -> StarSchema:
    if not any(map(warehouse.has, SCHEMAS)):
        raise FileNotFoundError(f"no warehouse is stored at {warehouse.location}")
    return StarSchema(*(read_table(warehouse, name) for name in STAR_TABLES))


def read_star_schema_for_facts(facts: DataFrame, warehouse: Snapshot) -> StarSchema:
    """Return a star schema with the given facts and only the dimension versions they reference."""
    ids_by_table = {
        dimension.table: facts.select(dimension.fact_column).toDF("id")
        for dimension in DIMENSIONS
    }
    return StarSchema(
        facts,
        *(
            warehouse.read(table, keys=ids, unique=True)
            for table, ids in ids_by_table.items()
        ),
    )


def bootstrap_warehouse(spark: SparkSession, data_dir: str, location: str) -> Snapshot:
    """Initialize a warehouse from the facts and dimensions in ``data_dir`` without copying them."""
    return attach_inputs(
        spark, data_dir, location, {name: SCHEMAS[name] for name in STAR_TABLES}
    )
