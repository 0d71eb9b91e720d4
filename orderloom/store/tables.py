"""Names, schemas and read/write helpers for the store tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.id_sets import build_id_filter, build_id_bitmap
from orderloom.operators.merge import stack
from orderloom.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    STORE_CALLS,
    STORE_CUSTOMERS,
    STORE_DELIVERIES,
    STORE_ORDERS,
    TEXT,
    TIME,
    schema,
)
from orderloom.session import checkpoint
from orderloom.sources.counters import LAST_IDS, last_ids
from orderloom.sources.inputs import attach_inputs
from orderloom.sources.snapshots import Replace, Snapshot

CUSTOMERS = "store_customers"
ORDERS = "store_orders"
DELIVERIES = "store_deliveries"
CART_ITEMS = "cart_items"
REVIEWS = "reviews"
ANSWERS = "answers"
REJECTED_CALLS = "rejected_calls"
REJECTED_LINES = "rejected_lines"
REJECTED_ROWS = "rejected_rows"
DEFERRED_CALLS = "waiting_calls"
REFERENCEABLE_IDS = "nameable_ids"

# State key for each table's maximum id at the time the call stream first started.
IDS_AT_START = "ids_at_start"

# Maps each entity type that a call can reference to its table and id column.
_ID_COLUMNS = {
    "customer": (CUSTOMERS, "id"),
    "order": (ORDERS, "id"),
    "delivery": (DELIVERIES, "id"),
    "product": (ORDERS, "product_id"),
}

# ``seq`` is the call that inserted a row and ``status_seq`` the one that set its status; bulk loads leave both null.
SCHEMAS = {
    CUSTOMERS: schema(STORE_CUSTOMERS, seq=BIGINT),
    ORDERS: schema(STORE_ORDERS, seq=BIGINT),
    DELIVERIES: schema(STORE_DELIVERIES, seq=BIGINT, status_seq=BIGINT),
    CART_ITEMS: schema(
        cart_item_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        quantity=INT,
        added_at=TIME,
        seq=BIGINT,
    ),
    REVIEWS: schema(
        review_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        rating=INT,
        review_comment=TEXT,
        review_date=DATE,
        seq=BIGINT,
    ),
    ANSWERS: schema(
        seq=BIGINT, op=TEXT, accepted=BOOLEAN, row_id=BIGINT, parent_id=BIGINT
    ),
    REJECTED_CALLS: schema(STORE_CALLS, reason=TEXT),
    REJECTED_LINES: schema(file_path=TEXT, line_no=BIGINT, reason=TEXT, line_text=TEXT),
    REJECTED_ROWS: schema(
        STORE_CUSTOMERS,
        STORE_ORDERS[1:],
        STORE_DELIVERIES[1:],
        table_name=TEXT,
        reason=TEXT,
    ),
    DEFERRED_CALLS: STORE_CALLS,
}


def read_table(store: Snapshot, name: str, keys: DataFrame | None = None) -> DataFrame:
    """Read a store table, optionally filtered to ``keys``. Return an empty DataFrame if it does not exist yet."""
    return store.read(name, or_empty=SCHEMAS[name], keys=keys)


def read_rows_by_id(store: Snapshot, name: str, ids: DataFrame) -> DataFrame:
    """Read the rows of a store table whose ``id`` is in ``ids``."""
    return (
        store.read_picked(name, build_id_filter(ids, "id"))
        if store.has(name)
        else read_table(store, name)
    )


def read_referenceable_rows(
    store: Snapshot, name: str, max_ids: Mapping[str, int] | None
) -> DataFrame:
    """Read the rows a call may reference by id, up to ``max_ids`` if given. Updated rows appear more than once."""
    df = store.ever_written(name, SCHEMAS[name])
    return df if max_ids is None else df.filter(df.id <= max_ids.get(name, 0))


def nameable_ids(
    store: Snapshot, kind: str, max_ids: Mapping[str, int] | None
) -> DataFrame:
    """Return a bitmap of the customer, order, delivery or product ids that a call may reference."""
    if (
        max_ids is not None
        and max_ids == store.state.get(IDS_AT_START)
        and store.has(REFERENCEABLE_IDS)
    ):
        return store.read(REFERENCEABLE_IDS).filter(F.col("kind") == kind).drop("kind")
    return checkpoint(_referenceable_id_bitmap(store, kind, max_ids))


def freeze_referenceable_ids(store: Snapshot) -> Snapshot:
    """Commit each table's maximum id and the id bitmaps up to it, to avoid a table scan in every batch."""
    max_ids = last_ids(store, [CUSTOMERS, ORDERS, DELIVERIES])
    bitmaps = stack(
        _referenceable_id_bitmap(store, kind, max_ids).withColumn("kind", F.lit(kind))
        for kind in _ID_COLUMNS
    )
    return store.commit(
        {REFERENCEABLE_IDS: Replace(bitmaps)},
        **{IDS_AT_START: max_ids, LAST_IDS: max_ids},
    )


def attach_store(spark: SparkSession, data_dir: str, location: str) -> Snapshot:
    """Initialize a store from the customers, orders and deliveries in ``data_dir`` without copying them."""
    return attach_inputs(
        spark,
        data_dir,
        location,
        {name: SCHEMAS[name] for name in (CUSTOMERS, ORDERS, DELIVERIES)},
    )


def recreate_tables(store: Snapshot, tables: Mapping[str, DataFrame]) -> Snapshot:
    """Atomically overwrite the given tables, conforming each DataFrame to its declared schema."""
    writes = {name: Replace(df.to(SCHEMAS[name])) for name, df in tables.items()}
    counters = {
        name: last_id
        for name, last_id in store.state.get(LAST_IDS, {}).items()
        if name not in tables
    }
    return store.commit(writes, **{LAST_IDS: counters, IDS_AT_START: None})


def _referenceable_id_bitmap(
    store: Snapshot, kind: str, max_ids: Mapping[str, int] | None
) -> DataFrame:
    table, column = _ID_COLUMNS[kind]
    return build_id_bitmap(read_referenceable_rows(store, table, max_ids), column)
