"""The order summary: one denormalized document per order, so readers do not need to join the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.times import timestamp_ntz_literal
from orderloom.operators.joins import (
    broadcast_if_small,
    is_within_broadcast_limit,
    semi_join,
    estimate_row_bytes,
)
from orderloom.operators.merge import upsert
from orderloom.schemas import ORDER_DOCUMENT, SUMMARY_DOCS, TEXT, schema
from orderloom.session import checkpoint
from orderloom.sources.fixed_paths import publish_at
from orderloom.sources.formats import read_json_lines, write_json_lines
from orderloom.sources.inputs import attach_inputs
from orderloom.sources.jdbc import Database
from orderloom.sources.snapshots import Replace, Snapshot, Upsert, Write
from orderloom.warehouse.tables import (
    CUSTOMER,
    FACT_TABLE,
    PRODUCT,
    SCHEMAS,
    StarSchema,
    read_star_schema,
    read_star_schema_for_facts,
)

SUMMARY_TABLE = "summary_docs"
DOCUMENTS_DIR = "order_documents"
EXTRACT_TABLE = "order_extract"

# State keys for sync progress: the load-time watermark, the last synced warehouse commit, and its fact folders.
SYNCED_UNTIL = "synced_until"
SYNCED_COMMIT = "synced_commit"
SYNCED_FOLDERS = "synced_folders"

# Estimated broadcast size of a fact row, excluding its order id.
_FACT_ROW_BYTES = 192


def join_star_schema(star: StarSchema) -> DataFrame:
    """Join each fact to the customer and product versions it references, dropping facts that are missing either.

    Both joins are many-to-one on scanned tables, so adaptive query execution can split skewed partitions.
    """
    customers = star.customers.selectExpr(
        "id AS customer_dim_id",
        "customer_id",
        "name AS customer_name",
        "city AS customer_city",
    )
    products = star.products.selectExpr(
        "id AS product_dim_id",
        "product_id",
        "name AS product_name",
        "price AS product_price",
    )
    return star.facts.join(customers, "customer_dim_id").join(
        products, "product_dim_id"
    )


def flatten_orders(star: StarSchema) -> DataFrame:
    """Return the nine document fields of each order, keeping monetary values as exact decimals."""
    return join_star_schema(star).select(ORDER_DOCUMENT.names)


def order_documents(star: StarSchema) -> DataFrame:
    """Build the nine-field document for each order, casting monetary values to doubles."""
    return flatten_orders(star).to(ORDER_DOCUMENT)


def bootstrap_summary(
    spark: SparkSession,
    data_dir: str,
    location: str,
    synced_until: datetime | None = None,
) -> Snapshot:
    """Initialize a summary from the documents in ``data_dir``, recording their last sync time if given."""
    summary = attach_inputs(spark, data_dir, location, {SUMMARY_TABLE: SUMMARY_DOCS})
    if synced_until is None:
        return summary
    return summary.commit(
        {}, **{SYNCED_UNTIL: synced_until.isoformat(), SYNCED_FOLDERS: []}
    )


def read_summary(summary: Snapshot) -> DataFrame:
    return summary.read(SUMMARY_TABLE, or_empty=SUMMARY_DOCS)


def upsert_documents(summary: Snapshot, batch: StarSchema) -> list[Write]:
    """Return the writes that upsert a fact batch's documents into the summary, preserving existing notes.

    Every document is appended, and only those whose id was written before are also upserted. The upserts, which every
    reader has to merge on read, therefore grow with the number of corrections rather than new orders.
    """
    key_cols = ["order_id"]
    staged_append = summary.stage(
        SUMMARY_TABLE, order_documents(batch).to(SUMMARY_DOCS)
    )
    written_ids = summary.ever_written(SUMMARY_TABLE, schema(order_id=TEXT))
    matched_ids = broadcast_if_small(
        semi_join(written_ids, batch.facts, key_cols, unique=True)
    )
    existing_docs = summary.read(
        SUMMARY_TABLE, or_empty=SUMMARY_DOCS, keys=matched_ids, unique=True
    )
    notes = existing_docs.filter("note IS NOT NULL").select(*key_cols, "note")
    return [
        staged_append,
        Upsert(
            staged_append.rows.drop("note")
            .join(matched_ids, key_cols, "semi")
            .join(notes, key_cols, "left"),
            key_cols,
        ),
    ]


def sync_summary(
    spark: SparkSession, warehouse_location: str, location: str, full: bool = False
) -> Snapshot:
    """Upsert the warehouse's orders into the summary by order id, preserving notes and deleting nothing.

    The first sync and any ``full`` sync process all facts. Incremental syncs use a watermark on load time, because
    order dates can be backdated. They also include facts with an older load time that late-arriving calls have written
    since this summary's last sync. Fact folders are immutable, so those already synced are not scanned again.
    The new watermarks are stored in the same commit as the documents.
    """
    warehouse = Snapshot.latest(spark, warehouse_location)
    summary = Snapshot.latest(spark, location)
    watermark, synced_commit = (
        None if full else summary.state.get(key)
        for key in (SYNCED_UNTIL, SYNCED_COMMIT)
    )
    if synced_commit == warehouse.version:
        return summary
    star = read_star_schema(warehouse)
    facts = star.facts
    sync_state = {SYNCED_COMMIT: warehouse.version}
    if watermark is not None:
        is_new = F.col("loaded_at") > timestamp_ntz_literal(
            datetime.fromisoformat(watermark)
        )
        needs_sync = (
            is_new
            if synced_commit is None
            else is_new | (F.col("commit_no") > synced_commit)
        )
        facts = checkpoint(
            warehouse.read_recent(
                FACT_TABLE,
                SCHEMAS[FACT_TABLE],
                needs_sync,
                summary.state.get(SYNCED_FOLDERS, ()),
            )
        )
    size_expr = (
        F.lit(None)
        if watermark is None
        else F.sum(estimate_row_bytes(_FACT_ROW_BYTES, "order_id"))
    )
    max_loaded_at, fact_bytes = facts.agg(F.max("loaded_at"), size_expr).first()
    if max_loaded_at is None:
        initial_writes = (
            {}
            if summary.has(SUMMARY_TABLE)
            else {SUMMARY_TABLE: Replace(read_summary(summary))}
        )
        return summary.commit(initial_writes, **sync_state)

    if watermark is None:
        write = Replace(
            upsert(read_summary(summary), order_documents(star), ["order_id"])
        )
    elif is_within_broadcast_limit(fact_bytes):
        write = upsert_documents(
            summary, read_star_schema_for_facts(F.broadcast(facts), warehouse)
        )
    else:
        write = upsert_documents(summary, star._replace(facts=facts))
    sync_state |= {
        SYNCED_UNTIL: max(max_loaded_at.isoformat(), watermark or ""),
        SYNCED_FOLDERS: warehouse.folders(FACT_TABLE),
    }
    return summary.commit({SUMMARY_TABLE: write}, **sync_state)


def export_documents(
    spark: SparkSession, warehouse_location: str, location: str
) -> str:
    """Write all order documents as JSON lines to ``<location>/order_documents``, in place of any earlier export."""
    documents = order_documents(
        read_star_schema(Snapshot.latest(spark, warehouse_location))
    )
    return publish_at(
        spark,
        location,
        DOCUMENTS_DIR,
        lambda folder: write_json_lines(documents, folder),
    )


def read_exported_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_json_lines(spark, folder, ORDER_DOCUMENT)


def extract_orders(spark: SparkSession, database: Database, location: str) -> Snapshot:
    """Extract and store denormalized orders from a relational warehouse, keeping monetary values as exact decimals.

    The database only runs key-range scans on its three tables; the join runs in Spark.
    """
    star = StarSchema(
        database.read(spark, FACT_TABLE, key="order_id"),
        database.read(spark, CUSTOMER.table, key="id"),
        database.read(spark, PRODUCT.table, key="id"),
    )
    return Snapshot.latest(spark, location).commit(
        {EXTRACT_TABLE: Replace(flatten_orders(star))}
    )
