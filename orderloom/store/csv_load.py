"""Load the store from its three CSV files.

The files have no id column: a record's id is its line number, which is what foreign keys reference.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderloom.functions.fields import parse_strictly, split_record, unquote
from orderloom.operators.joins import broadcast_if_small
from orderloom.operators.merge import stack
from orderloom.schemas import STORE_CUSTOMERS, STORE_DELIVERIES, STORE_ORDERS
from orderloom.session import run_concurrently
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.text_files import FileSet
from orderloom.store.tables import (
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_LINES,
    recreate_tables,
)
from orderloom.store.writes import call_logs_without_writes


@dataclass(frozen=True)
class StoreFile:
    """A CSV file with its target table, schema and optional foreign key to the preceding table."""

    name: str
    table: str
    columns: StructType
    reference: str | None = None

    @property
    def fields(self) -> list[StructField]:
        return [field for field in self.columns if field.name != "id"]


STORE_FILES = (
    StoreFile("customers.csv", CUSTOMERS, STORE_CUSTOMERS),
    StoreFile("orders.csv", ORDERS, STORE_ORDERS, "customer_id"),
    StoreFile("deliveries.csv", DELIVERIES, STORE_DELIVERIES, "order_id"),
)


def load_store(
    spark: SparkSession,
    csv_dir: str,
    location: str,
    with_deliveries: bool = True,
    missing_ok: bool = False,
) -> Snapshot:
    """Replace the store's tables by the content of customers.csv, orders.csv and deliveries.csv.

    Lines that fail go to ``rejected_lines``: 'malformed' for wrong quoting, field count or types, and
    'no_parent' if they refer to a record that was not loaded. Empty lines are skipped. Calls that had
    been applied to the replaced tables are forgotten, so that they can be applied to the new ones.

    A missing file is an error, unless ``missing_ok`` lets it count as empty.
    """
    files = STORE_FILES if with_deliveries else STORE_FILES[:-1]

    def read_file(file: StoreFile) -> DataFrame:
        return _read_records(
            FileSet(
                spark, csv_dir, re.escape(file.name), [] if missing_ok else [file.name]
            ),
            file,
        )

    tables, rejected, parents = {}, [], None
    for file, records in zip(files, run_concurrently(spark, read_file, files)):
        records = _with_rejection_reason(records, file, parents)
        parents = tables[file.table] = records.filter(
            "reason IS NULL"
        ).withColumnRenamed("line_no", "id")
        rejected.append(records.filter("reason IS NOT NULL"))
    store = Snapshot.latest(spark, location)
    return recreate_tables(
        store,
        {**tables, **call_logs_without_writes(store), REJECTED_LINES: stack(rejected)},
    )


def count_rejected_lines(store: Snapshot) -> dict[tuple[str, str], int]:
    """Count the lines rejected by the last load, per file and reason."""
    counts = store.read(REJECTED_LINES).groupBy("file_path", "reason").count()
    return {
        (file_path, reason): count
        for file_path, reason, count in sorted(counts.collect())
    }


def _read_records(source: FileSet, file: StoreFile) -> DataFrame:
    def parse_lines(lines: DataFrame) -> DataFrame:
        raw_cols = {
            f"_{field.name}": unquote(F.col("_fields")[index])
            for index, field in enumerate(file.fields)
        }
        typed_cols = {
            field.name: parse_strictly(F.col(f"_{field.name}"), field.dataType)
            for field in file.fields
        }
        has_type_error = " OR ".join(
            f"(_{name} IS NOT NULL AND {name} IS NULL)" for name in typed_cols
        )
        return (
            lines.withColumn(
                "_fields", split_record(F.col("line_text"), len(file.fields))
            )
            .withColumns(raw_cols)
            .withColumns(typed_cols)
            .withColumn("malformed", F.expr(f"_fields IS NULL OR {has_type_error}"))
            .drop("_fields", *raw_cols)
        )

    return source.numbered(parse_lines).filter("line_text != ''")


def _with_rejection_reason(
    records: DataFrame, file: StoreFile, parents: DataFrame | None
) -> DataFrame:
    reason = F.when(F.col("malformed"), "malformed")
    if file.reference is None:
        return records.withColumn("reason", reason)
    # Shuffle only line numbers and foreign keys to find the orphans, then join those back to the full records.
    foreign_keys = records.select("line_no", F.col(file.reference).alias("id"))
    orphans = foreign_keys.join(parents.select("id"), "id", "anti").select(
        "line_no", F.lit(True).alias("orphan")
    )
    flagged = records.join(broadcast_if_small(orphans), "line_no", "left")
    return flagged.withColumn("reason", reason.when(F.col("orphan"), "no_parent"))
