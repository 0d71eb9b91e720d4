"""Read, rebuild and incrementally update the stored demand table.

Totals are stored in Parquet, together with a log of the ingested files. They are published for downstream tools
as a single CSV file at ``<location>/processed/orders.csv``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand.basket_files import (
    BasketFiles,
    file_items,
    find_malformed_lines,
    read_basket_files,
)
from orderloom.demand.baskets import CELL_KEY_COLUMNS, unpivot_baskets, aggregate_demand
from orderloom.demand.layout import (
    RAW_FILE_PATTERN,
    DEMAND_TABLE,
    DEMAND_CSV,
    WATERMARK_KEY,
    MAX_DIGITS,
    PUBLISHED_MARKER,
)
from orderloom.operators.merge import stack
from orderloom.schemas import BIGINT, INT, TEXT, schema
from orderloom.sources.fixed_paths import publish_at
from orderloom.sources.formats import read_csv, write_single_csv
from orderloom.sources.snapshots import Append, Replace, Snapshot, Write, Writes
from orderloom.sources.storage import Storage
from orderloom.sources.text_files import FileSet

INTAKE = "intake"
REJECTED_LINES = "rejected_lines"
DEMAND_COLUMNS = schema(
    day_of_week=INT, hour_of_day=INT, category=TEXT, items_count=BIGINT
)


def read_demand(totals: Snapshot) -> DataFrame:
    """Return the stored totals, or an empty DataFrame if none exist. Raise ``OSError`` if they are corrupt."""
    if totals.has(DEMAND_TABLE) and not totals.is_intact(DEMAND_TABLE):
        raise OSError(f"the stored {DEMAND_TABLE} at {totals.location} is damaged")
    return totals.read(DEMAND_TABLE, or_empty=DEMAND_COLUMNS)


def read_ingestion_log(totals: Snapshot) -> DataFrame:
    """Return the ``file_path`` of every raw file ingested into the totals."""
    return totals.read(INTAKE, or_empty=schema(file_path=TEXT))


def publish_demand(totals: Snapshot) -> Snapshot:
    """Publish the stored totals as CSV. Do nothing if they are already published or do not exist."""
    storage = Storage(totals.spark, totals.location)
    if totals.has(DEMAND_TABLE) and not storage.exists(
        marker_path := f"{totals.path(DEMAND_TABLE)}/{PUBLISHED_MARKER}"
    ):
        demand = totals.read(DEMAND_TABLE)
        publish_at(
            totals.spark,
            totals.location,
            DEMAND_CSV,
            lambda staging_dir: write_single_csv(demand, staging_dir, "new.csv"),
        )
        storage.write_text(marker_path, "")
    return totals


def read_published_demand(spark: SparkSession, location: str) -> DataFrame:
    """Read the published CSV from its fixed path.

    CSV does not distinguish empty strings from nulls. Categories are never null, so nulls become empty strings.
    """
    return read_csv(
        spark, f"{location}/{DEMAND_CSV}", DEMAND_COLUMNS, multi_line=True
    ).fillna({"category": ""})


def find_first_demand_snapshot(
    spark: SparkSession, locations: Sequence[str]
) -> Snapshot:
    """Return the latest snapshot from the first of ``locations`` that currently has a demand table."""
    for location in locations:
        totals = Snapshot.latest(spark, location)
        if totals.has(DEMAND_TABLE):
            return totals
    raise FileNotFoundError(f"no demand table is stored at {' or '.join(locations)}")


def totals_of(items: DataFrame, on_top_of: Snapshot | None = None) -> Writes:
    """Build the write that stores the aggregated ``items``, added to the totals in ``on_top_of`` if provided."""
    items = items.to(DEMAND_COLUMNS)
    return {
        DEMAND_TABLE: Replace(
            aggregate_demand(
                items if on_top_of is None else items.union(read_demand(on_top_of))
            )
        )
    }


def build_writes_from_files(
    baskets: BasketFiles,
    on_top_of: Snapshot | None = None,
    listed_files: DataFrame | None = None,
) -> Writes:
    """Build the writes for basket files: totals (see :func:`totals_of`), quarantined lines and the ingestion log.

    Files in ``listed_files`` are also logged, even if they have no header and therefore contribute no demand.
    """
    write_mode = Replace if on_top_of is None else Append
    paths = baskets.files.select("file_path")

    def generate_quarantine_writes() -> Iterator[Write]:
        """Defer the scan for malformed lines until commit, so it runs concurrently with the aggregation."""
        yield write_mode(find_malformed_lines(baskets))

    ingested_paths = (
        paths
        if listed_files is None
        else paths.union(listed_files.select("file_path")).distinct()
    )
    return {
        **totals_of(file_items(baskets), on_top_of),
        REJECTED_LINES: generate_quarantine_writes(),
        INTAKE: write_mode(ingested_paths),
    }


def rebuild_from_items(
    spark: SparkSession, items: DataFrame, location: str
) -> Snapshot:
    """Overwrite the totals with the aggregated ``items`` and clear the ingestion log, quarantine and watermark."""
    totals = Snapshot.latest(spark, location)
    truncate_writes = {
        table: Replace(totals.read(table).limit(0))
        for table in (INTAKE, REJECTED_LINES)
        if totals.has(table)
    }
    return publish_demand(
        totals.commit({**totals_of(items), **truncate_writes}, **{WATERMARK_KEY: None})
    )


def rebuild_from_baskets(
    spark: SparkSession, baskets: DataFrame, location: str
) -> Snapshot:
    """Overwrite the totals with the demand from a basket table."""
    return rebuild_from_items(spark, unpivot_baskets(baskets), location)


def rebuild_from_files(
    spark: SparkSession,
    raw_dir: str,
    location: str,
    max_digits: int = MAX_DIGITS,
    all_files: FileSet | None = None,
) -> Snapshot:
    """Overwrite the totals with the demand from all ``<folder>/<name>.csv`` files under ``raw_dir``.

    Pass those files as ``all_files`` to reuse their headers across jobs.
    """
    baskets = read_basket_files(
        all_files or FileSet(spark, raw_dir, RAW_FILE_PATTERN), max_digits
    )
    return publish_demand(
        Snapshot.latest(spark, location).commit(
            build_writes_from_files(baskets), **{WATERMARK_KEY: None}
        )
    )


def add_files(spark: SparkSession, baskets: BasketFiles, location: str) -> Snapshot:
    """Add the demand from basket files to the stored totals, creating the table if it does not exist."""
    totals = Snapshot.latest(spark, location)
    return publish_demand(
        totals.commit(build_writes_from_files(baskets, on_top_of=totals))
    )


def compare_demand_tables(**tables: DataFrame) -> DataFrame:
    """Return one row per cell found in any table.

    Each table's ``items_count`` becomes a column named after its keyword, null where the table lacks the cell.
    """
    counts = stack(
        df.select(*CELL_KEY_COLUMNS, F.col("items_count").alias(name))
        for name, df in tables.items()
    )
    return counts.groupBy(CELL_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in tables)
    )
