"""Incrementally ingest numbered day partitions into the demand totals, tracking progress with a watermark.

Each run reads only the partitions above the watermark, so its cost does not grow with the history. The
trade-off is that late-arriving files at or below the watermark are skipped. Those files are absent from
the ingestion log and can be recovered by resetting the watermark.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand.basket_files import BasketFiles, file_items, read_basket_files
from orderloom.demand.layout import (
    DAY_FILE_PATTERN,
    WATERMARK_KEY,
    MAX_DIGITS,
    day_files,
    filter_days_after_watermark,
)
from orderloom.demand.totals import (
    publish_demand,
    read_demand,
    read_ingestion_log,
    compare_demand_tables,
    build_writes_from_files,
)
from orderloom.schemas import INT
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.storage import Storage
from orderloom.sources.text_files import FileSet

NO_WATERMARK = -1


def extract_day_from_path() -> Column:
    return F.substring_index("file_path", "/", 1).cast(INT).alias("day")


def list_day_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """List ``file_path`` and ``arrived_at`` for each ``<day>/<name>.csv`` file without reading its contents."""
    return FileSet(spark, raw_dir, DAY_FILE_PATTERN).listing()


def summarize_day_folders(files: DataFrame) -> DataFrame:
    """Return the file count and the first and last arrival times per day, sorted numerically by day."""
    return (
        files.groupBy(extract_day_from_path())
        .agg(
            F.count("*").alias("file_count"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .orderBy("day")
    )


def get_watermark(snapshot: Snapshot) -> int:
    watermark = snapshot.state.get(WATERMARK_KEY)
    return NO_WATERMARK if watermark is None else watermark


def ingest_new_days(
    spark: SparkSession,
    raw_dir: str,
    location: str,
    up_to_day: float = math.inf,
    max_digits: int = MAX_DIGITS,
    all_files: FileSet | None = None,
) -> Snapshot:
    """Ingest day partitions above the watermark, log their files, and advance the watermark to the last day ingested.

    The totals, log and watermark are committed atomically, so an interrupted run cannot double-count a day.
    Without a watermark, the totals are rebuilt from all partitions and overwritten. A run with no new data
    only completes any interrupted publish.

    As long as ``raw_dir`` is unchanged, pass its files as ``all_files`` to reuse their headers across jobs.
    """
    snapshot = Snapshot.latest(spark, location)
    watermark = get_watermark(snapshot)
    new_days = filter_days_after_watermark(
        watermark, Storage(spark, raw_dir).names(raw_dir), max_digits
    )

    def get_files_up_to(day: float) -> FileSet:
        return FileSet(
            spark,
            raw_dir,
            day_files(max_digits),
            [name for name in new_days if int(name) <= day],
            all_files,
        )

    if get_files_up_to(up_to_day).within:
        listing_df = get_files_up_to(up_to_day).listing()
        if (
            last_day := listing_df.agg(F.max(extract_day_from_path())).first()[0]
        ) is not None:
            baskets = read_basket_files(get_files_up_to(last_day), max_digits)
            writes = build_writes_from_files(
                baskets, None if watermark == NO_WATERMARK else snapshot, listing_df
            )
            snapshot = snapshot.commit(writes, **{WATERMARK_KEY: last_day})
    return publish_demand(snapshot)


def reset_watermark(spark: SparkSession, location: str) -> Snapshot:
    """Clear the watermark so the next run reprocesses every partition. The totals stay readable until then."""
    return Snapshot.latest(spark, location).commit({}, **{WATERMARK_KEY: None})


def find_missed_demand(baskets: BasketFiles, snapshot: Snapshot) -> DataFrame:
    """Return ingested, missed and full counts for the demand cells affected by files absent from the ingestion log."""
    skipped_files = replace(
        baskets,
        files=baskets.files.join(read_ingestion_log(snapshot), "file_path", "anti"),
    )
    counts = compare_demand_tables(
        incremental_count=read_demand(snapshot), missed_count=file_items(skipped_files)
    )
    missed_df = counts.filter("missed_count > 0").fillna({"incremental_count": 0})
    return missed_df.withColumn(
        "full_count", F.col("incremental_count") + F.col("missed_count")
    )
