"""Demand jobs that run on the baskets table and landing archive of a data directory.

Directory-based jobs use files restored from the archive; the others read the archive directly. Jobs write to a
new scratch location and return the stored output. The data directory is never modified.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand import basket_files, baskets, incremental, totals
from orderloom.demand.basket_files import BasketFiles, read_basket_files
from orderloom.demand.layout import RAW_FILE_PATTERN, DAY_FILE_PATTERN
from orderloom.demand.totals import read_demand
from orderloom.operators.merge import stack
from orderloom.plans.split_to_demand import split_and_publish
from orderloom.session import checkpoint, scratch_folder
from orderloom.sources.archive import (
    ArchivedFiles,
    archived_files,
    archived_lines,
    replay_arrivals,
    restore_files,
)
from orderloom.sources.inputs import read_input
from orderloom.sources.snapshots import Replace, Snapshot
from orderloom.sources.text_files import FileSet

RAW = "raw"

# Incremental job schedule for archive replays. A final run follows the last file arrival.
RUN_TIMES = (datetime(2026, 1, 9), datetime(2026, 1, 13))


def unpivot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot baskets to one row per basket and purchased category."""
    return baskets.unpivot_baskets(read_input(spark, data_dir, "baskets"))


def demand_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items sold per cell (weekday, hour and category) without persisting the result."""
    return baskets.compute_basket_demand(read_input(spark, data_dir, "baskets"))


def demand_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the demand table from all baskets."""
    return read_demand(store_basket_demand(spark, data_dir))


def csv_split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write baskets as CSV partitioned by weekday, then read back and summarize each partition."""
    df = read_input(spark, data_dir, "baskets")
    raw_dir = baskets.split_by_weekday(spark, df, scratch_folder(spark, "split"))
    return baskets.describe_split(spark, raw_dir, df.schema)


def split_to_published_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the baskets by weekday, run the full and the incremental job on that, and read their published files."""
    return split_and_publish(
        spark,
        read_input(spark, data_dir, "baskets"),
        scratch_folder(spark, "published"),
    )


def demand_full_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the demand table from all raw basket files."""
    return read_demand(_rebuild_from_archive(spark, data_dir))


def demand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the day partitions into the stored basket demand and return each cell's counts before and after."""
    before = store_basket_demand(spark, data_dir)
    after = totals.add_files(
        spark, read_archived_baskets(spark, data_dir, DAY_FILE_PATTERN), before.location
    )
    comparison = totals.compare_demand_tables(
        stored_count=read_demand(before), items_count=read_demand(after)
    )
    count_exprs = [
        "stored_count",
        "items_count - stored_count AS added_count",
        "items_count",
    ]
    return comparison.fillna({"stored_count": 0}).selectExpr(
        *baskets.CELL_KEY_COLUMNS, *count_exprs
    )


def scan_preferred_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the preferred demand table twice: with only the full table stored, then after an incremental load."""
    full_location = store_basket_demand(spark, data_dir).location
    incremental_location = scratch_folder(spark, "demand")

    def read_preferred_source(read_no: int) -> DataFrame:
        location = totals.find_first_demand_snapshot(
            spark, [incremental_location, full_location]
        ).location
        source = F.lit("full" if location == full_location else "incremental").alias(
            "source"
        )
        return totals.read_published_demand(spark, location).select(
            F.lit(read_no).alias("read_no"), source, "*"
        )

    first_read = read_preferred_source(1)
    totals.add_files(
        spark,
        read_archived_baskets(spark, data_dir, DAY_FILE_PATTERN),
        incremental_location,
    )
    return first_read.union(read_preferred_source(2))


def demand_incremental(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """The totals that the incremental job reaches if it runs at the given times and once at the end."""
    *_, (_, final_snapshot) = _run_incremental_loads(spark, data_dir, run_times)
    return read_demand(final_snapshot)


def demand_recover_lost_mark(
    spark: SparkSession, data_dir: str, lost_at: datetime = RUN_TIMES[-1]
) -> DataFrame:
    """Simulate watermark loss after a run at ``lost_at`` and return the totals and watermark after a final run."""
    location = scratch_folder(spark, "demand")
    arrivals = raw_arrivals(spark, data_dir, [lost_at])
    incremental.ingest_new_days(spark, next(arrivals), location)
    incremental.reset_watermark(spark, location)
    recovered = incremental.ingest_new_days(spark, next(arrivals), location)
    return read_demand(recovered).withColumn(
        "last_day", F.lit(incremental.get_watermark(recovered))
    )


def partitions_after_mark(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """List the files each incremental run ingests (per the ingestion log) or skips (at or below the watermark)."""
    listings = []
    watermarks = [incremental.NO_WATERMARK]
    for run_no, (raw_dir, snapshot) in enumerate(
        _run_incremental_loads(spark, data_dir, run_times), start=1
    ):
        watermarks.append(incremental.get_watermark(snapshot))
        run_columns = {
            "run_no": F.lit(run_no),
            "mark_before": F.lit(watermarks[-2]),
            "mark_after": F.lit(watermarks[-1]),
        }
        # Checkpoint each listing, or Spark would treat listings of the same directory as identical within one plan.
        listings.append(
            checkpoint(incremental.list_day_files(spark, raw_dir)).withColumns(
                run_columns
            )
        )
    line_counts = archived_files(archived_lines(spark, data_dir, RAW, DAY_FILE_PATTERN))
    files = stack(
        [
            *listings,
            totals.read_ingestion_log(snapshot).withColumn("taken", F.lit(True)),
            line_counts,
        ]
    )
    file_summary = files.groupBy("file_path").agg(
        incremental.extract_day_from_path(),
        *(F.min_by(name, "run_no").alias(name) for name in run_columns),
        (F.count("taken") > 0).alias("taken"),
        F.max("line_count").alias("line_count"),
    )
    return _with_archive_path(file_summary)


def demand_missed_by_mark(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """The demand that the incremental job loses to late files."""
    *_, (_, final_snapshot) = _run_incremental_loads(spark, data_dir, run_times)
    return incremental.find_missed_demand(
        read_archived_baskets(spark, data_dir, DAY_FILE_PATTERN), final_snapshot
    )


def available_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered day partitions that contain at least one CSV file."""
    lines = archived_lines(spark, data_dir, RAW, DAY_FILE_PATTERN)
    listed_files = incremental.list_day_files(spark, restore_files(lines)).select(
        "file_path"
    )
    # Restored files have new modification times, so take the arrival times from the archive.
    return incremental.summarize_day_folders(
        listed_files.join(archived_files(lines), "file_path")
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the raw basket files from all of its values."""
    return basket_files.infer_column_types(
        read_basket_files(_restore_raw_files(spark, data_dir))
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw files whose columns match the first file's, and record the others in ``refused_files``."""
    files = read_basket_files(_restore_raw_files(spark, data_dir))
    report = {"refused_files": Replace(basket_files.refused_files(files))}
    Snapshot.latest(spark, scratch_folder(spark, "union")).commit(report)
    return _with_archive_path(basket_files.union_files_by_name(files))


def basket_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file for lines and values the demand jobs would drop or misassign. Quarantine malformed lines."""
    files = read_archived_baskets(spark, data_dir)
    quarantine = {
        totals.REJECTED_LINES: Replace(basket_files.find_malformed_lines(files))
    }
    Snapshot.latest(spark, scratch_folder(spark, "audit")).commit(quarantine)
    return _with_archive_path(basket_files.audit_files(files))


def rejected_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by a rebuild from the raw files, with their file path, line number and text."""
    return _with_archive_path(
        _rebuild_from_archive(spark, data_dir).read(totals.REJECTED_LINES)
    )


def refused_basket_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw files whose columns differ from the first file's, with their missing and extra column names."""
    return _with_archive_path(
        basket_files.refused_files(read_archived_baskets(spark, data_dir))
    )


def read_archived_baskets(
    spark: SparkSession, data_dir: str, pattern: str = RAW_FILE_PATTERN
) -> BasketFiles:
    """Read the raw basket files matching ``pattern`` from the archive without restoring them."""
    return read_basket_files(
        ArchivedFiles(archived_lines(spark, data_dir, RAW, pattern))
    )


def store_basket_demand(spark: SparkSession, data_dir: str) -> Snapshot:
    """Aggregate demand from the baskets in ``data_dir`` and store it in a new scratch location."""
    return totals.rebuild_from_baskets(
        spark, read_input(spark, data_dir, "baskets"), scratch_folder(spark, "demand")
    )


def raw_arrivals(
    spark: SparkSession, data_dir: str, times: Sequence[datetime]
) -> Iterator[str]:
    """Replay day file arrivals, yielding the raw directory as of each of ``times`` and after the last arrival."""
    root = scratch_folder(spark, "landing")
    for _ in replay_arrivals(
        archived_lines(spark, data_dir, RAW, DAY_FILE_PATTERN), root, times
    ):
        yield root


def _restore_raw_files(spark: SparkSession, data_dir: str) -> FileSet:
    return FileSet(
        spark,
        restore_files(archived_lines(spark, data_dir, RAW, RAW_FILE_PATTERN)),
        RAW_FILE_PATTERN,
    )


def _rebuild_from_archive(spark: SparkSession, data_dir: str) -> Snapshot:
    return totals.rebuild_from_files(
        spark, _restore_raw_files(spark, data_dir).root, scratch_folder(spark, "demand")
    )


def _run_incremental_loads(
    spark: SparkSession, data_dir: str, times: Sequence[datetime]
) -> Iterator[tuple[str, Snapshot]]:
    """Yield the raw directory and the demand snapshot after each incremental run."""
    location = scratch_folder(spark, "demand")
    for raw_dir in raw_arrivals(spark, data_dir, times):
        yield raw_dir, incremental.ingest_new_days(spark, raw_dir, location)


def _with_archive_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file_path", F.concat(F.lit(f"{RAW}/"), "file_path"))
