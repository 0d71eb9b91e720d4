"""Partition the baskets table by weekday and publish demand files for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.demand.baskets import ITEMS_SCHEMA, split_by_weekday
from orderloom.demand.incremental import (
    NO_WATERMARK,
    reset_watermark,
    ingest_new_days,
    get_watermark,
)
from orderloom.demand.layout import RAW_FILE_PATTERN
from orderloom.demand.totals import (
    read_published_demand,
    rebuild_from_files,
    rebuild_from_items,
    compare_demand_tables,
)
from orderloom.session import checkpoint, run_concurrently, empty_dataframe
from orderloom.sources.text_files import FileSet

# The split writes values from int columns, which can have more digits than values in raw files.
INT_DIGITS = 10


def split_and_publish(
    spark: SparkSession,
    baskets_df: DataFrame,
    output_dir: str,
    first_run_max_day: int = 3,
) -> DataFrame:
    """Split the baskets into ``<output_dir>/raw/<weekday>``, and run both demand jobs on those folders.

    The full load publishes ``<output_dir>/processed/orders.csv``. The incremental load publishes
    ``<output_dir>/incremental/processed/orders.csv``, first for weekdays up to ``first_run_max_day`` and then with
    the remaining ones added. Returns a comparison of the three published results. A rerun overwrites all output.
    """
    raw_dir = split_by_weekday(spark, baskets_df, output_dir)
    incremental_dir = f"{output_dir}/incremental"
    files = FileSet(spark, raw_dir, RAW_FILE_PATTERN)
    # Warm the FileSet's header cache so that the concurrent jobs do not each read the headers.
    files.headers()

    def run_full_load() -> dict[str, DataFrame]:
        rebuild_from_files(spark, raw_dir, output_dir, INT_DIGITS, files)
        return {"full_count": read_published_demand(spark, output_dir)}

    def run_incremental_loads() -> dict[str, DataFrame]:
        # The split overwrote the input folders, so any existing watermark is stale.
        reset_watermark(spark, incremental_dir)
        if (
            get_watermark(
                ingest_new_days(
                    spark,
                    raw_dir,
                    incremental_dir,
                    first_run_max_day,
                    INT_DIGITS,
                    files,
                )
            )
            == NO_WATERMARK
        ):
            rebuild_from_items(
                spark, empty_dataframe(spark, ITEMS_SCHEMA), incremental_dir
            )
        first_run_df = checkpoint(read_published_demand(spark, incremental_dir))
        ingest_new_days(
            spark, raw_dir, incremental_dir, max_digits=INT_DIGITS, all_files=files
        )
        return {
            "first_run_count": first_run_df,
            "second_run_count": read_published_demand(spark, incremental_dir),
        }

    full_results, incremental_results = run_concurrently(
        spark, lambda job: job(), [run_full_load, run_incremental_loads]
    )
    return compare_demand_tables(**full_results, **incremental_results)
