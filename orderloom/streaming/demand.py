"""Streams that maintain the demand table. Each micro-batch is aggregated separately and added to the stored totals.

With ``publish_csv`` a stream also refreshes the CSV export of the totals after every batch.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderloom.demand.basket_files import read_basket_files
from orderloom.demand.baskets import ORDER_ID, unpivot_baskets
from orderloom.demand.layout import DAY_FILE_PATTERN, WATERMARK_KEY
from orderloom.demand.totals import (
    INTAKE,
    publish_demand,
    read_ingestion_log,
    totals_of,
    build_writes_from_files,
)
from orderloom.sources.snapshots import Snapshot, Writes
from orderloom.sources.text_files import FileSet, first_line_no
from orderloom.streaming.batches import (
    TriggerConfig,
    file_stream_reader,
    read_parquet_stream,
    start_idempotent_sink,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def start_basket_demand(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
    publish_csv: bool = False,
) -> StreamingQuery:
    """Aggregate demand from arriving Parquet basket files. To add a category, restart with its column in ``schema``."""
    items = unpivot_baskets(
        read_parquet_stream(spark, input_dir, schema, trigger)
    ).drop(ORDER_ID)
    return start_idempotent_sink(
        items,
        location,
        "baskets",
        trigger,
        totals_of,
        publish_demand if publish_csv else None,
    )


def start_file_demand(
    spark: SparkSession,
    raw_dir: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
    publish_csv: bool = False,
) -> StreamingQuery:
    """Ingest each file in the daily directories exactly once, regardless of its arrival time or header.

    The stream only discovers file paths, at most ``trigger.files_per_batch`` at a time. Each file is parsed
    using its own header, so new categories do not require a restart.

    After a backfill by one of the file jobs, files in its ingestion log are skipped. Totals without an
    ingestion log are overwritten by the first batch.
    """
    if Snapshot.latest(spark, location).state.get(WATERMARK_KEY) is not None:
        raise ValueError(
            f"the incremental job keeps the totals at {location} and would count the stream's files again"
        )
    files = FileSet(spark, raw_dir, DAY_FILE_PATTERN)
    uri = F.col("_metadata.file_path")
    # A file that is still being written under a temporary name may no longer exist when its batch runs.
    reader = (
        file_stream_reader(spark, raw_dir, trigger)
        .format("binaryFile")
        .option("ignoreMissingFiles", True)
    )
    discovered = (
        reader.schema(_BINARY_FILE_SCHEMA)
        .load()
        .filter(files.contains(uri) & (first_line_no(uri) == 0))
    )
    paths = discovered.select(
        files.file_path(uri).alias("file_path"), files.relative(uri).alias("stored_as")
    )

    def build_writes(batch: DataFrame, totals: Snapshot) -> Writes:
        new_paths = [
            unquote(row.stored_as)
            for row in batch.join(
                read_ingestion_log(totals), "file_path", "anti"
            ).collect()
        ]
        if not new_paths:
            return {}
        baskets = read_basket_files(
            FileSet(batch.sparkSession, raw_dir, DAY_FILE_PATTERN, new_paths)
        )
        return build_writes_from_files(
            baskets, on_top_of=totals if totals.has(INTAKE) else None
        )

    return start_idempotent_sink(
        paths,
        location,
        "basket_files",
        trigger,
        build_writes,
        publish_demand if publish_csv else None,
    )
