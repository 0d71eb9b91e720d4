"""Replay a stored table as a stream in several batches, for backfills or dry runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.numbering import with_row_number
from orderloom.session import scratch_folder, unique_name
from orderloom.sources.storage import Storage

NUM_REPLAY_BATCHES = 3


def deliver_batches(df: DataFrame, input_dir: str, deliveries: int) -> Iterator[int]:
    """Write one Parquet batch to ``input_dir`` per ``delivery_no``, starting at 0, and yield its number after each."""
    storage = Storage(df.sparkSession, input_dir)
    staging_dir = f"{input_dir}/{unique_name('_pending')}"
    df.write.partitionBy("delivery_no").parquet(staging_dir)
    for batch_no in range(deliveries):
        if storage.exists(f"{staging_dir}/delivery_no={batch_no}"):
            storage.move(
                f"{staging_dir}/delivery_no={batch_no}",
                f"{input_dir}/{unique_name('delivery')}",
            )
        yield batch_no


def replay(df: DataFrame, start_query: Callable[[str], StreamingQuery]) -> None:
    """Replay a table in storage order, preserving the arrival order of late and duplicate rows.

    After each batch, ``start_query`` starts the streaming query on the input directory. The query resumes
    from its checkpoint and runs until it terminates.
    """
    numbered_df = _with_storage_order(df, "delivery_no")
    boundaries = numbered_df.approxQuantile(
        "delivery_no",
        [i / NUM_REPLAY_BATCHES for i in range(1, NUM_REPLAY_BATCHES)],
        0.01,
    )
    delivery_no = sum(
        ((F.col("delivery_no") > boundary).cast("int") for boundary in boundaries),
        start=F.lit(0),
    )
    input_dir = scratch_folder(df.sparkSession, "inbox")
    for _ in deliver_batches(
        numbered_df.withColumn("delivery_no", delivery_no),
        input_dir,
        NUM_REPLAY_BATCHES,
    ):
        start_query(input_dir).awaitTermination()


def _with_storage_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a sort key ordered by file path, then row index, because Spark scans the largest file first.

    Falls back to Spark's scan order if the DataFrame is not read directly from files.
    """
    scan_order_df = df.withColumn(output_col, F.monotonically_increasing_id())
    if len(df.inputFiles()) < 2:
        return scan_order_df
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return scan_order_df
    with_metadata_df = df.select(
        "*", metadata["file_path"].alias("_file"), metadata["row_index"].alias("_row")
    )
    files_df = with_row_number(
        with_metadata_df.select("_file").distinct(), "_file_no", "_file"
    )
    sort_key = F.shiftleft(F.col("_file_no"), 33) + F.col("_row")
    numbered_df = with_metadata_df.join(F.broadcast(files_df), "_file").withColumn(
        output_col, sort_key
    )
    return numbered_df.drop("_file", "_row", "_file_no")
