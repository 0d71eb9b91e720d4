"""Read and restore files from the landing archive, a table with one row per line of every file received.

Jobs can read archived files directly from the table. Restoring the files lets jobs that watch folders backfill from
the archive, or replay historical arrivals in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.times import count_cutoffs_before
from orderloom.session import (
    run_concurrently,
    scratch_folder,
    shuffle_partitions,
    unique_name,
)
from orderloom.sources.inputs import read_input
from orderloom.sources.storage import Storage
from orderloom.sources.text_files import CONTINUED, TextSource, Transform, file_id

# Files are split into chunks of about half the average line count per task, clamped to these bounds.
MIN_CHUNK_LINES = 10_000
MAX_CHUNK_LINES = 2_000_000

# File systems limit names to 255 bytes, and checksum file names need a few extra.
MAX_NAME_LENGTH = 240

RENAME_BATCH_SIZE = 1000


@dataclass(frozen=True)
class ArchivedFiles(TextSource):
    """A text source that reads files from their archive rows without restoring them."""

    rows: DataFrame

    def lines(self) -> DataFrame:
        return self._where("line_no >= 0").select("file_id", "line_text")

    def headers(self) -> DataFrame:
        return self._where("line_no = 0").drop("line_no")

    def numbered(self, parse: Transform) -> DataFrame:
        return parse(self._where("line_no > 0")).drop("file_id")

    def picked(self, with_reason: Transform) -> DataFrame:
        flagged_df = self.numbered(with_reason).filter("reason IS NOT NULL")
        # Flagged lines are sparse; rebalance to avoid writing one small file per input partition.
        return flagged_df.select("file_path", "line_no", "reason", "line_text").hint(
            "rebalance"
        )

    def _where(self, condition: str) -> DataFrame:
        return self.rows.filter(condition).select(
            file_id(F.col("file_path")), "file_path", "line_no", "line_text"
        )


def archived_lines(
    spark: SparkSession, data_dir: str, folder: str, pattern: str = r"[^/]+(/[^/]+)*"
) -> DataFrame:
    """Return the archived lines of files under ``folder``, with paths made relative and filtered by ``pattern``."""
    lines_df = read_input(spark, data_dir, "landing_lines").filter(
        F.col("file_path").startswith(f"{folder}/")
    )
    relative_df = lines_df.withColumn(
        "file_path", F.substr("file_path", F.lit(len(folder) + 2))
    )
    return relative_df.filter(F.col("file_path").rlike(rf"\A(?:{pattern})\z"))


def archived_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file, with its ``line_count`` and the latest ``arrived_at`` of its lines."""
    return lines_df.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"), F.count("*").alias("line_count")
    )


def restore_files(
    lines_df: DataFrame, root: str | None = None, piece_lines: int | None = None
) -> str:
    """Write the lines as files under ``root`` (a new scratch folder by default) and return the root."""
    root = root or scratch_folder(lines_df.sparkSession, "landing")
    next(replay_arrivals(lines_df, root, [], piece_lines))
    return root


def replay_arrivals(
    lines_df: DataFrame,
    root: str,
    cutoffs: Sequence[datetime],
    piece_lines: int | None = None,
) -> Iterator[int]:
    """Restore files in steps: those fully received by each of the ascending ``cutoffs``, then all remaining files.

    Yields each step's index once its files are in place. Tasks write the content to a hidden staging folder. A file
    that is too large for one task, or whose line numbers have gaps, becomes a folder of chunks. Either way it is
    published with a single rename, and the driver holds only a bounded number of file names at a time.
    """
    spark = lines_df.sparkSession
    storage = Storage(spark, root)
    staging_dir = f"{root}/{unique_name('_restoring')}"
    if piece_lines is None:
        target_chunk_lines = lines_df.count() // (2 * shuffle_partitions(spark))
        piece_lines = min(max(target_chunk_lines, MIN_CHUNK_LINES), MAX_CHUNK_LINES)
    _assign_chunks(lines_df, piece_lines).write.partitionBy("file", "first_line").text(
        staging_dir
    )

    is_single_chunk = (F.min("line_no") == 0) & (
        F.max("line_no") < F.least(F.count("*"), F.lit(piece_lines))
    )
    files_df = lines_df.groupBy("file_path").agg(
        F.md5("file_path").alias("file"),
        _escape_path(F.col("file_path")).alias("target"),
        is_single_chunk.alias("in_one_piece"),
        count_cutoffs_before(F.max("arrived_at"), cutoffs).alias("step"),
    )

    def publish_file(file: Row) -> None:
        chunks_dir = f"{staging_dir}/file={file.file}"
        source_path = (
            storage.last_match(f"{chunks_dir}/first_line=0", "part-*")
            if file.in_one_piece
            else chunks_dir
        )
        storage.move(source_path, f"{root}/{file.target}")

    for step in range(len(cutoffs) + 1):
        pending_files = files_df.filter(F.col("step") == step).toLocalIterator()
        while batch := list(islice(pending_files, RENAME_BATCH_SIZE)):
            run_concurrently(spark, publish_file, batch)
        yield step


def _assign_chunks(lines_df: DataFrame, piece_lines: int) -> DataFrame:
    """Assign each line to a chunk of at most ``piece_lines`` consecutive lines from the same file."""
    line_no = F.col("line_no")
    text = F.col("line_text")
    chunk_window = Window.partitionBy(
        "file_path", F.expr(f"line_no DIV {piece_lines}")
    ).orderBy("line_no")
    is_chunk_start = ~F.lag("line_no").over(chunk_window).eqNullSafe(line_no - 1)
    # Readers treat a trailing carriage return as part of the line ending, so double it to preserve it.
    validated_text = (
        F.when(
            text.contains("\n"),
            F.raise_error(F.concat(F.lit("line break within a line of "), "file_path")),
        )
        .when(text.endswith("\r"), F.concat(text, F.lit("\r")))
        .otherwise(text)
    )
    return (
        lines_df.withColumn("first_line", F.when(is_chunk_start, line_no))
        .withColumn("first_line", F.max("first_line").over(chunk_window))
        .select(
            F.md5("file_path").alias("file"),
            "first_line",
            "line_no",
            validated_text.alias("line_text"),
        )
        .sortWithinPartitions("file", "first_line", "line_no")
        .drop("line_no")
    )


def _escape_path(path: Column) -> Column:
    """Percent-encode characters that file systems reject and Spark's hidden-file prefixes ('.' and '_').

    This also escapes '..'. A name that is too long after encoding is split across nested folders.
    """
    encoded_path = F.replace(
        F.replace(F.url_encode(path), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )
    visible_path = F.regexp_replace(
        F.regexp_replace(encoded_path, r"(?<![^/])\.", "%2E"), r"(?<![^/])_", "%5F"
    )
    return F.regexp_replace(
        visible_path, f"[^/]{{{MAX_NAME_LENGTH}}}(?=[^/])", f"$0{CONTINUED}"
    )
