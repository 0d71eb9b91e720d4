"""Discover text files with a header line and read them in parallel.

A logical file is either a plain file or a directory of the same name holding *part files*
(``first_line=<number>/part-...``), which let many tasks write one large file. File paths are reported relative to
the root and percent-decoded. Long names that were split across directory levels are rejoined.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.schemas import BIGINT, TEXT, TIME, schema
from orderloom.session import checkpoint, empty_dataframe
from orderloom.sources.storage import Storage, unglob

# Continuation marker for a long name that is split across directory levels.
CONTINUED = "~/~"

# Maximum number of ragged files (inconsistent field counts) to list in a scan filter. Above this, all files are read.
MAX_NAMED_FILES = 1000

_PIECE = r"/first_line=([0-9]+)/part-[^/]*\z"
_BLOCK = ["_uri", "_block"]

Transform = Callable[[DataFrame], DataFrame]


class TextSource(Protocol):
    """A source of text files with a header at line 0.

    Transforms receive :meth:`lines` and must preserve all rows and pass through any other columns.
    """

    def lines(self) -> DataFrame:
        """Return ``file_id`` and ``line_text`` for all lines, including headers, directly from the scan."""

    def headers(self) -> DataFrame:
        """Return ``file_id``, ``file_path`` and the header's ``line_text`` for each file that has a line 0."""

    def numbered(self, parse: Transform) -> DataFrame:
        """Return the output of ``parse`` for each non-header line, with ``file_path`` and ``line_no``."""

    def picked(self, with_reason: Transform) -> DataFrame:
        """Return ``file_path``, ``line_no``, ``reason`` and ``line_text`` for flagged non-header lines.

        A line is flagged if ``with_reason`` gives it a non-null ``reason``. Few lines are expected to be flagged.
        """

    def picked_from_ragged(self, with_reason: Transform) -> DataFrame:
        """Like :meth:`picked`, but may skip files in which every line matches the header's :func:`field_count`."""
        return self.picked(with_reason)


@dataclass(frozen=True)
class FileSet(TextSource):
    """The files under ``root`` whose relative path matches the regular expression ``pattern``.

    ``within`` restricts file listing to the given files or directories, relative to the root.
    All reads of a file set see the same files.

    ``part_of`` is a superset with the same root, whose cached file metadata is reused to avoid another scan.
    The files must not have changed since the superset first read them.
    """

    spark: SparkSession
    root: str
    pattern: str
    within: Sequence[str] = ()
    part_of: FileSet | None = None

    def listing(self) -> DataFrame:
        """List the current files as ``file_path`` and ``arrived_at`` (modification time) without reading them."""
        if not Storage(self.spark, self.root).exists(self.root):
            return empty_dataframe(self.spark, schema(file_path=TEXT, arrived_at=TIME))
        return (
            self._scan("binaryFile")
            .groupBy(self.file_path(F.col("_metadata.file_path")).alias("file_path"))
            .agg(F.max("modificationTime").cast(TIME).alias("arrived_at"))
        )

    def lines(self) -> DataFrame:
        return self._lines.drop(*_BLOCK)

    def headers(self) -> DataFrame:
        uri = F.col("_uri")
        return self._outlines.select(
            file_id(uri), self.file_path(uri).alias("file_path"), "line_text"
        )

    def numbered(self, parse: Transform) -> DataFrame:
        parsed = checkpoint(parse(_with_row_id(self._lines))).withColumn(
            "_count", F.lit(1)
        )
        return _with_line_no(parsed, broadcast_if_small(self._blocks(parsed)))

    def picked(self, with_reason: Transform) -> DataFrame:
        return self._picked(self._lines, with_reason)

    def picked_from_ragged(self, with_reason: Transform) -> DataFrame:
        ragged_files = (
            (self.part_of or self)
            ._outlines.filter("ragged")
            .select("_uri")
            .take(MAX_NAMED_FILES + 1)
        )
        if len(ragged_files) > MAX_NAMED_FILES:
            return self.picked(with_reason)
        # Spark prunes files by this path filter. Always scan multipart files, as only their first part was checked.
        needs_scan = F.col("_uri").isin([uri for (uri,) in ragged_files]) | F.col(
            "_uri"
        ).rlike(_PIECE)
        return self._picked(self._lines.filter(needs_scan), with_reason)

    def contains(self, uri: Column) -> Column:
        """Return whether the file or part file at ``uri`` belongs to this set."""
        return F.replace(uri, F.lit(CONTINUED)).rlike(
            rf"{self._root_pattern}(?:{self.pattern})(?:\z|{_PIECE})"
        )

    def relative(self, uri: Column) -> Column:
        """Return ``uri`` relative to the root. A part file resolves to its logical file."""
        return F.regexp_replace(uri, f"{self._root_pattern}|{_PIECE}", "")

    def file_path(self, uri: Column) -> Column:
        """Return the decoded relative path reported for the file or part file at ``uri``."""
        stored_name = _unescape(self.relative(uri))
        return _unescape(F.replace(stored_name, F.lit(CONTINUED)))

    @cached_property
    def _root_pattern(self) -> str:
        depth = Storage(self.spark, self.root).depth(self.root)
        return rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/"

    @cached_property
    def _lines(self) -> DataFrame:
        uri = F.col("_metadata.file_path")
        return self._scan("text").select(
            file_id(F.regexp_replace(uri, _PIECE, "")),
            _strip_carriage_return(F.col("value")).alias("line_text"),
            uri.alias("_uri"),
            F.col("_metadata.file_block_start").alias("_block"),
        )

    @cached_property
    def _outlines(self) -> DataFrame:
        """Metadata per file with a header: ``_uri``, header ``line_text`` and ``ragged`` (field counts differ).

        Spark reads an entire file or part file to find its first line, so both are computed in a single scan.
        """
        uri = F.col("_uri")
        if self.part_of is not None:
            return self.part_of._outlines.filter(
                self.contains(uri) & self._is_within(uri)
            )
        first_parts = _with_row_id(self._lines.filter(first_line_no(uri) == 0))
        # Combined with collect_set, min_by uses hash aggregation. On its own, it would make Spark sort all lines.
        header = F.min_by(
            "line_text", F.when(F.col("_block") == 0, F.col("_row"))
        ).alias("line_text")
        is_ragged = (F.size(F.collect_set(field_count())) > 1).alias("ragged")
        return checkpoint(
            first_parts.groupBy(F.regexp_replace(uri, _PIECE, "").alias("_uri")).agg(
                header, is_ragged
            )
        )

    def _is_within(self, uri: Column) -> Column:
        prefixes = "|".join(map(re.escape, self.within))
        return (
            _unescape(self.relative(uri)).rlike(rf"\A(?:{prefixes})(?:/|\z)")
            if self.within
            else F.lit(True)
        )

    def _picked(self, lines: DataFrame, with_reason: Transform) -> DataFrame:
        # The unflagged lines of each block are aggregated into a single count row.
        flagged_line = F.when(
            F.col("reason").isNotNull(), F.struct("_row", "reason", "line_text")
        ).alias("_line")
        grouped = with_reason(_with_row_id(lines)).groupBy(*_BLOCK, flagged_line)
        aggregated = checkpoint(
            grouped.agg(F.min("_row").alias("_row"), F.count("*").alias("_count"))
        )
        numbered = _with_line_no(
            aggregated.filter("_line IS NOT NULL"), self._blocks(aggregated)
        )
        return numbered.select(
            "file_path", "line_no", "_line.reason", "_line.line_text"
        )

    def _scan(self, file_format: str) -> DataFrame:
        paths = [f"{self.root}/{name}" for name in self.within] or [self.root]
        reader = self.spark.read.format(file_format).options(
            recursiveFileLookup=True, lineSep="\n"
        )
        return reader.load([unglob(path) for path in paths]).filter(
            self.contains(F.col("_metadata.file_path"))
        )

    def _blocks(self, df: DataFrame) -> DataFrame:
        """Return the file path and the offset from ``_row`` to line number for each block of a checkpointed scan.

        Another scan might split the files differently, so the counts and the lines must come from the same scan.
        """
        running_window = Window.partitionBy("_uri").orderBy("_block")
        first_line = (
            first_line_no(F.col("_uri"))
            + F.sum(F.sum("_count")).over(running_window)
            - F.sum("_count")
        )
        offsets = df.groupBy(*_BLOCK).agg((first_line - F.min("_row")).alias("_shift"))
        return offsets.withColumn("file_path", self.file_path(F.col("_uri")))


def file_id(path: Column) -> Column:
    """Return the MD5 hash of ``path`` as a compact, fixed-length file id."""
    return F.unhex(F.md5(path)).alias("file_id")


def field_count() -> Column:
    """Return the number of comma-separated fields in ``line_text``."""
    return (
        F.octet_length("line_text")
        - F.octet_length(F.replace("line_text", F.lit(",")))
        + 1
    )


def first_line_no(uri: Column) -> Column:
    """Return the starting line number of the file or part file at ``uri``."""
    # The leading zero avoids an expensive failed cast on every line of a plain file.
    return F.coalesce(
        F.concat(F.lit("0"), F.regexp_extract(uri, _PIECE, 1)).try_cast(BIGINT),
        F.lit(0),
    )


def _with_row_id(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_row", F.monotonically_increasing_id())


def _with_line_no(df: DataFrame, block_offsets: DataFrame) -> DataFrame:
    numbered = df.join(block_offsets, _BLOCK).withColumn(
        "line_no", F.col("_row") + F.col("_shift")
    )
    return numbered.filter("line_no > 0").drop(
        *_BLOCK, "_row", "_count", "_shift", "file_id"
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _unescape(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
