"""Build WARC records (ISO 28500) from crawled pages, and read and write standard WARC files.

Each record is a row with three columns:

- ``header``: all bytes before the payload, i.e. the WARC header and the HTTP header if present;
- ``payload``: the full payload, even for a revisit record, which omits it when serialized; null if unavailable;
- ``payload_digest``: the payload's SHA-256 in lowercase hex.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import join_per_key

RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 100
READ_BATCH_BYTES = 8 * 2**20


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), dropping other columns.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes the response and the others become
    revisits of it. Duplicates of that row and pages without an ID are also responses. Record IDs have the form
    ``<urn:page:ID>``. A null URL becomes ``about:blank``, and line breaks in a URL are percent-encoded. Long pages
    are not truncated, and empty input gives empty output.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = F.sha2(payload, 256).alias("payload_digest")
    size = F.octet_length(payload).alias("size")
    captures = pages.select("page_id", "url", payload.alias("payload"), digest, size)
    duplicate_digests = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_duplicate = F.col("page_id") > F.col("first_id")
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_head = F.concat(
        F.lit(http_prefix), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_duplicate, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(is_duplicate, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_duplicate, _format_record_id("first_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (
            F.octet_length(http_head) + F.when(is_duplicate, 0).otherwise(F.col("size"))
        ).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_head).cast(
        "binary"
    )
    records = join_per_key(captures, duplicate_digests, ["payload_digest"], "left")
    return records.select(header.alias("header"), "payload", "payload_digest")


def extract_header_field(name: str) -> Column:
    """Return the value of a WARC header field, or null if absent. The HTTP header is not searched."""
    warc_header = F.substring_index(F.col("header").cast("string"), "\r\n\r\n", 1)
    return F.get(
        F.regexp_extract_all(
            warc_header, F.lit(rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)")
        ),
        0,
    )


def extract_page_id(field: str) -> Column:
    """Parse the page ID from the record ID in a header field, or return null if there is none."""
    return F.regexp_extract(
        extract_header_field(field), "^<urn:page:(.*)>$", 1
    ).try_cast("bigint")


def is_revisit() -> Column:
    return extract_header_field("WARC-Type").eqNullSafe("revisit")


def serialize_record() -> Column:
    """Serialize a record to WARC bytes, excluding the two trailing CRLFs."""
    return F.when(is_revisit(), F.col("header")).otherwise(
        F.concat("header", "payload")
    )


def write_warc_files(
    records: DataFrame, output_dir: str, records_per_file: int = 10_000
) -> None:
    """Write gzipped WARC files to a new directory. Spark's text writer passes the bytes through unchanged."""
    writer = records.select(serialize_record().cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(output_dir, compression="gzip", lineSep=RECORD_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the plain or gzipped WARC files at ``path``. A malformed file raises an error.

    A ``*.gz`` file is streamed by a single task and can be any size. Spark would split other files mid-record, so
    those are loaded whole and must be under 2 GB. A revisit record has a null payload, and has a digest only if its
    header declares a hex SHA-256.
    """
    file = F.col("_metadata.file_path")
    streamed = spark.read.text(path, lineSep=RECORD_END).filter(file.endswith(".gz"))
    chunks = streamed.select(
        file, F.concat("value", F.lit(RECORD_END)).cast("binary").alias("content")
    )
    whole_files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(~file.endswith(".gz"))
        .select(file, "content")
    )
    records = chunks.union(whole_files).mapInArrow(
        _parse_warc_files, "header binary, payload binary"
    )
    header_digest = F.regexp_substr(
        F.lower(extract_header_field("WARC-Payload-Digest")),
        F.lit("(?<=^sha256:)[0-9a-f]{64}$"),
    )
    return records.withColumn(
        "payload_digest", F.coalesce(F.sha2("payload", 256), header_digest)
    )


def _format_record_id(id_col: str) -> Column:
    return F.concat_ws(
        "", F.lit("<urn:page:"), F.col(id_col).cast("string"), F.lit(">")
    )


class _ChunkReader(io.RawIOBase):
    """A file-like reader over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)


def _parse_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})
    rows = []
    batch_bytes = 0
    chunks = (
        (path.as_py(), content.as_py())
        for batch in batches
        for path, content in zip(*batch.columns)
    )
    for path, group in groupby(chunks, itemgetter(0)):
        for header, payload in _parse_warc_file(
            path, io.BufferedReader(_ChunkReader(map(itemgetter(1), group)))
        ):
            rows.append({"header": header, "payload": payload})
            batch_bytes += len(header) + len(payload or b"")
            if batch_bytes >= READ_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_warc_file(
    path: str, file: io.BufferedReader
) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield ``(header, payload)`` for each record in a WARC file.

    Records are framed by Content-Length, so a payload can contain arbitrary bytes, including another record.
    """
    stream = gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
    while first_line := stream.readline():
        if first_line == b"\r\n":
            continue
        lines = [first_line]
        while lines[-1] not in (b"\r\n", b""):
            lines.append(stream.readline())
        header = b"".join(lines)
        fields = {
            name: value.strip()
            for name, _, value in (line.lower().partition(b":") for line in lines)
        }
        content_length = fields.get(b"content-length", b"")
        if not header.startswith(b"WARC/") or not content_length.isdigit():
            raise ValueError(f"{path} has a record without a valid WARC header")
        block = stream.read(int(content_length))
        if stream.read(len(RECORD_END)) != RECORD_END.encode():
            raise ValueError(
                f"{path} has a record that does not end where its header says"
            )
        if fields.get(b"warc-type") == b"revisit":
            yield header + block, None
        elif fields.get(b"content-type", b"").startswith(b"application/http"):
            http_head, blank_line, payload = block.partition(b"\r\n\r\n")
            yield header + http_head + blank_line, payload
        else:
            yield header, block
