"""A content-addressed archive of WARC records.

``<folder>/payloads`` stores deduplicated payloads, keyed by SHA-256. ``<folder>/headers`` stores each record's exact
header bytes and payload digest. Joining the two reconstructs the records byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.warc import is_revisit
from orderloom.sources.storage import Storage, unglob

COMPLETE_MARKER = "_COMPLETE"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_archive(records: DataFrame, folder: str) -> None:
    """Write WARC records (see ``warc``) to a new archive. Extra columns are stored with the headers.

    Every digest is recomputed and verified. Payloads are deduplicated only if their bytes are equal, and a digest
    collision raises an error. Duplicate payloads are combined map-side, before the shuffle.

    Duplicate records are preserved. Empty payloads are stored and null payloads are skipped. Empty input produces an
    empty archive. The archive becomes readable only after it is fully written and validated.
    """
    spark = records.sparkSession
    payloads = (
        records.filter(F.col("payload").isNotNull())
        .select("payload_digest", "payload")
        .distinct()
    )
    with _enable_shuffle_cleanup(spark):
        payloads.withColumn("payload", _verified_payload()).write.parquet(
            f"{folder}/payloads", compression="zstd"
        )
    records.drop("payload").write.parquet(f"{folder}/headers", compression="zstd")
    collision = (
        _read_table(spark, folder, "payloads")
        .groupBy("payload_digest")
        .count()
        .filter("count > 1")
        .first()
    )
    if collision:
        raise ValueError(
            f"different payloads share the digest {collision.payload_digest}"
        )
    Storage(spark, folder).write_text(f"{folder}/{COMPLETE_MARKER}", "")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived records with their full payloads, verifying each payload against its digest.

    A corrupt or missing payload raises an error, but a revisit record whose payload is outside the archive gets null.
    The join has its own shuffles, so adaptive query execution can split a skewed digest across several tasks.
    """
    if not Storage(spark, folder).exists(f"{folder}/{COMPLETE_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no complete archive")
    payloads = _read_table(spark, folder, "payloads").withColumn(
        "payload", _verified_payload()
    )
    records = _read_table(spark, folder, "headers").join(
        payloads, "payload_digest", "left"
    )
    return records.withColumn(
        "payload",
        F.coalesce(
            "payload",
            F.when(~is_revisit(), _raise_digest_error("no payload is stored")),
        ),
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the payload shuffle files right after the write instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(unglob(f"{folder}/{table_name}"))


def _verified_payload() -> Column:
    digest_matches = F.sha2("payload", 256) == F.col("payload_digest")
    return F.when(digest_matches, F.col("payload")).otherwise(
        _raise_digest_error("the payload does not match")
    )


def _raise_digest_error(message: str) -> Column:
    return F.raise_error(
        F.concat_ws(" ", F.lit(f"{message} for the digest"), "payload_digest")
    )
