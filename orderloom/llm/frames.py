"""Shared DataFrame helpers for the corpus operators. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.joins import broadcast_if_small
from orderloom.session import checkpoint, scratch_folder, shuffle_partitions
from orderloom.sources.storage import unglob

# Split a large group into this many buckets per shuffle partition so that the buckets are distributed evenly.
CELLS_PER_PARTITION = 8

# Keys with at most this many rows are never treated as skewed: one task can handle them, whatever the table size.
MIN_CROWD_ROWS = 100_000


def make_temp_column_names(df: DataFrame, *labels: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``, even case-insensitively."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + label for label in labels]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column."""
    (struct_col,) = make_temp_column_names(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {name: F.col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared scratch folder. Unlike a checkpoint, this allows column pruning."""
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(unglob(path))


def hash_range_bucket(hash_value: Column, min_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``min_buckets`` equal-width buckets, preserving the hash order."""
    return F.shiftright(hash_value, 64 - max(1, min_buckets).bit_length())


def find_skewed_keys(counts_df: DataFrame, *key: str) -> DataFrame | None:
    """Return the keys whose ``rows`` count exceeds the mean partition size and ``MIN_CROWD_ROWS``, or None."""
    total_rows, max_rows = counts_df.agg(
        F.zeroifnull(F.sum("rows")), F.zeroifnull(F.max("rows"))
    ).first()
    threshold = max(
        MIN_CROWD_ROWS, total_rows // shuffle_partitions(counts_df.sparkSession)
    )
    return (
        broadcast_if_small(counts_df.filter(F.col("rows") > threshold).select(*key))
        if max_rows > threshold
        else None
    )


def with_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running total of ``weight`` per ``group_cols``, sorted by ``order`` and excluding the current row.

    To avoid processing a whole group in one task, groups are split by ``bucket``, which must be non-decreasing in
    ``order``. Each bucket is summed independently and offset by the total of the preceding buckets. Skewed buckets are
    split further, even between tied rows. ``df`` is scanned twice, or three times if any bucket is skewed.
    """
    bucket_col, offset_col = make_temp_column_names(df, "piece", "piece_start")

    def compute_bucket_totals(bucketed_df: DataFrame) -> DataFrame:
        return bucketed_df.groupBy(bucket_col).agg(
            F.sum(weight).alias("weight"), F.count("*").alias("rows")
        )

    bucket_key = F.struct(
        F.struct(*group_cols).alias("group"),
        bucket.alias("cell"),
        F.lit(0).alias("part"),
    )
    keyed_df = df.withColumn(bucket_col, bucket_key)
    totals_df = checkpoint(compute_bucket_totals(keyed_df))
    if (skewed_keys_df := find_skewed_keys(totals_df, bucket_col)) is not None:
        repartitioned_df = _assign_range_partitions(
            keyed_df.join(skewed_keys_df, bucket_col, "semi"), bucket_col, order
        )
        keyed_df = keyed_df.join(skewed_keys_df, bucket_col, "anti").union(
            repartitioned_df
        )
        totals_df = totals_df.join(skewed_keys_df, bucket_col, "anti").union(
            compute_bucket_totals(repartitioned_df)
        )

    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding_rows.partitionBy(f"{bucket_col}.group").orderBy(
        f"{bucket_col}.cell", f"{bucket_col}.part"
    )
    offsets_df = totals_df.select(
        bucket_col,
        F.zeroifnull(F.sum("weight").over(preceding_buckets)).alias(offset_col),
    )
    local_total = F.zeroifnull(
        F.sum(weight).over(preceding_rows.partitionBy(bucket_col).orderBy(*order))
    )
    return (
        keyed_df.join(offsets_df, bucket_col)
        .withColumn(name, F.col(offset_col) + local_total)
        .drop(bucket_col, offset_col)
    )


def _assign_range_partitions(
    df: DataFrame, bucket_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition ``df`` and store each row's partition id in the ``part`` field of ``bucket_col``.

    Both the tie-breakers and the partition ids are checkpointed so that they are stable across task retries.
    """
    (tie_breaker_col,) = make_temp_column_names(df, "tie")
    indexed_df = checkpoint(
        df.withColumn(tie_breaker_col, F.monotonically_increasing_id())
    )
    partitioned_df = indexed_df.repartitionByRange(
        shuffle_partitions(df.sparkSession), bucket_col, *order, tie_breaker_col
    ).drop(tie_breaker_col)
    return checkpoint(
        partitioned_df.withColumn(
            bucket_col, F.col(bucket_col).withField("part", F.spark_partition_id())
        )
    )
