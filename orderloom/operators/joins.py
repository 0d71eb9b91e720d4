"""Joins between a batch and a much larger stored table, where either side may have skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import checkpoint, shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Use several salt values per shuffle partition so that a hot key's rows are distributed evenly.
SALTS_PER_PARTITION = 4


def estimate_total_bytes(*columns: str) -> Column:
    """Return an aggregate of the total JSON size of ``columns``, which approximates their broadcast size."""
    return F.zeroifnull(
        F.sum(
            F.octet_length(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))
        )
    )


def estimate_row_bytes(fixed_bytes: int, *text_cols: str) -> Column:
    """Estimate row size as ``fixed_bytes`` plus the size of ``text_cols``; much cheaper than measuring JSON."""
    return sum(
        (F.zeroifnull(F.octet_length(column)) for column in text_cols),
        start=F.lit(fixed_bytes).cast("bigint"),
    )


def is_within_broadcast_limit(size: int) -> bool:
    return size <= BROADCAST_LIMIT_BYTES


def broadcast_if_within_limit(df: DataFrame, size: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``size``, an upper bound in bytes, is within the broadcast limit."""
    return F.broadcast(df) if is_within_broadcast_limit(size) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is within the broadcast limit.

    Use this for a join side that is derived from a large table but is usually tiny. Spark would only discover
    its size after starting to shuffle the other side.
    """
    df = checkpoint(df)
    return broadcast_if_within_limit(df, df.agg(estimate_total_bytes("*")).first()[0])


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join ``df`` to a table with one row per key, for use before or after an aggregation on that key.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles. A plain equi-join
    would share its partitioning with the adjacent aggregation.
    """
    key_aliases = {column: f"_{column}_key" for column in key}
    join_condition = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    table: DataFrame, batch: DataFrame, key: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return the rows of ``table`` whose key occurs in ``batch``. For a small batch the table is not shuffled.

    Set ``unique`` if the table is unique or nearly unique on the key. With no skew to handle, this avoids a second
    shuffle of the batch.
    """
    batch_keys = batch.select(*key).dropna().distinct()
    if unique:
        return table.join(batch_keys, list(key), "semi").select(table.columns)
    return join_per_key(table, batch_keys, key, "semi")


def salted_lookup(
    df: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join ``df`` to ``table`` with salting to handle skew. Table rows that share a ``key`` must be identical.

    ``df`` is salted by its unique column ``spread_by``. A table row is replicated only for the salts that occur
    with its key, so infrequent keys add no overhead and unmatched table rows are dropped before the join.
    """
    num_salts = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    matches = (
        salted.select(*key, "_salt")
        .distinct()
        .join(table, list(key))
        .dropDuplicates([*key, "_salt"])
    )
    return salted.join(matches, [*key, "_salt"], "left").drop("_salt")


def size_aware_lookup(
    df: DataFrame, table: DataFrame, key: Sequence[str], spread_by: str, size: int
) -> DataFrame:
    """Left-join ``df`` to ``table`` by broadcast if possible, falling back to :func:`salted_lookup`.

    ``size`` is an upper bound in bytes on the matching rows. Broadcasting avoids shuffling either input.
    """
    if not is_within_broadcast_limit(size):
        return salted_lookup(df, table, key, spread_by)
    matches = table.join(F.broadcast(df.select(*key)), list(key)).distinct()
    return df.join(F.broadcast(matches), list(key), "left")


def unseen(batch: DataFrame, log: DataFrame, key: str) -> DataFrame:
    """Return the deduplicated rows of ``batch`` whose sequence number ``key`` is not yet in ``log``.

    Rows that share a key must be identical, and a null key raises an error. The log is read only from the
    batch's minimum key onward.
    """
    validated = batch.withColumn(
        key, F.coalesce(key, F.raise_error(f"a row has no {key}"))
    )
    recent_keys = log.select(key).filter(F.col(key) >= batch.agg(F.min(key)).scalar())
    return validated.distinct().join(
        semi_join(recent_keys, batch, [key], unique=True), key, "anti"
    )
