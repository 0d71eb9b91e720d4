"""Exact sets of integer IDs stored as bitmaps, with one row per non-empty block of IDs.

Sequential IDs are dense, so a hundred million of them fit in a broadcast. A sparse set that exceeds the broadcast
limit falls back to a shuffle join with the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import (
    is_within_broadcast_limit,
    semi_join,
    size_aware_lookup,
)
from orderloom.session import checkpoint

# A block packs 2 ** 9 IDs into eight 64-bit words and takes less than _BLOCK_BYTES when broadcast.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 160


def build_id_bitmap(df: DataFrame, column: str) -> DataFrame:
    """Build a bitmap of the non-null values in ``column``, as rows of ``block`` and ``words``."""
    ids = df.select(F.col(column).cast("bigint").alias("id")).dropna()
    words = ids.groupBy(F.shiftright("id", 6).alias("word")).agg(
        F.bit_or(_bit_mask("id")).alias("bits")
    )
    word_aggs = (
        F.bit_or(
            F.when(F.pmod("word", _WORDS_PER_BLOCK) == n, F.col("bits")).otherwise(0)
        )
        for n in range(_WORDS_PER_BLOCK)
    )
    return words.groupBy(F.shiftright("word", 3).alias("block")).agg(
        F.array(*word_aggs).alias("words")
    )


def with_membership(
    df: DataFrame,
    output_col: str,
    column: str,
    bitmap: DataFrame,
    row_id: str,
    count: int,
) -> DataFrame:
    """Flag whether ``column`` is in ``bitmap``, which must be cheap to read twice. ``df`` has ``count`` rows."""
    with_block = df.withColumn("block", _block(column))
    if is_within_broadcast_limit(bitmap.count() * _BLOCK_BYTES):
        joined = with_block.join(F.broadcast(bitmap), "block", "left")
    else:
        joined = size_aware_lookup(
            with_block, bitmap, ["block"], spread_by=row_id, size=count * _BLOCK_BYTES
        )
    return joined.withColumn(output_col, _is_bit_set(column)).drop("block", "words")


def build_id_filter(batch: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps rows whose ``column`` value occurs in ``batch``, for tables unique on ``column``."""
    bitmap = checkpoint(build_id_bitmap(batch, column))
    if not is_within_broadcast_limit(bitmap.count() * _BLOCK_BYTES):
        return lambda table: semi_join(table, batch, [column], unique=True)
    return lambda table: table.join(
        F.broadcast(bitmap),
        (_block(column) == F.col("block")) & _is_bit_set(column),
        "semi",
    )


def _block(column: str) -> Column:
    return F.shiftright(F.col(column).cast("bigint"), 9)


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(`{column}` & 63))")


def _is_bit_set(column: str) -> Column:
    word = F.get("words", F.pmod(F.shiftright(column, 6), _WORDS_PER_BLOCK).cast("int"))
    return (word.bitwiseAND(_bit_mask(column)) != 0).eqNullSafe(True)
