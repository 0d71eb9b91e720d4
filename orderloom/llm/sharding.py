"""Assign records to weighted shards using rendezvous hashing.

Each (key, shard) pair is hashed to a score, and the key goes to the highest-scoring shard. With the score
``-weight / ln(u)`` for a uniform ``u``, each shard receives keys in proportion to its weight. Scores are independent of
the other shards, so adding, removing or reweighting a shard moves records only into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    CELLS_PER_PARTITION,
    hash_range_bucket,
    make_temp_column_names,
    with_running_total,
)
from orderloom.session import shuffle_partitions


def compute_shard_index(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the key's shard as an index into ``weights``. A weight of 0 disables a shard without renumbering others.

    Keys are hashed as strings, so widening their type does not change the assignment. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), key.cast("string"), shard), 12)
            + 0.5
        ) / 2**52
        return F.struct((weight / -F.ln(uniform)).alias("score"), shard.alias("shard"))

    return F.array_max(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    ).shard


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    order_by: Sequence[str] = ("*",),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard in pseudo-random order.

    The order comes from hashing the ``order_by`` columns (all by default). Passing a unique column avoids reading the
    others twice. Rows with equal keys, including nulls, share a shard. Duplicate rows are kept and get distinct slots,
    assigned across several tasks if there are many. Texts of any length pass through, and empty input gives empty
    output. Existing ``shard`` and ``slot`` columns are overwritten; all other columns are preserved.
    """
    (sort_col,) = make_temp_column_names(df, "draw")
    content = F.to_json(F.struct(*order_by))
    sharded = df.withColumn(
        sort_col,
        F.struct(
            F.xxhash64(F.lit(seed), content).alias("at"), F.md5(content).alias("tie")
        ),
    )
    sharded = sharded.withColumn(
        "shard", compute_shard_index(F.col(key), weights, seed)
    )
    n_buckets = math.ceil(
        CELLS_PER_PARTITION
        * shuffle_partitions(df.sparkSession)
        * max(weights)
        / sum(weights)
    )
    return with_running_total(
        sharded,
        "slot",
        F.lit(1),
        ["shard"],
        hash_range_bucket(F.col(sort_col).at, n_buckets),
        [sort_col],
    ).drop(sort_col)


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` as Parquet to ``<output_dir>/shard=<n>``, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
