"""Global row numbers and ranks without the single-task bottleneck of an unpartitioned window.

After a distributed sort, each partition numbers its rows independently, offset by the total row count of the
preceding partitions. Computing the offsets collects one row per partition to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import checkpoint

ROWS_PER_PARTITION = 250_000


def with_row_number(
    df: DataFrame, name: str, *order: Column | str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order`` must have no ties."""
    return with_next_ids(df, name, after, F.lit(True), *order)[0]


def with_next_ids(
    df: DataFrame,
    name: str,
    after: int,
    accepted: Column,
    *order: Column | str,
    about: int | None = None,
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from ``after + 1`` to accepted rows and null to the rest. Also return the last ID used.

    ``about`` is an approximate row count. It sets the number of sort partitions, so a small batch skips sampling.
    """
    order = (~accepted, *order)
    if about is None:
        ordered = _with_partition_index(df.orderBy(*order))
    else:
        ordered = _with_partition_index(
            df.repartitionByRange(
                1 + about // ROWS_PER_PARTITION, *order
            ).sortWithinPartitions(*order)
        )
    counts = dict(ordered.filter(accepted).groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (counts.get(part, 0) for part in range(max(counts, default=0) + 1)),
            initial=after,
        )
    )
    ids = F.when(accepted, _lookup_by_partition(offsets) + F.col("_index") + 1)
    return ordered.withColumn(name, ids).drop("_part", "_index"), offsets[-1]


def with_rank(
    df: DataFrame,
    name: str,
    column: str,
    direction: Callable[[str], Column],
    *then_by: str,
) -> DataFrame:
    """Sort by ``direction(column)`` and add a global rank. As with SQL ``RANK``, ties share a rank and leave gaps.

    ``then_by`` orders tied rows and lets a skewed value span many partitions. Such a run of ties takes its rank
    from the partition where it starts.
    """
    ordered = _with_partition_index(df.orderBy(direction(column), *then_by))
    value = F.col(column)
    # Regardless of sort direction, a partition ends with its minimum value, its maximum value or null.
    min_run_start = F.min(F.when(value.isNotNull(), F.struct(column, "_index")))[
        "_index"
    ]
    max_run_start = F.max(F.struct(column, -F.col("_index"), "_index"))["_index"]
    last_run = F.greatest(
        min_run_start, max_run_start, F.min(F.when(value.isNull(), F.col("_index")))
    )
    stats = ordered.groupBy("_part").agg(
        F.count("*"), F.min_by(value, "_index"), F.max_by(value, "_index"), last_run
    )

    offsets = [0]
    start_ranks = [1]
    offset = 0
    trailing_run = {}
    for part, count, first, last, last_run_start in sorted(stats.collect()):
        start_rank = trailing_run.get(first, offset + 1)
        offsets += [offset] * (part + 1 - len(offsets))
        start_ranks += [start_rank] * (part + 1 - len(start_ranks))
        trailing_run = {
            last: offset + last_run_start + 1 if last_run_start else start_rank
        }
        offset = offset + count

    local_rank = F.rank().over(Window.partitionBy("_part").orderBy(direction(column)))
    rank = F.when(F.col(name) == 1, _lookup_by_partition(start_ranks)).otherwise(
        _lookup_by_partition(offsets) + F.col(name)
    )
    ranked = (
        ordered.repartitionById(len(offsets), "_part")
        .withColumn(name, local_rank)
        .withColumn(name, rank)
    )
    return ranked.sortWithinPartitions("_part", "_index").drop("_part", "_index")


def _with_partition_index(ordered: DataFrame) -> DataFrame:
    """Add each row's partition ID and index within that partition. Checkpointing keeps both stable across reads."""
    index = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return checkpoint(
        ordered.withColumns({"_part": F.spark_partition_id(), "_index": index})
    )


def _lookup_by_partition(partition_values: list[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{value}L' for value in partition_values)})[_part]"
    )
