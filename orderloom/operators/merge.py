"""Upserts between two DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` without deleting rows. Both must be unique on ``key``.

    A source row overwrites every column it provides, even with null. Columns that exist only in ``target`` keep
    their values, and are null in inserted rows.
    """
    update_cols = [column for column in source.columns if column not in key]
    merged = target.join(
        source.select(*key, F.struct(*update_cols).alias("_new")), list(key), "full"
    )
    source_row = F.col("_new")
    updates = {
        name: F.when(source_row.isNotNull(), source_row[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return merged.withColumns(updates).select(target.columns)


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
