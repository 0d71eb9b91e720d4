"""Skew-resistant window aggregations and as-of joins over per-key time series.

A window partitioned by key sends all rows of that key to one task. This module splits each hot key into
time *slices* and runs the window per slice. Each slice receives the state of the preceding slices as one
pre-aggregated row. All other keys use a regular window, so the rows are still shuffled only once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.schemas import TIME
from orderloom.session import shuffle_partitions

# Multiple slices per shuffle partition smooth out uneven hash partitioning. The cap bounds the quantile sketch size.
SLICES_PER_PARTITION = 4
MAX_SLICES = 4096

# A key with fewer rows fits in one task, regardless of its share of the data.
MIN_HOT_ROWS = 10_000

# An aggregate function that can merge its own partial results (min, max or sum), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Timelines:
    """Time series partitioned by ``key`` and ordered by ``time``, a numeric or timestamp column (nulls first).

    Keys whose hash is in ``hot`` are split at the boundaries in ``cuts``. Both affect only load balancing,
    never results, so one measurement can be reused for all tables derived from the same rows.
    """

    key: Sequence[str]
    time: str
    hot: Sequence[int] = ()
    cuts: Sequence[float] = ()
    count: int | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, key: Sequence[str], time_col: str, about: int | None = None
    ) -> Timelines:
        """Derive slice boundaries from time quantiles, and detect hot keys from repeated key hash quantiles.

        ``about`` is an approximate row count; passing it avoids a count job.
        """
        row_count = df.count() if about is None else about
        if row_count < MIN_HOT_ROWS:
            return cls(key, time_col, count=row_count)
        num_slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        profile_df = df.select(
            F.hash(*key).alias("hash"), _moment(df, time_col).alias("moment")
        )
        hashes, splits = profile_df.approxQuantile(
            profile_df.columns,
            [n / num_slices for n in range(num_slices)],
            0.5 / num_slices,
        )
        hot_threshold = max(2, MIN_HOT_ROWS * num_slices / row_count)
        hot_hashes = [
            int(value)
            for value, frequency in Counter(hashes).items()
            if frequency >= hot_threshold
        ]
        return (
            cls(key, time_col, hot_hashes, sorted(set(splits)), row_count)
            if splits
            else cls(key, time_col, count=row_count)
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: an ascending time bucket index for hot keys, and null for all other keys."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_moment",
            outputCol="_slice",
        )
        numeric_time = F.when(
            self._is_hot(), F.coalesce(_moment(df, self.time), F.lit(-math.inf))
        )
        return bucketizer.transform(df.withColumn("_moment", numeric_time)).drop(
            "_moment"
        )

    def with_running(
        self,
        df: DataFrame,
        *,
        then_by: Sequence[str] = (),
        backwards: bool = False,
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add one running aggregate per keyword, over the key's preceding rows (following rows if ``backwards``).

        The frame excludes the current row, so the first row of a key gets nulls. ``then_by`` breaks ties on time.
        """
        direction = F.desc if backwards else F.asc
        sort_order = [direction(column) for column in (self.time, *then_by)]
        aggregates = {name: agg_func(name) for name, (agg_func, _) in columns.items()}

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            return {
                name: aggregate.over(preceding_window)
                for name, aggregate in aggregates.items()
            }

        df = df.withColumns(
            {name: input_col for name, (_, input_col) in columns.items()}
        )
        if not self.hot:
            return df.withColumns(
                aggregate_over(Window.partitionBy(*self.key).orderBy(*sort_order))
            )
        return (
            self.with_slice(df)
            .unionByName(
                self._openings(df, aggregates, backwards), allowMissingColumns=True
            )
            .withColumns(
                aggregate_over(
                    Window.partitionBy(*self.key, "_slice").orderBy(
                        F.desc("_opening"), *sort_order
                    )
                )
            )
            .filter("_opening IS NULL")
            .drop("_opening", "_slice")
        )

    def asof_join(self, df: DataFrame, history_df: DataFrame, value: str) -> DataFrame:
        """Add ``value`` from the latest ``history_df`` record with the same key at or before each row's time.

        Ties on time resolve to the highest value. Unmatched rows get null. Rows with the same key and time
        share a partition, so deduplicate them before joining if there can be very many.
        """
        entries_df = history_df.select(
            *self.key, self.time, F.struct(self.time, value).alias("_entry")
        )
        events_df = df.unionByName(entries_df, allowMissingColumns=True).withColumn(
            "_is_row", F.col("_entry").isNull()
        )
        joined_df = self.with_running(
            events_df, then_by=["_is_row"], _latest=(F.max, F.col("_entry"))
        )
        return joined_df.filter("_is_row").select(
            *df.columns, F.col("_latest")[value].alias(value)
        )

    def _openings(
        self, df: DataFrame, aggregates: Mapping[str, Column], backwards: bool
    ) -> DataFrame:
        """Return the aggregates over all preceding slices, for each hot key and slice.

        Only rows with a non-null value are read, so an as-of join derives these from the history alone and evaluates
        its left side just once. Each non-empty slice's running totals are forward-filled up to the next non-empty one.
        """
        direction, step, last_slice = (
            (F.desc, -1, 0) if backwards else (F.asc, 1, len(self.cuts))
        )
        slice_window = Window.partitionBy(*self.key).orderBy(direction("_slice"))
        current_slice = F.col("_slice").cast("int")
        has_value = F.coalesce(
            *(F.when(F.col(name).isNotNull(), True) for name in aggregates)
        )
        running_totals = {
            name: aggregate.over(slice_window) for name, aggregate in aggregates.items()
        }
        return (
            self.with_slice(df.filter(self._is_hot() & has_value))
            .groupBy(*self.key, "_slice")
            .agg(
                F.lit(True).alias("_opening"),
                *(aggregate.alias(name) for name, aggregate in aggregates.items()),
            )
            .withColumns(
                {
                    **running_totals,
                    "_until": F.lead(current_slice, default=last_slice).over(
                        slice_window
                    ),
                }
            )
            .filter(current_slice != last_slice)
            .withColumn("_slice", F.explode(F.sequence(current_slice + step, "_until")))
            .drop("_until")
        )

    def _is_hot(self) -> Column:
        return F.hash(*self.key).isin(*self.hot)


def _moment(df: DataFrame, time_col: str) -> Column:
    if df.schema[time_col].dataType == TIME:
        return F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01").cast(TIME), F.col(time_col)
        ).cast("double")
    return F.col(time_col).cast("double")
