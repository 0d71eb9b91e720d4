"""Integrity and reconciliation checks for the dimensions, facts and order summary."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import join_per_key
from orderloom.operators.timelines import Timelines
from orderloom.schemas import DOUBLE, ORDER_DOCUMENT
from orderloom.session import checkpoint
from orderloom.warehouse.tables import Dimension

HALF_CENT_TOLERANCE = 0.005


def find_scd2_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and violated SCD2 rule: one current version per key, no gaps and no overlaps."""
    current_ids = (
        versions.filter("is_current")
        .groupBy(dimension.key)
        .agg(F.max("id").alias("live_id"))
    )
    is_current = F.col("is_current")
    end_date = F.col("end_date")
    next_start = F.col("next_start")
    violation_conditions = {
        "extra_current": is_current & (F.col("id") < F.col("live_id")),
        "no_current": next_start.isNull() & F.col("live_id").isNull(),
        "flag_mismatch": is_current == end_date.isNotNull(),
        "ends_before_start": end_date < F.col("start_date"),
        "gap": end_date < next_start,
        "overlap": next_start.isNotNull()
        & (end_date.isNull() | (end_date > next_start)),
    }
    return join_per_key(
        _with_next_start(versions, dimension), current_ids, [dimension.key], "left"
    ).select(
        F.lit(dimension.name).alias("dimension"),
        "id",
        F.explode(_true_condition_names(violation_conditions)).alias("problem"),
        F.col(dimension.key).alias("business_key"),
    )


def find_version_mismatches(
    facts: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return facts that do not reference the latest dimension version as of their order date.

    Most facts fall within the validity interval of the version they reference. An equi-join filters those
    out, so only the rest go through the as-of join.
    """
    intervals = _with_next_start(versions, dimension).withColumnRenamed(
        "id", "pinned_id"
    )
    mismatched_facts = checkpoint(
        facts.withColumnRenamed(dimension.fact_column, "pinned_id")
        .join(intervals, "pinned_id")
        .filter("order_date < start_date OR order_date >= next_start")
        .select("order_id", dimension.key, "order_date", "pinned_id")
    )
    version_starts = versions.selectExpr(
        dimension.key, "start_date AS order_date", "id AS dated_id"
    )
    join_keys = [dimension.key, "order_date"]
    lookup_keys_df = mismatched_facts.select(join_keys)
    timelines = Timelines.measure(
        lookup_keys_df.union(version_starts.select(join_keys)),
        [dimension.key],
        "order_date",
    )
    asof_versions = timelines.asof_join(
        lookup_keys_df.distinct(), version_starts, "dated_id"
    )
    return join_per_key(mismatched_facts, asof_versions, join_keys).select(
        "order_id",
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("business_key"),
        "order_date",
        "pinned_id",
        "dated_id",
    )


def find_document_drift(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Return order ids whose stored document is 'missing', 'extra' or 'outdated', with the fields that differ."""
    fields = sorted(name for name in ORDER_DOCUMENT.names if name != "order_id")
    expected, actual = F.col("wanted"), F.col("found")

    def field_differs(name: str) -> Column:
        is_equal = expected[name].eqNullSafe(actual[name])
        if ORDER_DOCUMENT[name].dataType == DOUBLE:
            is_equal = F.coalesce(
                F.abs(expected[name] - actual[name]) < HALF_CENT_TOLERANCE, is_equal
            )
        return expected.isNotNull() & actual.isNotNull() & ~is_equal

    state = (
        F.when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("outdated")
    )
    differing_fields = _true_condition_names(
        {name: field_differs(name) for name in fields}
    )
    return (
        expected_df.select("order_id", F.struct(*fields).alias("wanted"))
        .join(
            actual_df.select("order_id", F.struct(*fields).alias("found")),
            "order_id",
            "full",
        )
        .select(
            "order_id", state.alias("state"), differing_fields.alias("differing_fields")
        )
        .filter("state != 'outdated' OR size(differing_fields) > 0")
    )


def _with_next_start(versions: DataFrame, dimension: Dimension) -> DataFrame:
    intervals = versions.select(
        "id", dimension.key, "start_date", "end_date", "is_current"
    )
    timelines = Timelines.measure(intervals, [dimension.key], "start_date")
    return timelines.with_running(
        intervals,
        then_by=["id"],
        backwards=True,
        next_start=(F.min, F.col("start_date")),
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
