"""Relational insert constraints applied to whole batches: defaults, check constraints and keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderloom.operators.joins import salted_lookup
from orderloom.operators.timelines import Timelines
from orderloom.session import checkpoint


@dataclass(frozen=True)
class Rule:
    """A column check constraint. ``broken`` is the SQL predicate for a violation; as in SQL, a null result passes."""

    column: str
    violation: str
    broken: str


def required(column: str) -> Rule:
    return Rule(column, "missing", f"`{column}` IS NULL")


def max_length(column: str, max_chars: int) -> Rule:
    return Rule(column, "too_long", f"length(`{column}`) > {max_chars}")


def fits(column: str, dtype: DecimalType) -> Rule:
    return Rule(
        column,
        "too_large",
        f"abs(round(`{column}`, {dtype.scale})) >= {10 ** (dtype.precision - dtype.scale)}",
    )


def between(column: str, min_value: int, max_value: int) -> Rule:
    return Rule(
        column, "out_of_range", f"`{column}` NOT BETWEEN {min_value} AND {max_value}"
    )


def satisfies(rules: Sequence[Rule]) -> Column:
    """Return whether a row passes all rules. The result is never null."""
    return F.expr(
        " AND ".join(f"({rule.broken}) IS NOT TRUE" for rule in rules) or "true"
    )


def violations(rules: Sequence[Rule]) -> Column:
    """Return a row's rule violations as an array of ``(column_name, violation)`` structs."""
    violation_exprs = (
        F.when(
            F.expr(rule.broken),
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.violation).alias("violation"),
            ),
        )
        for rule in rules
    )
    return F.array_compact(F.array(*violation_exprs))


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Apply default values to missing columns and to nulls in existing columns."""
    return df.withColumns(
        {
            name: F.coalesce(name, default) if name in df.columns else default
            for name, default in defaults.items()
        }
    )


def find_existing_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``batch`` that already exist in ``table``.

    Each side is deduplicated before its only shuffle, which the join reuses. If the batch is small enough to
    broadcast, Spark filters the table's keys first instead.
    """
    return (
        table.select(*key)
        .distinct()
        .join(batch.select(*key).distinct(), list(key), "semi")
    )


def with_key_conflict(
    df: DataFrame,
    existing_keys: DataFrame,
    is_eligible: Column | None = None,
    approx_count: int | None = None,
) -> DataFrame:
    """Flag unique key conflicts. A key is owned by the stored row, if any, or else the row with the lowest ``seq``.

    The columns of ``existing_keys`` define the key. Adds ``clash`` ('stored' or 'batch' depending on the key's
    owner, null if there is no conflict) and ``owner_seq``. Keys containing a null never conflict. Only rows
    satisfying ``is_eligible`` can own a key. ``approx_count`` is an optional row count estimate.
    """
    key = existing_keys.columns
    is_stored = F.col("seq").isNull()
    can_own_key = satisfies([required(column) for column in key])
    if is_eligible is not None:
        can_own_key &= is_stored | is_eligible
    events = checkpoint(df.unionByName(existing_keys, allowMissingColumns=True))
    # Stored keys take precedence because a struct with a null seq sorts first.
    owner_agg = (F.min, F.when(can_own_key, F.struct("seq")))
    checked = Timelines.measure(events, key, "seq", approx_count).with_running(
        events, _owner=owner_agg
    )
    owner_seq = F.col("_owner.seq")
    conflict = F.when(owner_seq.isNotNull(), "batch").when(
        F.col("_owner").isNotNull(), "stored"
    )
    return (
        checked.filter(~is_stored)
        .withColumns({"clash": conflict, "owner_seq": owner_seq})
        .drop("_owner")
    )


def with_parent_exists(
    df: DataFrame, output_col: str, column: str, parent_keys: DataFrame, row_id: str
) -> DataFrame:
    """Flag whether the foreign key ``column`` exists in ``parent_keys``, a single-column table of unique keys."""
    parents = parent_keys.toDF(column).withColumn(output_col, F.lit(True))
    return salted_lookup(df, parents, [column], row_id).withColumn(
        output_col, F.col(output_col).isNotNull()
    )


def find_orphans(children: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` is missing from ``parent_keys``, a single-column table."""
    return children.filter(F.col(column).isNotNull()).join(
        parent_keys.toDF(column), column, "anti"
    )
