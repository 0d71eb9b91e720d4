"""Wide-format baskets: one row per order, with one count column per category."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.merge import stack
from orderloom.schemas import BIGINT, INT, TEXT, schema
from orderloom.session import empty_dataframe
from orderloom.sources.fixed_paths import publish_at
from orderloom.sources.formats import read_csv, write_csv_per_key
from orderloom.sources.storage import unglob

# Basket metadata columns. Every other column is a category.
ORDER_ID = "order_id"
WEEKDAY = "order_dow"
HOUR = "order_hour_of_day"
DAYS_SINCE_PRIOR = "days_since_prior_order"
METADATA_COLUMNS = (ORDER_ID, WEEKDAY, HOUR, DAYS_SINCE_PRIOR)

CELL_KEY_COLUMNS = ["day_of_week", "hour_of_day", "category"]
ITEMS_SCHEMA = schema(
    order_id=BIGINT, day_of_week=INT, hour_of_day=INT, category=TEXT, items_count=INT
)

# Spark disables batched reads and whole-stage code generation for scans of more than 100 columns.
CATEGORIES_PER_SCAN = 70


def read_baskets(spark: SparkSession, path: str, as_written: bool = False) -> DataFrame:
    """Read baskets from Parquet, or from CSV if the path ends in '.csv'. Raises if the path does not exist.

    Non-numeric CSV values become null. Set ``as_written`` to keep all CSV values as strings instead.
    """
    if not path.endswith(".csv"):
        return spark.read.parquet(unglob(path))
    raw_df = read_csv(spark, path)
    if as_written:
        return raw_df
    sanitized_df, _ = _sanitize_category_columns(raw_df)
    type_overrides = {ORDER_ID: "bigint", DAYS_SINCE_PRIOR: "double"}
    cast_exprs = (
        f"try_cast({name} AS {type_overrides.get(name, 'int')})"
        for name in sanitized_df.columns
    )
    return sanitized_df.selectExpr(*cast_exprs).toDF(*raw_df.columns)


def unpivot_baskets(baskets: DataFrame) -> DataFrame:
    """Unpivot to one row per basket and category, keeping only positive counts.

    Categories are unpivoted in groups, each with its own column-pruned scan. For columnar
    formats this reads the same bytes as a single wide scan and is several times faster.
    """
    sanitized_df, categories = _sanitize_category_columns(baskets)
    columns = list(categories)
    groups = (
        columns[start : start + CATEGORIES_PER_SCAN]
        for start in range(0, len(columns), CATEGORIES_PER_SCAN)
    )
    unpivoted_dfs = [
        sanitized_df.selectExpr(
            ORDER_ID,
            f"{WEEKDAY} AS day_of_week",
            f"{HOUR} AS hour_of_day",
            f"posexplode(array({', '.join(group)})) AS (category, items_count)",
        )
        .filter("items_count > 0")
        .withColumn(
            "category",
            _string_array_literal([categories[column] for column in group])[
                F.col("category")
            ],
        )
        for group in groups
    ]
    return (
        stack(unpivoted_dfs)
        if unpivoted_dfs
        else empty_dataframe(baskets.sparkSession, ITEMS_SCHEMA)
    )


def aggregate_demand(items: DataFrame) -> DataFrame:
    """Sum item counts by weekday, hour and category. With map-side aggregation, only partial sums are shuffled."""
    return items.groupBy(CELL_KEY_COLUMNS).agg(
        F.sum("items_count").alias("items_count")
    )


def compute_basket_demand(baskets: DataFrame) -> DataFrame:
    """Compute the demand table. Non-positive counts are dropped first, so returned items do not reduce the totals."""
    return aggregate_demand(unpivot_baskets(baskets))


def split_by_weekday(spark: SparkSession, baskets: DataFrame, location: str) -> str:
    """Write baskets as CSV partitioned into ``<location>/raw/<weekday>``, overwriting any previous output.

    Returns the path of the ``raw`` directory, which has the layout the file-based demand jobs expect.
    """
    return publish_at(
        spark, location, "raw", lambda path: write_csv_per_key(baskets, path, WEEKDAY)
    )


def describe_split(
    spark: SparkSession, path: str, basket_schema: StructType
) -> DataFrame:
    """Read the weekday partitions and compute metrics for each, for reconciliation with the source baskets."""
    baskets = read_csv(spark, path, basket_schema)
    column_count = 0 if baskets.isEmpty() else len(read_csv(spark, path).columns)
    weekday = F.regexp_extract("_metadata.file_path", r"/([^/]+)/[^/]+\z", 1).try_cast(
        INT
    )
    sanitized_df, categories = _sanitize_category_columns(
        baskets.withColumn(WEEKDAY, weekday)
    )
    counts = F.array_compact(
        F.expr(f"CAST(array({', '.join(categories)}) AS array<bigint>)")
    )
    return (
        sanitized_df.select(WEEKDAY, ORDER_ID, counts.alias("counts"))
        .groupBy(WEEKDAY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(ORDER_ID).alias("distinct_orders"),
            F.lit(column_count).alias("column_count"),
            F.sum(len(categories) - F.size("counts")).alias("null_counts"),
            F.sum(
                F.expr("aggregate(counts, 0L, (total, count) -> total + count)")
            ).alias("items_total"),
        )
    )


def _string_array_literal(values: list[str]) -> Column:
    """Build a constant string array from a single JSON literal to avoid several Py4J calls per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def _sanitize_category_columns(baskets: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias category columns by position so special characters in their names cannot break SQL expressions.

    Returns the renamed DataFrame and a mapping from alias to category.
    """
    aliases = {
        name if name in METADATA_COLUMNS else f"c{index}": name
        for index, name in enumerate(baskets.columns)
    }
    return baskets.toDF(*aliases), {
        alias: name for alias, name in aliases.items() if name not in METADATA_COLUMNS
    }
