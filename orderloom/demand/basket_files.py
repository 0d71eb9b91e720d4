"""Parse raw basket CSV files using each file's own header.

Files differ in column order and categories, so they have no common schema. Headers are read first, and a small amount
of per-file layout metadata is broadcast. Lines are split and aggregated by field position directly after the scan, and
positions are resolved to column names after aggregation.

The scan cannot distinguish headers from data lines, so each header is added again with weight -1 to cancel it out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS, HOUR, METADATA_COLUMNS, WEEKDAY
from orderloom.demand.layout import MAX_DIGITS
from orderloom.functions.fields import parse_strictly
from orderloom.functions.slots import is_valid_slot
from orderloom.operators.joins import (
    broadcast_if_small,
    broadcast_if_within_limit,
    join_per_key,
)
from orderloom.operators.merge import stack
from orderloom.schemas import INT
from orderloom.session import checkpoint
from orderloom.sources.text_files import TextSource, field_count

# Candidate column types and the pattern that matches their values, narrowest type first.
TYPE_PATTERNS = {
    "integer": r"\A-?[0-9]+\z",
    "fractional": r"\A-?[0-9]+\.[0-9]+\z",
    "text": "",
}

# Per-file metadata needed to parse a line, and an upper bound on its broadcast size per row.
_LAYOUT_COLUMNS = ["file_id", "layout", "width", "weekday_at", "hour_at"]
_LAYOUT_ROW_BYTES = 100


@dataclass(frozen=True)
class BasketFiles:
    """Basket CSV files and their header metadata.

    ``files`` has one row per file that has a header. Files with identical headers share a ``layout``.
    """

    source: TextSource
    files: DataFrame
    file_count: int
    max_digits: int

    def with_shape(self, lines: DataFrame, how: str = "inner") -> DataFrame:
        """Join each line to its file's layout metadata and add ``fits``: whether its field count matches the header."""
        metadata = broadcast_if_within_limit(
            self.files.select(_LAYOUT_COLUMNS), self.file_count * _LAYOUT_ROW_BYTES
        )
        return lines.join(metadata, "file_id", how).withColumn(
            "fits", field_count().eqNullSafe(F.col("width"))
        )

    def weighted_lines(self) -> DataFrame:
        """Return all lines with their ``fields``, weekday and hour. Headers cancel out when summing ``weight``."""
        lines = self.source.lines().withColumn("weight", F.lit(1))
        weighted_df = lines.unionByName(
            self.files.select("file_id", "line_text", F.lit(-1).alias("weight"))
        )
        return self.with_fields(self.with_shape(weighted_df))

    def with_fields(self, lines: DataFrame) -> DataFrame:
        position_cols = {"day_of_week": "weekday_at", "hour_of_day": "hour_at"}
        split_df = lines.withColumn("fields", F.split("line_text", ","))
        return split_df.withColumns(
            {
                name: self.number(F.get("fields", F.col(pos)))
                for name, pos in position_cols.items()
            }
        )

    def layouts(self) -> DataFrame:
        """Return each layout's column ``names``, with repeat occurrences of a name replaced by null."""
        headers = self.files.select(
            "layout", F.split("line_text", ",").alias("names")
        ).distinct()
        names = F.expr(
            "transform(names, (name, at) -> if(array_position(names, name) = at + 1, name, NULL))"
        )
        return headers.withColumn("names", names)

    def named(self, aggregated_df: DataFrame) -> DataFrame:
        """Add the column ``name`` for each row's ``layout`` and ``position``."""
        return join_per_key(aggregated_df, self.layouts(), ["layout"]).withColumn(
            "name", F.get("names", F.col("position"))
        )

    def number(self, text: Column) -> Column:
        """Parse a field as an integer, or null if invalid. Single digits, by far the most common, skip the regex."""
        digit = F.ascii(text) - ord("0")
        fast_path = F.when((F.octet_length(text) == 1) & digit.between(0, 9), digit)
        return fast_path.otherwise(parse_strictly(text, INT, self.max_digits))


def read_basket_files(source: TextSource, max_digits: int = MAX_DIGITS) -> BasketFiles:
    """Read the headers of ``source``. Values with more than ``max_digits`` digits will be treated as invalid."""

    def column_index(name: str) -> Column:
        return (F.array_position(F.split("line_text", ","), name) - 1).cast(INT)

    positions = dict(weekday_at=column_index(WEEKDAY), hour_at=column_index(HOUR))
    layout_cols = dict(layout=F.xxhash64("line_text"), width=field_count(), **positions)
    files = checkpoint(source.headers().withColumns(layout_cols))
    return BasketFiles(source, files, files.count(), max_digits)


def file_items(baskets: BasketFiles) -> DataFrame:
    """Sum positive item counts by weekday, hour and category, with a separate row for each contributing layout."""
    sums = (
        _explode_other_fields(baskets.weighted_lines(), than=["0", ""])
        .groupBy("layout", "position", "day_of_week", "hour_of_day")
        .agg(
            F.sum(
                F.greatest(baskets.number(F.col("text")), F.lit(0)) * F.col("weight")
            ).alias("items_count")
        )
    )
    category_sums = baskets.named(sums.filter("items_count > 0")).filter(
        _is_category_column(F.col("name"))
    )
    return category_sums.withColumnRenamed("name", "category").select(
        *CELL_KEY_COLUMNS, "items_count"
    )


def find_malformed_lines(baskets: BasketFiles) -> DataFrame:
    """Return the malformed lines that the demand jobs skip, with their file, position and text."""
    reason = F.when(F.col("width").isNull(), "no_header").when(
        ~F.col("fits"), "wrong_field_count"
    )
    return baskets.source.picked_from_ragged(
        lambda lines: baskets.with_shape(lines, how="left").withColumn("reason", reason)
    )


def audit_files(baskets: BasketFiles) -> DataFrame:
    """Count, per file, the lines and values the demand jobs would drop or assign to an invalid weekday or hour."""
    lines = baskets.weighted_lines()
    is_well_formed = F.col("fits")
    count = F.col("count")
    line_metrics = {
        "good_lines": is_well_formed,
        "bad_lines": ~is_well_formed,
        "bad_slots": is_well_formed & ~is_valid_slot(),
    }
    value_metrics = {"null_values": count.isNull(), "negative_values": count < 0}
    value_metrics["items_total"] = F.greatest(count, F.lit(0))
    values = _explode_other_fields(lines, than=["0"]).withColumn(
        "count", baskets.number(F.col("text"))
    )
    per_column = baskets.named(
        values.groupBy("file_id", "layout", "position").agg(
            *_weighted_sums(value_metrics)
        )
    )
    metric_dfs = [
        lines.groupBy("file_id").agg(*_weighted_sums(line_metrics)),
        per_column.filter(_is_category_column(F.col("name"))),
    ]
    metrics = [*line_metrics, *value_metrics]
    per_file = (
        stack(metric_dfs)
        .groupBy("file_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    category_count = F.size(
        F.array_except(F.split("line_text", ","), F.lit(list(METADATA_COLUMNS)))
    ).alias("category_count")
    return (
        baskets.files.join(per_file, "file_id", "left")
        .select("file_path", category_count, *metrics)
        .fillna(0, metrics)
    )


def infer_column_types(baskets: BasketFiles) -> DataFrame:
    """Infer the narrowest type that fits each column's values across all files."""
    text = F.col("text")
    value_type = F.when(text == "0", "integer").when(text == "", None)
    for name, pattern in TYPE_PATTERNS.items():
        value_type = value_type.when(text.rlike(pattern), name)
    grouped = _explode_other_fields(baskets.weighted_lines(), than=[]).groupBy(
        "layout", "position", value_type.alias("kind")
    )
    type_counts = baskets.named(
        grouped.agg(F.sum("weight").alias("values")).filter("values > 0")
    )
    file_columns = baskets.files.select(
        F.explode(F.array_distinct(F.split("line_text", ","))).alias("name"), "file_id"
    )
    types_widest_first = [
        F.when(F.bool_or(F.col("kind") == name), name)
        for name in reversed(TYPE_PATTERNS)
    ]
    return (
        stack([type_counts.filter("name IS NOT NULL"), file_columns])
        .groupBy(F.col("name").alias("column_name"))
        .agg(
            F.coalesce(*types_widest_first, F.lit("text")).alias("inferred_type"),
            F.count("file_id").alias("file_count"),
            F.zeroifnull(
                F.sum(F.when(F.col("kind").isNotNull(), F.col("values")))
            ).alias("value_count"),
            F.zeroifnull(F.sum(F.when(F.col("kind").isNull(), F.col("values")))).alias(
                "empty_count"
            ),
        )
    )


def union_files_by_name(baskets: BasketFiles) -> DataFrame:
    """Union the files that have the same column names, in any order, as the first file by path.

    Returns one row per line, with its non-zero counts formatted as 'category=count'.
    """
    layouts = broadcast_if_small(
        _compare_layouts(baskets).filter("NOT refused").select("layout", "names")
    )

    def format_item(text: Column, name: Column) -> Column:
        count = F.nullifzero(baskets.number(text)).cast("string")
        return F.when(
            (text != "0") & _is_category_column(name), F.concat(name, F.lit("="), count)
        )

    def parse_lines(lines: DataFrame) -> DataFrame:
        parsed_df = baskets.with_fields(
            baskets.with_shape(lines, how="left").join(layouts, "layout", "left")
        )
        items = F.sort_array(
            F.array_compact(F.zip_with("fields", "names", format_item))
        ).alias("items")
        basket = F.struct(
            F.col("day_of_week").alias(WEEKDAY), F.col("hour_of_day").alias(HOUR), items
        )
        valid_basket = F.when(F.col("fits") & F.col("names").isNotNull(), basket).alias(
            "basket"
        )
        return parsed_df.select(*lines.drop("line_text").columns, valid_basket)

    return (
        baskets.source.numbered(parse_lines)
        .filter("basket IS NOT NULL")
        .select("file_path", "line_no", "basket.*")
    )


def refused_files(baskets: BasketFiles) -> DataFrame:
    """Return the files rejected by :func:`union_files_by_name`, with their missing and extra column names."""
    rejected_df = baskets.files.join(
        _compare_layouts(baskets).filter("refused"), "layout"
    )
    return rejected_df.select("file_path", "missing_names", "extra_names")


def _compare_layouts(baskets: BasketFiles) -> DataFrame:
    expected_names = baskets.files.agg(
        F.split(F.min_by("line_text", "file_path"), ",")
    ).scalar()
    return (
        baskets.layouts()
        .withColumn("expected", expected_names)
        .withColumn("missing_names", F.sort_array(F.array_except("expected", "names")))
        .withColumn(
            "extra_names",
            F.sort_array(F.array_compact(F.array_except("names", "expected"))),
        )
        .withColumn("refused", F.size("missing_names") + F.size("extra_names") > 0)
    )


def _explode_other_fields(lines: DataFrame, than: list[str]) -> DataFrame:
    """Explode well-formed lines into one row per field, excluding the values in ``than``.

    Uses an outer explode because a plain explode would make Spark split each line again.
    """
    fields = lines.filter("fits").select(
        "*", F.posexplode_outer("fields").alias("position", "text")
    )
    return fields.filter(~F.col("text").isin(than))


def _weighted_sums(metrics: dict[str, Column]) -> list[Column]:
    return [
        F.sum(metric.cast(INT) * F.col("weight")).alias(name)
        for name, metric in metrics.items()
    ]


def _is_category_column(name: Column) -> Column:
    return ~name.isin(*METADATA_COLUMNS)
