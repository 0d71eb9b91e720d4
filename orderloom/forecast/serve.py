"""Batch serving of forecast requests, and request traffic reports. Duplicate requests are counted once."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS
from orderloom.forecast.model import predict
from orderloom.functions.numbers import parse_finite_double
from orderloom.functions.slots import forecast_key, is_valid_slot
from orderloom.operators.joins import join_per_key
from orderloom.session import checkpoint

# A sketch that tracks this many keys has a count error of at most 0.03% of all requests.
TRACKED_KEYS = 10_000

# Pre-aggregate sketches into this many groups so that no single task merges one from every input partition.
SKETCH_GROUPS = 64


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", *CELL_KEY_COLUMNS).distinct()


def look_up_forecasts(requests: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``lookup_key``, ``status`` ('hit', 'unreadable' or 'miss') and, for hits, ``prediction``.

    The forecast table is small enough for Spark to broadcast, so hot keys do not cause skew.
    """
    parsed_forecasts = forecasts.select(
        F.col("key").alias("lookup_key"),
        F.when(parse_finite_double(F.col("value")).isNull(), "unreadable")
        .otherwise("hit")
        .alias("status"),
        parse_finite_double(F.col("value")).alias("prediction"),
    )
    return (
        requests.withColumn("lookup_key", forecast_key())
        .join(parsed_forecasts, "lookup_key", "left")
        .select(*requests.columns, *parsed_forecasts.columns)
        .fillna({"status": "miss"})
    )


def answer_with_fallback(
    requests: DataFrame, forecasts: DataFrame, model: PipelineModel
) -> DataFrame:
    """Serve from the forecast table and score only the misses. ``source`` is 'table', 'model' or 'none'."""
    lookup_results = checkpoint(
        look_up_forecasts(requests, forecasts).select(*requests.columns, "prediction")
    )
    hits = lookup_results.filter("prediction IS NOT NULL").withColumn(
        "source", F.lit("table")
    )
    misses = predict(
        model, lookup_results.filter("prediction IS NULL").drop("prediction")
    ).withColumn(
        "source", F.when(F.col("prediction").isNull(), "none").otherwise("model")
    )
    return hits.unionByName(misses).select(*requests.columns, "source", "prediction")


def compute_request_coverage(requests: DataFrame, demand: DataFrame) -> DataFrame:
    """Count, per category, the requests covered by forecasts built from ``demand``, and the misses by reason."""
    demand = checkpoint(demand)
    known_categories = (
        demand.select("category").distinct().withColumn("known", F.lit(True))
    )
    request_counts = (
        deduplicate_requests(requests)
        .groupBy(CELL_KEY_COLUMNS)
        .agg(F.count("*").alias("asked"))
    )
    coverage_status = (
        F.when(~is_valid_slot(), "bad_slot")
        .when(F.col("known").isNull(), "unknown_category")
        .when(F.col("items_count").isNotNull(), "observed")
        .otherwise("extrapolated")
    )
    status_counts = (
        F.sum(F.when(coverage_status == status, F.col("asked")).otherwise(0)).alias(
            status
        )
        for status in ("bad_slot", "unknown_category", "observed", "extrapolated")
    )
    return (
        join_per_key(
            request_counts.join(demand, CELL_KEY_COLUMNS, "left"),
            known_categories,
            ["category"],
            "left",
        )
        .groupBy("category")
        .agg(F.sum("asked").alias("requests"), *status_counts)
    )


def estimate_hot_keys(requests: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return the keys that account for roughly ``min_share`` or more of all lookups, with approximate counts.

    Requests are not deduplicated here. Only frequent-item sketches are shuffled, regardless of key cardinality.
    """
    if not 10 / TRACKED_KEYS <= min_share <= 1:
        raise ValueError(f"min_share must lie between {10 / TRACKED_KEYS} and 1")
    num_candidates = math.ceil(2 / min_share)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {num_candidates})"
    return (
        requests.select(
            forecast_key().alias("key"),
            (F.spark_partition_id() % SKETCH_GROUPS).alias("group"),
        )
        .dropna()
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(key, {TRACKED_KEYS})").alias("sketch"),
            F.count("*").alias("lookups"),
        )
        # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(F.expr(top_k_expr).alias("top"), F.sum("lookups").alias("lookups"))
        .select(F.inline("top"), "lookups")
        .filter(F.col("count") >= min_share * F.col("lookups"))
        .select(F.col("item").alias("key"), F.col("count").alias("approx_requests"))
    )
