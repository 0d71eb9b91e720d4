"""Publish precomputed forecasts as a key-value table, so they can be served without loading the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS
from orderloom.demand.layout import DEMAND_TABLE
from orderloom.demand.totals import find_first_demand_snapshot, read_demand
from orderloom.forecast.model import ModelStore, predict
from orderloom.functions.numbers import format_two_decimals
from orderloom.functions.slots import HOURS, WEEKDAYS, forecast_key
from orderloom.operators.merge import upsert
from orderloom.schemas import INT, TEXT, schema
from orderloom.session import empty_dataframe
from orderloom.sources.snapshots import Replace, Snapshot

FORECASTS_TABLE = "forecasts"
FORECAST_COLUMNS = schema(key=TEXT, value=TEXT, publication=INT)


def build_weekly_grid(demand: DataFrame) -> DataFrame:
    """Return every weekday and hour combination for each category in ``demand``, with its forecast ``key``."""
    return (
        demand.select("category")
        .distinct()
        .withColumn("day_of_week", F.explode(F.lit(list(WEEKDAYS))))
        .withColumn("hour_of_day", F.explode(F.lit(list(HOURS))))
        .select(*CELL_KEY_COLUMNS, forecast_key().alias("key"))
    )


def to_key_value_pairs(cells: DataFrame, value: Column) -> DataFrame:
    """Return each cell's ``key`` and its ``value`` formatted to two decimal places, dropping null keys."""
    return cells.select(
        forecast_key().alias("key"), format_two_decimals(value).alias("value")
    ).dropna(subset=["key"])


def read_forecasts(snapshot: Snapshot) -> DataFrame:
    """Read the published forecasts. The table is only a cache, so it is treated as empty if missing or corrupt."""
    return (
        snapshot.read(FORECASTS_TABLE)
        if snapshot.is_intact(FORECASTS_TABLE)
        else empty_dataframe(snapshot.spark, FORECAST_COLUMNS)
    )


def upsert_forecasts(
    snapshot: Snapshot, forecasts: DataFrame, publication: int, **state: object
) -> Snapshot:
    """Upsert forecasts by key, tagging them with ``publication``. Other keys are preserved, and keys never expire.

    The table has just one row per time slot and category, so it is rewritten in full and needs no merge on read.
    """
    updates = forecasts.withColumn("publication", F.lit(publication)).to(
        FORECAST_COLUMNS
    )
    return snapshot.commit(
        {FORECASTS_TABLE: Replace(upsert(read_forecasts(snapshot), updates, ["key"]))},
        **state,
    )


def publish_forecasts(
    demand_locations: Sequence[str], models: ModelStore, location: str
) -> Snapshot:
    """Score the weekly grid for the stored demand's categories with the latest model, and publish the results."""
    version, model = models.load()
    totals = find_first_demand_snapshot(models.spark, demand_locations)
    snapshot = Snapshot.latest(models.spark, location)
    lineage = {
        "models": models.location,
        "model_version": version,
        "demand": totals.path(DEMAND_TABLE),
    }
    if snapshot.state.get("made_from") == lineage and snapshot.is_intact(
        FORECASTS_TABLE
    ):
        return snapshot
    predictions = predict(model, build_weekly_grid(read_demand(totals)))
    return upsert_forecasts(
        snapshot,
        to_key_value_pairs(predictions, F.col("prediction")),
        version,
        made_from=lineage,
    )
