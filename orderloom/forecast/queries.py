"""Forecast jobs that run on the baskets and requests of a data directory.

Jobs write to new scratch locations and return the stored output. The data directory is never modified.
"""

from __future__ import annotations

import logging

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS
from orderloom.demand.queries import demand_cells, store_basket_demand
from orderloom.demand.totals import read_demand
from orderloom.forecast import evaluation, serve
from orderloom.forecast.model import (
    ForestSettings,
    ModelStore,
    count_cells_per_category,
    fit_encoding,
    fit_forest,
    predict,
    train_model,
    filter_training_cells,
)
from orderloom.forecast.publish import (
    publish_forecasts,
    read_forecasts,
    build_weekly_grid,
)
from orderloom.operators.merge import stack
from orderloom.session import checkpoint, run_concurrently, scratch_folder
from orderloom.sources.inputs import read_input
from orderloom.sources.snapshots import Replace, Snapshot

REQUESTS = "forecast_requests"

log = logging.getLogger(__name__)


def ml_index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoded index of each category in the training data or the requests."""
    cells = _load_training_cells(spark, data_dir)
    indexer, _ = fit_encoding(cells).stages
    categories = (
        stack(
            [
                count_cells_per_category(cells),
                read_input(spark, data_dir, REQUESTS).select("category"),
            ]
        )
        .groupBy("category")
        .agg(F.zeroifnull(F.sum("cell_count")).alias("cell_count"))
    )
    return indexer.transform(categories).withColumn(
        "category_index", F.col("category_index").cast("int")
    )


def ml_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and feature vector of every training cell."""
    cells = _load_training_cells(spark, data_dir)
    encoded = fit_encoding(cells).transform(cells)
    return encoded.select(
        *cells.columns, vector_to_array(F.col("features")).alias("features")
    )


def ml_train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store the model, then return the stored model's predictions on the training set."""
    totals, models = _store_demand_and_train(spark, data_dir)
    return predict(models.load().model, filter_training_cells(read_demand(totals)))


def ml_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a stored model with a new one, reload it, and return predictions from before and after the round trip."""
    cells = _load_training_cells(spark, data_dir)
    models = ModelStore(spark, scratch_folder(spark, "models"))
    model_settings = [ForestSettings(num_trees=1, max_depth=1), ForestSettings()]
    old_model, new_model = run_concurrently(
        spark, lambda settings: fit_forest(cells, settings), model_settings
    )
    models.store(old_model)
    models.store(new_model)
    return predict(
        models.load().model,
        predict(new_model, cells, "fitted_prediction"),
        "loaded_prediction",
    )


def ml_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the deduplicated requests directly with the stored model."""
    _, models = _store_demand_and_train(spark, data_dir)
    return predict(
        models.load().model,
        serve.deduplicate_requests(read_input(spark, data_dir, REQUESTS)),
    )


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of weekday, hour and known category that the forecast table must cover."""
    return build_weekly_grid(demand_cells(spark, data_dir))


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score the weekly grid and publish the forecasts as key-value pairs."""
    return _publish_and_read_forecasts(
        *_store_demand_and_train(spark, data_dir)
    ).select("key", "value")


def forecast_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each request from the published table, falling back to the model on a cache miss."""
    totals, models = _store_demand_and_train(spark, data_dir)
    requests = serve.deduplicate_requests(read_input(spark, data_dir, REQUESTS))
    return serve.answer_with_fallback(
        requests, _publish_and_read_forecasts(totals, models), models.load().model
    )


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests covered by the published forecasts, and the misses by reason, per requested category."""
    return serve.compute_request_coverage(
        read_input(spark, data_dir, REQUESTS), demand_cells(spark, data_dir)
    )


def approx_hot_forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently requested forecast keys."""
    return serve.estimate_hot_keys(read_input(spark, data_dir, REQUESTS))


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for the holdout set. Log and store the model and baseline RMSE."""
    predictions = evaluation.score_holdout(_load_training_cells(spark, data_dir))
    writes = {"holdout_errors": Replace(evaluation.compute_forecast_rmse(predictions))}
    report = Snapshot.latest(spark, scratch_folder(spark, "evaluation")).commit(writes)
    log.info("held-out errors: %s", report.read("holdout_errors").first().asDict())
    return predictions.select(
        *CELL_KEY_COLUMNS, "items_count", "baseline", "prediction"
    )


def forecast_weekday_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each weekday with a model fitted on the preceding weekdays."""
    return evaluation.backtest_weekdays(_load_training_cells(spark, data_dir))


def forecast_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree count and depth on the holdout set, and store a model with the best hyperparameters."""
    return evaluation.tune_forest(
        _load_training_cells(spark, data_dir),
        ModelStore(spark, scratch_folder(spark, "models")),
    )


def forecast_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts from a model fitted on the first four weekdays and one fitted on all demand."""
    return evaluation.compare_stale_forecasts(_load_training_cells(spark, data_dir))


def _load_training_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(filter_training_cells(demand_cells(spark, data_dir)))


def _store_demand_and_train(
    spark: SparkSession, data_dir: str
) -> tuple[Snapshot, ModelStore]:
    """Store the full basket demand and train on it. An incremental table would take precedence, but none exists."""
    totals = store_basket_demand(spark, data_dir)
    models = ModelStore(spark, scratch_folder(spark, "models"))
    train_model([scratch_folder(spark, "incremental"), totals.location], models)
    return totals, models


def _publish_and_read_forecasts(totals: Snapshot, models: ModelStore) -> DataFrame:
    return read_forecasts(
        publish_forecasts(
            [totals.location], models, scratch_folder(totals.spark, "forecasts")
        )
    )
