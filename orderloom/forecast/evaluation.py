"""Evaluate the forecast model's out-of-sample accuracy and staleness.

Each evaluation fits one or more models on ``cells``; pass a stored or checkpointed table to avoid recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.demand.baskets import CELL_KEY_COLUMNS
from orderloom.demand.totals import DEMAND_COLUMNS
from orderloom.forecast.model import ForestSettings, ModelStore, fit_forest, predict
from orderloom.forecast.publish import build_weekly_grid
from orderloom.functions.numbers import format_two_decimals
from orderloom.functions.slots import WEEKDAYS
from orderloom.operators.merge import stack
from orderloom.schemas import BIGINT, DOUBLE, schema
from orderloom.session import checkpoint, run_concurrently, empty_dataframe

CANDIDATE_SETTINGS = tuple(
    ForestSettings(trees, depth) for trees in (10, 20) for depth in (5, 10)
)

SCORED_COLUMNS = schema(
    DEMAND_COLUMNS, train_cells=BIGINT, baseline=DOUBLE, prediction=DOUBLE
)

# Hold out one of this many folds, spread evenly across weekdays, hours and categories.
HOLDOUT_FOLDS = 5


def fit_and_score(
    train: DataFrame, test: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit on ``train`` and score ``test``, adding the training mean as a ``baseline`` prediction.

    Return an empty DataFrame if the training set is empty.
    """
    train_count, train_mean = train.agg(F.count("*"), F.avg("items_count")).first()
    if not train_count:
        return empty_dataframe(test.sparkSession, SCORED_COLUMNS)
    test_with_baseline = test.withColumns(
        {"train_cells": F.lit(train_count), "baseline": F.lit(train_mean)}
    )
    return predict(fit_forest(train, settings), test_with_baseline).to(SCORED_COLUMNS)


def score_holdout(
    cells: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score a deterministic holdout of about 20% of the cells, fitting the model and encoding on the rest."""
    is_holdout = (
        F.col("day_of_week").cast(BIGINT) + F.col("hour_of_day") + F.length("category")
    ) % HOLDOUT_FOLDS == 0
    return fit_and_score(cells.filter(~is_holdout), cells.filter(is_holdout), settings)


def compute_forecast_rmse(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the baseline and of the model."""

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("items_count"), 2)))

    return predictions.agg(
        F.max("train_cells").alias("train_cells"),
        F.count("*").alias("test_cells"),
        compute_rmse("baseline").alias("baseline_rmse"),
        compute_rmse("prediction").alias("rmse"),
    )


def backtest_weekdays(cells: DataFrame) -> DataFrame:
    """Score each weekday with a model fitted only on earlier weekdays. Models are fitted concurrently."""
    weekday = F.col("day_of_week")

    def score_weekday(day: int) -> DataFrame:
        return fit_and_score(
            cells.filter(weekday.between(WEEKDAYS[0], day - 1)),
            cells.filter(weekday == day),
        )

    return stack(run_concurrently(cells.sparkSession, score_weekday, WEEKDAYS[1:]))


def tune_forest(
    cells: DataFrame,
    models: ModelStore,
    candidates: Sequence[ForestSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Compare hyperparameters on the holdout set, then refit the best candidate on all cells and store the model.

    Return each candidate's error metrics. Ties are broken by fewer trees, then lower depth.
    """

    def evaluate_candidate(settings: ForestSettings) -> DataFrame:
        return checkpoint(compute_forecast_rmse(score_holdout(cells, settings)))

    trials = dict(
        zip(
            candidates,
            run_concurrently(cells.sparkSession, evaluate_candidate, candidates),
        )
    )
    best_settings = min(
        sorted(trials), key=lambda settings: trials[settings].first()["rmse"] or 0.0
    )
    models.store(fit_forest(cells, best_settings))
    return stack(
        metrics.select(
            F.lit(settings.num_trees).alias("num_trees"),
            F.lit(settings.max_depth).alias("max_depth"),
            "*",
            F.lit(settings == best_settings).alias("is_best"),
        )
        for settings, metrics in trials.items()
    )


def compare_stale_forecasts(cells: DataFrame, cutoff_weekday: int = 4) -> DataFrame:
    """Compare weekly forecasts from a model fitted on weekdays before ``cutoff_weekday`` and one fitted on all cells.

    ``old_value`` is null for categories missing from the old model's training data, which it would not publish.
    """
    training_sets = [cells.filter(F.col("day_of_week") < cutoff_weekday), cells]
    old_forecasts, new_forecasts = run_concurrently(
        cells.sparkSession, _compute_forecast_values, training_sets
    )
    return (
        new_forecasts.withColumnRenamed("value", "new_value")
        .join(
            old_forecasts.withColumnRenamed("value", "old_value"),
            CELL_KEY_COLUMNS,
            "left",
        )
        .join(cells, CELL_KEY_COLUMNS, "left")
        .select(*CELL_KEY_COLUMNS, "items_count", "old_value", "new_value")
    )


def _compute_forecast_values(cells: DataFrame) -> DataFrame:
    """Fit a model on ``cells`` and return the ``value`` it would publish for each weekday, hour and category."""
    grid = build_weekly_grid(cells).select(CELL_KEY_COLUMNS)
    if cells.isEmpty():
        return grid.withColumn("value", F.lit(None).cast(DOUBLE))
    return predict(fit_forest(cells), grid).select(
        *CELL_KEY_COLUMNS,
        format_two_decimals(F.col("prediction")).cast(DOUBLE).alias("value"),
    )
