import math
from collections import Counter
from itertools import product
from statistics import fmean, pstdev

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from orderloom.demand.sql import DEMAND_CELLS
from orderloom.demand.totals import DEMAND_COLUMNS, totals_of
from orderloom.forecast import evaluation, queries
from orderloom.forecast.model import (
    ForestSettings,
    ModelStore,
    fit_forest,
    predict,
    train_model,
)
from orderloom.forecast.publish import (
    FORECAST_COLUMNS,
    FORECASTS_TABLE,
    publish_forecasts,
    upsert_forecasts,
    read_forecasts,
)
from orderloom.forecast.serve import (
    answer_with_fallback,
    estimate_hot_keys,
    look_up_forecasts,
)
from orderloom.sources.snapshots import Attach, Snapshot
from orderloom.streaming.batches import TriggerConfig, await_next_batch
from orderloom.streaming.forecast import start_publishing
from orderloom.streaming.queries import files_to_served_forecasts, ml_refresh_forecasts
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    run_sql,
    stop_before_commit,
    table,
)

REQUEST_SCHEMA = "day_of_week int, hour_of_day int, category string"
SMALL_FOREST = ForestSettings(num_trees=3, max_depth=4)


def make_small_demand(spark, scale=1):
    weights = {"tea": 1, "jam": 10}
    grid = product(range(3), range(9), weights)
    rows = [
        (day, hour, category, scale * weights[category] * (1 + hour))
        for day, hour, category in grid
    ]
    return table(spark, DEMAND_COLUMNS, rows)


@pytest.fixture(scope="module")
def small_model(spark):
    return fit_forest(make_small_demand(spark), SMALL_FOREST)


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def sums(data_dir):
    """Return the total item count for each (day, hour, category) training cell."""
    return {
        row[:3]: row[3] for row in run_sql(data_dir, DEMAND_CELLS)[1] if None not in row
    }


def error(predictions, actuals):
    """Return the RMSE over cells that have both a prediction and an actual value."""
    return math.sqrt(
        fmean(
            (value - actuals[cell]) ** 2
            for cell, value in predictions.items()
            if cell in actuals
        )
    )


def index_by_cell(rows, column):
    """Map each (day, hour, category) cell to its value in `column`, asserting that duplicate cells agree."""
    pairs = {
        ((row["day_of_week"], row["hour_of_day"], row["category"]), row[column])
        for row in rows
    }
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_beats_mean_baseline(predictions, actuals):
    assert min(actuals.values()) <= min(predictions.values()) and max(
        predictions.values()
    ) <= max(actuals.values())
    assert error(predictions, actuals) <= 0.9 * pstdev(
        actuals[cell] for cell in predictions if cell in actuals
    )


def test_model_does_not_depend_on_partitioning(spark, small_model):
    df = make_small_demand(spark)
    assert_same_rows(
        predict(fit_forest(df.repartition(7), SMALL_FOREST), df),
        predict(small_model, df),
    )


def test_forest_fits_with_one_row_per_category(spark):
    df = table(
        spark, DEMAND_COLUMNS, [(0, 0, f"category {n}", n + 1) for n in range(40)]
    )
    assert all(
        1 <= row["prediction"] <= 40
        for row in predict(fit_forest(df, SMALL_FOREST), df).collect()
    )


@pytest.mark.parametrize("count", [1, 2, 5, 31, 32])
def test_fit_receives_each_row_once_regardless_of_dataset_size(
    spark, monkeypatch, count
):
    row_counts = []
    real_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda self, df: row_counts.append(df.count()) or real_fit(self, df),
    )
    actuals = {(n % 7, n % 24, f"category {n}"): 1000 + n for n in range(count)}
    model = fit_forest(
        table(
            spark, DEMAND_COLUMNS, [(*cell, total) for cell, total in actuals.items()]
        )
    )
    assert row_counts == [count]
    predictions = predict(
        model, table(spark, REQUEST_SCHEMA, [*actuals, (0, 0, "unseen")])
    ).collect()
    assert_beats_mean_baseline(index_by_cell(predictions, "prediction"), actuals)


def test_unseen_categories_share_prediction_and_null_slots_predict_null(
    spark, small_model
):
    requests = [
        (1, 5, None),
        (1, 5, "Tea"),
        (1, 5, "tea "),
        (99, -4, "tea"),
        (None, 5, "tea"),
        (1, None, "tea"),
    ]
    predictions = [
        row["prediction"]
        for row in predict(
            small_model, table(spark, REQUEST_SCHEMA, requests)
        ).collect()
    ]
    assert (
        len(set(predictions[:3])) == 1
        and None not in predictions[:4]
        and predictions[4:] == [None, None]
    )


def test_missing_model_or_demand_raises(spark, tmp_path, location):
    model_store = ModelStore(spark, location)
    with pytest.raises(FileNotFoundError, match="model"):
        model_store.load()
    with pytest.raises(FileNotFoundError, match="demand"):
        train_model([str(tmp_path / "nowhere")], model_store)
    with pytest.raises(ValueError, match="no demand"):
        fit_forest(make_small_demand(spark).limit(0))


def test_training_prefers_first_source_and_keeps_previous_model_if_interrupted(
    spark, tmp_path, location
):
    preferred = str(tmp_path / "incremental")
    fallback = str(tmp_path / "full")
    model_store = ModelStore(spark, location)

    def get_min_prediction():
        return (
            predict(model_store.load().model, make_small_demand(spark))
            .agg(F.min("prediction"))
            .first()[0]
        )

    Snapshot.latest(spark, fallback).commit(totals_of(make_small_demand(spark)))
    first = train_model([preferred, fallback], model_store, SMALL_FOREST)
    assert train_model([preferred, fallback], model_store, SMALL_FOREST) == first

    Snapshot.latest(spark, preferred).commit(
        totals_of(make_small_demand(spark, scale=1000))
    )
    with stop_before_commit():
        train_model([preferred, fallback], model_store, SMALL_FOREST)
    assert get_min_prediction() < 100
    train_model([preferred, fallback], model_store, SMALL_FOREST)
    assert get_min_prediction() >= 1000


def test_publish_upserts_full_grid_and_is_idempotent(
    spark, tmp_path, location, small_model
):
    demand_df = make_small_demand(spark).union(
        table(spark, DEMAND_COLUMNS, [(None, 3, "undated", 1)])
    )
    demand_snapshot = Snapshot.latest(spark, str(tmp_path / "demand")).commit(
        totals_of(demand_df)
    )
    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_store.store(small_model)
    existing_df = table(
        spark, "key string, value string", [("0:0:tea", "old"), ("0:0:retired", "1.5")]
    )
    upsert_forecasts(Snapshot.latest(spark, location), existing_df, publication=0)

    published = publish_forecasts([demand_snapshot.location], model_store, location)
    forecasts = dict(collect_rows(read_forecasts(published), "key", "value"))
    assert len(forecasts) == read_forecasts(published).count() == 3 * 168 + 1
    assert forecasts["0:0:retired"] == "1.5" and "6:23:undated" in forecasts
    for day, hour, category, _, prediction in predict(
        small_model, make_small_demand(spark)
    ).collect():
        assert forecasts[f"{day}:{hour}:{category}"] == str(round(prediction, 2))
    assert (
        publish_forecasts([demand_snapshot.location], model_store, location)
        == published
    )


def test_forecast_lookup_and_model_fallback(spark, small_model):
    forecasts_df = table(
        spark,
        "key string, value string",
        [("1:5:tea", "-7.5"), ("1:5:jam", "n/a"), ("1:5", "1")],
    )
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        [(1, 5, "tea"), (1, 5, "jam"), (1, 5, None), (None, 5, "tea")],
    )
    assert collect_rows(
        look_up_forecasts(requests_df, forecasts_df), "status", "prediction"
    ) == [
        ("hit", -7.5),
        ("unreadable", None),
        ("miss", None),
        ("miss", None),
    ]
    predictions = [
        row["prediction"] for row in predict(small_model, requests_df).collect()
    ]
    assert_same_rows(
        answer_with_fallback(requests_df, forecasts_df, small_model).select(
            "category", "source", "prediction"
        ),
        [
            ("tea", "table", -7.5),
            ("jam", "model", predictions[1]),
            (None, "model", predictions[2]),
            ("tea", "none", None),
        ],
    )


def test_missing_table_falls_back_to_model_and_can_be_republished(
    spark, tmp_path, location, small_model
):
    broken = Snapshot.latest(spark, location).commit(
        {FORECASTS_TABLE: Attach(str(tmp_path / "gone"), FORECAST_COLUMNS)}
    )
    responses_df = answer_with_fallback(
        table(spark, REQUEST_SCHEMA, [(1, 5, "tea")]),
        read_forecasts(broken),
        small_model,
    )
    assert collect_rows(responses_df, "source") == [("model",)]
    restored = upsert_forecasts(
        broken, table(spark, "key string, value string", [("k", "1.0")]), publication=2
    )
    assert collect_rows(read_forecasts(restored)) == [("k", "1.0", 2)]


def test_streaming_refresh_restores_missing_table_without_new_model(
    spark, tmp_path, location, small_model
):
    demand_location = (
        Snapshot.latest(spark, str(tmp_path / "demand"))
        .commit(totals_of(make_small_demand(spark)))
        .location
    )
    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_snapshot = model_store.store(small_model)
    refresh_query = start_publishing(
        demand_location, model_store, location, TriggerConfig(every_seconds=0.2)
    )
    try:
        await_next_batch(refresh_query)
        before = Snapshot.latest(spark, location)
        before.commit(
            {FORECASTS_TABLE: Attach(str(tmp_path / "gone"), FORECAST_COLUMNS)}
        )
        await_next_batch(refresh_query)
    finally:
        refresh_query.stop()
    after = Snapshot.latest(spark, location)
    assert (
        after.version == 3
        and read_forecasts(after).count() == 2 * 168
        and model_store.snapshot() == model_snapshot
    )
    assert_same_rows(read_forecasts(after), read_forecasts(before))


def test_estimates_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    requests_df = spark.range(0, 300_000, numPartitions=70).selectExpr(
        "nullif(id % 11, 10) * 0 AS day_of_week",
        "1 AS hour_of_day",
        "CAST(IF(id % 3 = 0, floor(sqrt(pmod(xxhash64(id), 6400))), id) AS string) AS category",
    )
    counts = Counter(
        f"0:1:{category}"
        for (category,) in collect_rows(requests_df.dropna(), "category")
    )
    total = counts.total()
    estimates = dict(estimate_hot_keys(requests_df).collect())
    required_keys = {key for key, count in counts.items() if count >= 0.005 * total}
    assert required_keys and required_keys <= set(estimates)
    assert all(
        counts[key] >= 0.003 * total
        and abs(counts[key] - estimates[key]) <= 0.001 * total
        for key in estimates
    )
    assert estimate_hot_keys(requests_df.filter("day_of_week IS NULL")).collect() == []


def test_evaluations_handle_demand_starting_late_in_week(spark):
    demand_df = make_small_demand(spark).withColumn(
        "day_of_week", F.col("day_of_week") + 5
    )
    assert set(
        collect_rows(
            evaluation.backtest_weekdays(demand_df), "day_of_week", "train_cells"
        )
    ) == {(6, 18)}
    assert (
        collect_rows(evaluation.compare_stale_forecasts(demand_df), "old_value")
        == [(None,)] * 2 * 168
    )


def test_model_fits_training_data_and_predicts_identically_after_reload(
    spark, data_dir, sums
):
    predictions = index_by_cell(
        queries.ml_train_forest(spark, data_dir).collect(), "prediction"
    )
    assert predictions.keys() == sums.keys()
    assert_beats_mean_baseline(predictions, sums)
    reloaded = queries.ml_save_load(spark, data_dir).collect()
    assert (
        index_by_cell(reloaded, "fitted_prediction")
        == index_by_cell(reloaded, "loaded_prediction")
        == predictions
    )


def test_forecast_table_model_and_streaming_refresh_are_consistent(
    spark, data_dir, sums
):
    published = dict(queries.forecast_table(spark, data_dir).collect())
    forecasts = {
        (int(key[0]), int(key.split(":")[1]), key.split(":")[2]): float(text)
        for key, text in published.items()
    }
    assert len(forecasts) == 168 * len({category for *_, category in sums})
    assert_beats_mean_baseline(forecasts, sums)
    assert dict(ml_refresh_forecasts(spark, data_dir).collect()) == published

    predictions = index_by_cell(
        queries.ml_predict(spark, data_dir).collect(), "prediction"
    )
    assert all(
        (value is None) == (None in cell[:2]) for cell, value in predictions.items()
    )
    responses = queries.forecast_with_fallback(spark, data_dir).collect()
    assert index_by_cell(responses, "prediction") == {
        cell: forecasts.get(cell, value) for cell, value in predictions.items()
    }
    _, request_ids = run_sql(
        data_dir, "SELECT DISTINCT request_id FROM forecast_requests"
    )
    assert_same_rows([row[:1] for row in responses], request_ids)


def test_model_beats_mean_baseline_on_holdout_set(spark, data_dir, sums):
    rows = queries.forecast_holdout(spark, data_dir).collect()
    predictions = index_by_cell(rows, "prediction")
    baseline = index_by_cell(rows, "baseline")
    assert predictions.keys() == {
        cell for cell in sums if (cell[0] + cell[1] + len(cell[2])) % 5 == 0
    }
    assert list(set(baseline.values())) == [
        pytest.approx(fmean(sums[cell] for cell in sums.keys() - predictions.keys()))
    ]
    assert error(predictions, sums) <= 0.9 * error(baseline, sums)

    trials = {
        (row["num_trees"], row["max_depth"]): row
        for row in queries.forecast_tuning(spark, data_dir).collect()
    }
    assert trials.keys() == {(10, 5), (10, 10), (20, 5), (20, 10)}
    expected = (
        len(sums) - len(predictions),
        len(predictions),
        error(baseline, sums),
        error(predictions, sums),
    )
    assert trials[20, 10][2:6] == pytest.approx(expected)
    assert [row["rmse"] for row in trials.values() if row["is_best"]] == [
        min(row["rmse"] for row in trials.values())
    ]


def test_backtest_trains_only_on_earlier_weekdays_and_beats_mean_baseline(
    spark, data_dir, sums
):
    rows = queries.forecast_weekday_backtest(spark, data_dir).collect()
    train_sizes = {day: sum(0 <= cell[0] < day for cell in sums) for day in range(1, 7)}
    assert index_by_cell(rows, "train_cells") == {
        cell: train_sizes[cell[0]] for cell in sums if cell[0] in train_sizes
    }
    assert error(index_by_cell(rows, "prediction"), sums) <= 0.9 * error(
        index_by_cell(rows, "baseline"), sums
    )


def test_stale_forecasts_exist_only_for_categories_seen_early(spark, data_dir, sums):
    rows = queries.forecast_staleness(spark, data_dir).collect()
    assert_beats_mean_baseline(index_by_cell(rows, "new_value"), sums)
    early_categories = {category for day, _, category in sums if day < 4}
    assert all(
        (row["old_value"] is not None) == (row["category"] in early_categories)
        for row in rows
    )
    assert all(
        count == sums.get(cell)
        for cell, count in index_by_cell(rows, "items_count").items()
    )


def test_serves_each_request_exactly_once_across_restart(spark, data_dir):
    responses = files_to_served_forecasts(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in responses],
        run_sql(data_dir, "SELECT DISTINCT * FROM forecast_requests")[1],
    )
    assert {row["source"] for row in responses} == {"table", "model", "none"}
    assert all(
        (row["prediction"] is None)
        == (None in (row["day_of_week"], row["hour_of_day"]))
        for row in responses
    )
