"""Streams that retrain the model, republish its forecasts and serve requests.

Retraining and publishing poll the stored tables on every trigger, one run at a time, and launch no Spark jobs
unless something has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.demand.totals import read_demand
from orderloom.forecast.model import (
    MODEL,
    ModelStore,
    train_model,
    filter_training_cells,
)
from orderloom.forecast.publish import publish_forecasts, read_forecasts
from orderloom.forecast.serve import answer_with_fallback, look_up_forecasts
from orderloom.operators.joins import unseen
from orderloom.schemas import DOUBLE, FORECAST_REQUESTS, TEXT, schema
from orderloom.sources.snapshots import Append, Snapshot, Write
from orderloom.streaming.batches import (
    TriggerConfig,
    read_parquet_stream,
    start_idempotent_sink,
    start_periodic_job,
)

ANSWERS = "answers"
REFRESH_TRIGGER = TriggerConfig(every_seconds=20)


def read_answers(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(
        ANSWERS, or_empty=schema(FORECAST_REQUESTS, source=TEXT, prediction=DOUBLE)
    )


def start_retraining(
    demand_location: str, models: ModelStore, trigger: TriggerConfig = REFRESH_TRIGGER
) -> StreamingQuery:
    """Train and save a new model whenever the demand table has changed and contains training data."""
    last_seen_version = 0

    def retrain() -> None:
        nonlocal last_seen_version
        totals = Snapshot.latest(models.spark, demand_location)
        if (
            totals.version != last_seen_version
            and not filter_training_cells(read_demand(totals)).isEmpty()
        ):
            train_model([demand_location], models)
        last_seen_version = totals.version

    return start_periodic_job(models.spark, "retraining", trigger, retrain)


def start_publishing(
    demand_location: str,
    models: ModelStore,
    location: str,
    trigger: TriggerConfig = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Upsert all forecasts at ``location`` whenever the model or demand changes, or the table is missing."""

    def publish() -> None:
        if models.snapshot().has(MODEL):
            publish_forecasts([demand_location], models, location)

    return start_periodic_job(models.spark, "publishing", trigger, publish)


def start_serving(
    spark: SparkSession,
    input_dir: str,
    forecasts_location: str,
    location: str,
    trigger: TriggerConfig = TriggerConfig(),
    models: ModelStore | None = None,
) -> StreamingQuery:
    """Serve each incoming request exactly once from the latest published forecasts and append the responses.

    With ``models``, lookup misses fall back to model scoring; it must contain a model by the time requests arrive.
    """

    def build_writes(batch: DataFrame, snapshot: Snapshot) -> dict[str, Write]:
        requests = unseen(batch, read_answers(snapshot), "request_id")
        forecasts = read_forecasts(
            Snapshot.latest(batch.sparkSession, forecasts_location)
        )
        if models is None:
            lookup_results = look_up_forecasts(requests, forecasts)
            source = F.when(F.col("status") == "hit", "table").otherwise("none")
            return {
                ANSWERS: Append(
                    lookup_results.select(
                        *requests.columns, source.alias("source"), "prediction"
                    )
                )
            }
        return {
            ANSWERS: Append(
                answer_with_fallback(requests, forecasts, models.load().model)
            )
        }

    return start_idempotent_sink(
        read_parquet_stream(spark, input_dir, FORECAST_REQUESTS, trigger),
        location,
        ANSWERS,
        trigger,
        build_writes,
    )
