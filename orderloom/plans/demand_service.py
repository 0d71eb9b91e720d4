"""End-to-end demand service, from ingesting landing files to serving forecast requests.

Four streams run concurrently, each with its own trigger interval: ingest, retrain, publish and answer. They
communicate only through persisted tables, so the service can be stopped at any time and resumes where it left off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.forecast.model import MODEL, ModelStore
from orderloom.sources.snapshots import Snapshot
from orderloom.streaming.batches import (
    TriggerConfig,
    await_any_termination,
    await_next_batch,
)
from orderloom.streaming.demand import start_file_demand
from orderloom.streaming.forecast import (
    read_answers,
    start_serving,
    start_publishing,
    start_retraining,
)


@dataclass(frozen=True)
class TriggerIntervals:
    """Trigger interval of each stage, in seconds."""

    ingest: float = 4
    retrain: float = 20
    publish: float = 20
    answer: float = 4


class DemandService:
    """A context manager that runs the four streams and stores all their tables under ``root``.

    Requests stay queued in the inbox until the first model exists, so none gets a permanently empty response.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        inbox: str,
        root: str,
        intervals: TriggerIntervals = TriggerIntervals(),
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.inbox = inbox
        self.intervals = intervals
        self.demand_location = f"{root}/demand"
        self.forecasts_location = f"{root}/forecasts"
        self.answers_location = f"{root}/answers"
        self.models = ModelStore(spark, f"{root}/models")
        self._streams: dict[str, StreamingQuery] = {}

    def __enter__(self) -> DemandService:
        demand_path = self.demand_location
        forecasts_path = self.forecasts_location
        intervals = self.intervals
        try:
            self._streams["ingest"] = start_file_demand(
                self.spark, self.raw_dir, demand_path, TriggerConfig(intervals.ingest)
            )
            self._streams["retrain"] = start_retraining(
                demand_path, self.models, TriggerConfig(intervals.retrain)
            )
            self._streams["publish"] = start_publishing(
                demand_path,
                self.models,
                forecasts_path,
                TriggerConfig(intervals.publish),
            )
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        while self._streams:
            self._streams.popitem()[1].stop()

    def catch_up(self) -> None:
        """Block until every stage has processed all currently available data."""
        self._streams["ingest"].processAllAvailable()
        await_next_batch(self._streams["retrain"])
        await_next_batch(self._streams["publish"])
        self._start_answering_once_ready()
        if "answer" in self._streams:
            self._streams["answer"].processAllAvailable()

    def run(self) -> None:
        """Serve until any stream terminates, and raise its exception if it failed."""
        await_any_termination(self._running_streams)

    def answers(self) -> DataFrame:
        return read_answers(Snapshot.latest(self.spark, self.answers_location))

    def _running_streams(self) -> list[StreamingQuery]:
        self._start_answering_once_ready()
        return list(self._streams.values())

    def _start_answering_once_ready(self) -> None:
        if "answer" not in self._streams and self.models.snapshot().has(MODEL):
            trigger = TriggerConfig(self.intervals.answer)
            self._streams["answer"] = start_serving(
                self.spark,
                self.inbox,
                self.forecasts_location,
                self.answers_location,
                trigger,
                self.models,
            )
