"""File stream sources and exactly-once micro-batch sinks.

Streams keep their state in their output tables rather than in Spark's state store. They accept arbitrarily late
data, so a state store could never evict anything. Tables also remain readable by other consumers, and
micro-batches retain adaptive query execution, which Spark disables for stateful streams.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from orderloom.session import scratch_folder
from orderloom.sources.snapshots import Snapshot, Writes
from orderloom.sources.storage import Storage, unglob

_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_THRESHOLD_KEY = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and maximum number of files per micro-batch.

    With ``every_seconds=None`` the stream processes all available input and then stops. Spark keeps the name of
    every file from the last ``remember_days`` in memory and ignores files with an older modification time.
    """

    every_seconds: float | None = 4
    files_per_batch: int = 10_000
    remember_days: int = 36_500


AVAILABLE_NOW = TriggerConfig(every_seconds=None)


def file_stream_reader(
    spark: SparkSession, input_dir: str, trigger: TriggerConfig
) -> DataStreamReader:
    """Return a stream reader that recursively discovers files under ``input_dir``."""
    Storage(spark, input_dir).make_folder(input_dir)
    limits = {
        "maxFileAge": f"{trigger.remember_days}d",
        "maxFilesPerTrigger": trigger.files_per_batch,
    }
    return spark.readStream.options(
        path=unglob(input_dir), recursiveFileLookup=True, **limits
    )


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType, trigger: TriggerConfig
) -> DataFrame:
    """Read the Parquet files arriving under ``input_dir`` as a streaming DataFrame."""
    return (
        file_stream_reader(spark, input_dir, trigger)
        .format("parquet")
        .schema(schema)
        .load()
    )


def start_foreach_batch(
    stream: DataFrame,
    location: str,
    name: str,
    trigger: TriggerConfig,
    handler: Callable[[DataFrame, int], object],
) -> StreamingQuery:
    """Start a query checkpointed under ``location``. After a restart, ``handler`` may receive the last batch again."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        _enable_hash_joins(batch.sparkSession)
        handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{location}/streams/{name}"
    )
    if trigger.every_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{round(trigger.every_seconds * 1000)} milliseconds"
    ).start()


def start_periodic_job(
    spark: SparkSession, name: str, trigger: TriggerConfig, job: Callable[[], object]
) -> StreamingQuery:
    """Start a query that runs ``job`` on each trigger, for jobs that poll their tables for changes.

    The query tracks no input files, so it does not slow down as commits accumulate.
    """
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_foreach_batch(
        ticks, scratch_folder(spark, "ticks"), name, trigger, lambda _, __: job()
    )


def await_next_batch(query: StreamingQuery) -> None:
    """Wait until a query from :func:`start_periodic_job` completes a batch that started after this call."""

    def get_last_batch_id() -> int:
        return progress["batchId"] if (progress := query.lastProgress) else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id and not query.awaitTermination(0.05):
        pass


def await_any_termination(get_queries: Callable[[], Iterable[StreamingQuery]]) -> None:
    """Wait for any query to terminate and raise its error, if any. Unlike Spark's version, Ctrl-C interrupts this."""
    while not (terminated := [query for query in get_queries() if not query.isActive]):
        time.sleep(0.5)
    terminated[0].awaitTermination()


def start_idempotent_sink(
    stream: DataFrame,
    location: str,
    name: str,
    trigger: TriggerConfig,
    build_writes: Callable[[DataFrame, Snapshot], Writes],
    after_batch: Callable[[Snapshot], object] | None = None,
) -> StreamingQuery:
    """Start a query that commits each batch's writes together with its batch id, so replayed batches are skipped.

    ``after_batch`` is called with the current snapshot after every batch, including replayed ones.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        snapshot = Snapshot.latest(spark, location)
        progress = {
            "stream": spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            "batch": batch_id,
        }
        committed = snapshot.state.get(name)
        if committed is not None and committed["stream"] != progress["stream"]:
            raise RuntimeError(
                f"the progress of stream {name} at {location} is lost; its input would count twice"
            )
        if committed is None or committed["batch"] < batch_id:
            snapshot = snapshot.commit(
                build_writes(batch, snapshot), **{name: progress}
            )
        if after_batch is not None:
            after_batch(snapshot)

    return start_foreach_batch(stream, location, name, trigger, commit_batch)


def _enable_hash_joins(spark: SparkSession) -> None:
    """Let AQE use shuffled hash joins for small partitions in the query's session. Explicit settings are preserved."""
    existing_conf = spark.conf.getAll
    for key in (_PARTITION_SIZE_KEY, _HASH_JOIN_THRESHOLD_KEY):
        spark.conf.set(
            key, existing_conf.get(key, existing_conf.get(_PARTITION_SIZE_KEY, "16m"))
        )
