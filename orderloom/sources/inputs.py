"""Read the input tables, stored as ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.schemas import INPUT_TABLES
from orderloom.sources.snapshots import Attach, Snapshot
from orderloom.sources.storage import Storage, unglob


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. ``data_dir`` may also be a snapshot location containing it."""
    schema = INPUT_TABLES[name]
    snapshot = Snapshot.latest(spark, str(data_dir))
    if schema is not None and snapshot.has(name):
        return snapshot.read(name).select(schema.names)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(unglob(input_path(data_dir, name)))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def attach_inputs(
    spark: SparkSession, data_dir: str, location: str, tables: Mapping[str, StructType]
) -> Snapshot:
    """Initialize ``location`` by attaching any of ``tables`` that it is missing and that exist in ``data_dir``."""
    snapshot = Snapshot.latest(spark, location)
    storage = Storage(spark, str(data_dir))
    writes = {
        name: Attach(input_path(data_dir, name), schema)
        for name, schema in tables.items()
        if not snapshot.has(name) and storage.exists(input_path(data_dir, name))
    }
    if not writes and not any(map(snapshot.has, tables)):
        raise FileNotFoundError(
            f"{data_dir} holds none of the tables {', '.join(tables)}"
        )
    return snapshot.commit(writes) if writes else snapshot


def register_views(spark: SparkSession, folder: str) -> list[str]:
    """Register the tables in a data folder or snapshot location as temporary views, and return their names."""
    snapshot = Snapshot.latest(spark, folder)
    storage = Storage(spark, folder)
    available_inputs = [
        name for name in INPUT_TABLES if storage.exists(input_path(folder, name))
    ]
    tables = {name: read_input(spark, folder, name) for name in available_inputs}
    tables |= {
        name: snapshot.read(name)
        for name, entry in snapshot.entries.items()
        if entry.schema is not None
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
