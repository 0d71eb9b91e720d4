"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.schemas import INPUT_TABLES, INT, schema
from orderloom.sources.storage import Storage

DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def table(
    spark: SparkSession, table_schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Omitted columns are null."""
    if isinstance(table_schema, str):
        table_schema = StructType.fromDDL(table_schema)
    return spark.createDataFrame(_to_arrow_table(table_schema, rows), table_schema)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def select_columns(rows: Iterable[Mapping], columns: Iterable[str]) -> list[tuple]:
    """Return the given columns of each dictionary as a tuple."""
    return [tuple(row.get(column) for column in columns) for row in rows]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison. Doubles are rounded to six decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data directory and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        column_info = connection.execute(f"DESCRIBE {statement}").fetchall()
        return [
            (row[0], _to_spark_type(row[1])) for row in column_info
        ], connection.execute(statement).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df, expected_rows)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def write_tables(data_dir: Path, **tables: Iterable[tuple | Mapping]) -> str:
    """Write input tables as Parquet and return the directory. Basket rows are dictionaries keyed by category."""
    for name, rows in tables.items():
        basket_columns = [
            "order_id",
            "order_dow",
            "order_hour_of_day",
            *(key for row in rows for key in row),
        ]
        table_schema = INPUT_TABLES[name] or schema(
            **dict.fromkeys(basket_columns, INT)
        )
        pq.write_table(
            _to_arrow_table(table_schema, rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df.collect()``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stop_before_commit() -> Iterator[None]:
    """Inject a failure after the job writes its data but before it commits, and expect the block to raise."""

    def fail_commit(*_: object) -> None:
        raise RuntimeError("stopped for the test")

    with patch.object(Storage, "write_text", fail_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def assert_recovers_from_shuffle_loss(
    spark: SparkSession, job: Callable[[], DataFrame], every: int = 1
) -> None:
    """Assert that ``job`` returns the same rows when all shuffle files are lost once per ``every`` Spark jobs."""
    expected = job().collect()
    tracker = spark.sparkContext.statusTracker()
    assert expected
    # Try several times: a shuffle loss may come too late to force a stage retry, leaving recovery untested.
    for _ in range(5):
        with _simulate_shuffle_loss(spark, every) as job_ids:
            assert_same_rows(job(), expected)
        stage_ids = [
            stage
            for info in map(tracker.getJobInfo, job_ids)
            if info
            for stage in info.stageIds
        ]
        if any(
            info and info.currentAttemptId > 0
            for info in map(tracker.getStageInfo, stage_ids)
        ):
            return
    pytest.fail("no stage ever had to run again")


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool with the parameters of each selected test that uses this fixture.

    A single small query leaves most cores idle. Yields futures keyed by test name, so each test can wait for its own.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {test.name: pool.submit(check, **test.callspec.params) for test in tests}
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def _simulate_shuffle_loss(spark: SparkSession, every: int) -> Iterator[set[int]]:
    """Repeatedly report worker loss to the DAG scheduler. Yields the ids of the Spark jobs started in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    done = threading.Event()
    host = context.env().blockManager().blockManagerId().host()
    job_ids = set()

    def inject_worker_loss() -> None:
        while not done.wait(0.002):
            for job_id in set(tracker.getActiveJobsIds()) - job_ids:
                job_ids.add(job_id)
                if len(job_ids) % every == 0:
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield job_ids
        finally:
            done.set()
        future.result()


def _to_arrow_table(
    table_schema: StructType, rows: Iterable[tuple | Mapping]
) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table_schema))


def _to_spark_type(duckdb_type: str) -> str:
    name = duckdb_type.lower()
    return (
        f"array<{_to_spark_type(name[:-2])}>"
        if name.endswith("[]")
        else DUCKDB_TO_SPARK_TYPES.get(name, name)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return round(value, 6) if isinstance(value, float) else value
