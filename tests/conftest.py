from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from orderloom.operators import numbering, timelines
from orderloom.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries each failed task once, to mimic task retries on a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # The recovery tests simulate losing the only executor dozens of times, so one stage may fail repeatedly.
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def spread_out(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Make small tables behave like large ones: multiple partitions, hot-key splitting and no automatic broadcast."""
    monkeypatch.setattr(timelines, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(numbering, "ROWS_PER_PARTITION", 50)
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "location")
