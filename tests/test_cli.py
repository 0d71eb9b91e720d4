"""End-to-end tests for the CLI, running commands in typical workflow order."""

import subprocess
import sys
from pathlib import Path

import pytest

from orderloom.cli import build_parser, main
from orderloom.demand.totals import read_published_demand
from orderloom.sources.snapshots import Snapshot
from orderloom.warehouse.sql import UPSERT_ORDERS_SUMMARY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    collect_rows,
    write_files,
)

BASKETS_CSV = "order_id,order_dow,order_hour_of_day,days_since_prior_order,tea,jam\n1,0,9,7.0,2,n/a\n2,1,9,,1,4\n"
REQUESTS_JSONL = """\
{"request_id": 1, "requested_at": "2026-01-05T09:00:00", "day_of_week": 0, "hour_of_day": 9, "category": "tea"}
{"request_id": 2, "day_of_week": 0, "hour_of_day": 9, "category": "ham"}
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands '@' to tmp_path and '$' to the smallest dataset's directory."""

    def run_cli(*args, exit_code=0):
        argv = [
            arg.replace("@", f"{tmp_path}/").replace("$", f"{get_data_dir('sf0.001')}/")
            for arg in args
        ]
        assert main(argv) == exit_code

    return run_cli


def test_options_are_derived_from_function_parameters():
    options = build_parser().parse_args(
        "query demand-incremental data --run-times 2026-01-02 2026-01-03".split()
    )
    assert [run_time.day for run_time in options.run_times] == [2, 3]
    assert build_parser().parse_args(["stream-files", "raw", "demand"]).every == 4
    assert build_parser().parse_args(["stream-models", "demand", "models"]).every == 20


def test_forecast_pipeline_end_to_end(spark, tmp_path, run):
    write_files(
        tmp_path, {"baskets.csv": BASKETS_CSV, "requests.jsonl": REQUESTS_JSONL}
    )

    run("baskets-split", "@baskets.csv", "@split")
    raw_dir = str(tmp_path / "split" / "raw")
    run("demand-full", "@baskets.csv", "@full")
    run("demand-ingest", raw_dir, "@incremental")
    run("stream-files", raw_dir, "@streamed", "--once", "--publish-csv")
    for name in ("full", "incremental", "streamed"):
        demand_df = read_published_demand(spark, str(tmp_path / name))
        assert_same_rows(
            demand_df, [(0, 9, "tea", 2), (1, 9, "tea", 1), (1, 9, "jam", 4)]
        )

    poll_cmd = [
        sys.executable,
        "-X",
        "importtime",
        "-m",
        "orderloom",
        "demand-ingest",
        raw_dir,
        tmp_path / "incremental",
    ]
    noop_run = subprocess.run(
        poll_cmd,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        check=True,
    )
    assert (
        noop_run.stdout == "no new day folders\n" and "pyspark" not in noop_run.stderr
    )

    run("model-train", "@models", "@incremental", "@full", "--num-trees", "2")
    run("forecasts-publish", "@models", "@forecasts", "@incremental")
    source_args = ("--forecasts", "@forecasts", "--models", "@models")
    run("--output", "@answers", "forecasts-answer", "@requests.jsonl", *source_args)
    responses_df = spark.read.parquet(str(tmp_path / "answers"))
    assert_same_rows(
        responses_df.select("request_id", "source"), [(1, "table"), (2, "model")]
    )
    run("--output", "@answer", "forecasts-ask", "0", "9", "ham", "--models", "@models")
    prediction_df = spark.read.parquet(str(tmp_path / "answer"))
    assert collect_rows(prediction_df, "prediction") == collect_rows(
        responses_df.filter("request_id = 2"), "prediction"
    )


def test_store_pipeline_end_to_end(spark, tmp_path, run, capsys):
    run("restore", "$", "store", "@csv")
    run("store-load", "@csv", "@store", exit_code=3)
    assert "orders.csv" in capsys.readouterr().out
    run("store-apply", "$store_calls.parquet", "@store", "--unique-by", "email")
    run("compact", "@store")
    run("--output", "@counted", "query", "count-orders", "@store")
    run(
        "--output",
        "@selected",
        "sql",
        "SELECT count(*) AS total_orders FROM store_orders",
        "@store",
    )
    (orders_dir,) = Snapshot.latest(spark, str(tmp_path / "store")).folders(
        "store_orders"
    )
    for name in ("counted", "selected"):
        assert collect_rows(spark.read.parquet(str(tmp_path / name))) == [
            (spark.read.parquet(orders_dir).count(),)
        ]


def test_warehouse_summary_pipeline_end_to_end(spark, tmp_path, run, capsys):
    run("warehouse-adopt", "$", "@warehouse")
    run("summary-adopt", "$", "@summary")
    run("summary-sync", "@warehouse", "@summary")
    assert "synced_until = 2025" in capsys.readouterr().out
    summary_df = Snapshot.latest(spark, str(tmp_path / "summary")).read("summary_docs")
    assert_matches_sql(summary_df, get_data_dir("sf0.001"), UPSERT_ORDERS_SUMMARY)


@pytest.mark.parametrize(
    "command",
    [
        ("demand-full", "@missing", "@demand"),
        ("model-train", "@models", "@missing"),
        ("forecasts-publish", "@missing", "@forecasts", "@demand"),
        ("warehouse-adopt", "@missing", "@warehouse"),
    ],
)
def test_missing_input_exits_with_error_message(run, capsys, command):
    run(*command, exit_code=1)
    assert "missing" in capsys.readouterr().err
