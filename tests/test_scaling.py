"""Scalability tests for query plan efficiency, partition balance and correctness under task retries."""

import re
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderloom.demand.basket_files import file_items, read_basket_files
from orderloom.demand.layout import DAY_FILE_PATTERN
from orderloom.demand.queries import demand_cells
from orderloom.listings.queries import most_ordered_products
from orderloom.operators.constraints import find_existing_keys, with_key_conflict
from orderloom.operators.joins import broadcast_if_small, salted_lookup, unseen
from orderloom.operators.numbering import with_row_number
from orderloom.operators.timelines import Timelines
from orderloom.session import empty_dataframe
from orderloom.sources.snapshots import Append, Replace, Snapshot, Upsert
from orderloom.sources.text_files import FileSet
from orderloom.store import queries as store
from orderloom.warehouse import queries as warehouse
from tests.support import assert_same_rows, get_data_dir, get_physical_plan, write_files

NUM_ROWS = 60_000


@pytest.fixture
def data_dir():
    return get_data_dir("sf0.001")


@pytest.fixture
def hot_rows(spark, spread_out):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key", "id AS seq"
    )


def get_max_partition_share(df):
    by_partition = df.select(
        F.spark_partition_id().alias("task"), F.xxhash64("*").alias("row")
    ).groupBy("task")
    return (
        max(
            size
            for _, size, _ in by_partition.agg(F.count("*"), F.max("row")).collect()
        )
        / NUM_ROWS
    )


def capture_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_demand_uses_partial_aggregation_single_shuffle_and_codegen(spark, data_dir):
    demand_df = demand_cells(spark, data_dir)
    demand_df.collect()
    plan = get_physical_plan(demand_df)
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert (
        "Batched: false" not in plan
        and "from_json" not in plan
        and not re.search(r"[-+] Generate", plan)
    )


def test_basket_lines_are_partially_aggregated_in_scan_stage(
    spark, tmp_path, spread_out
):
    root = write_files(
        tmp_path, {"0/a.csv": "order_dow,tea\n1,2\n", "1/b.csv": "tea,order_dow\n3,1\n"}
    )
    lines = get_physical_plan(
        file_items(read_basket_files(FileSet(spark, root, DAY_FILE_PATTERN)))
    ).splitlines()
    agg_idx, scan_idx = (
        next(n for n, line in enumerate(lines) if node in line)
        for node in ("partial_sum", "FileScan text")
    )
    subplan = "\n".join(lines[agg_idx:scan_idx])
    assert "BroadcastHashJoin" in subplan and subplan.count("split(") == 1
    assert not re.search("Exchange|ExistingRDD|lambdafunction", subplan)


def test_empty_table_is_pruned_from_plan(spark, hot_rows):
    batch_df = unseen(
        hot_rows.union(empty_dataframe(spark, hot_rows.schema)),
        hot_rows.filter("seq > 0"),
        "seq",
    )
    assert "Union" not in get_physical_plan(batch_df)
    assert_same_rows(batch_df, [(0, 0)])


def test_stored_keys_are_shuffled_at_most_once(spark, hot_rows):
    existing_keys_df = find_existing_keys(
        hot_rows, spark.range(9).selectExpr("id % 3 AS key"), ["key"]
    )
    assert get_physical_plan(existing_keys_df).count("Exchange") == 2
    assert_same_rows(existing_keys_df, [(0,), (1,)])


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    assert "Not(EqualTo(status,Delivered))" in capture_explain_output(
        store.undelivered_orders(spark, data_dir), capsys
    )
    assert "EqualTo(customer_id,C1)" in capture_explain_output(
        warehouse.summary_order_history(spark, data_dir), capsys
    )
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        capture_explain_output(warehouse.amount_per_city(spark, data_dir), capsys),
    )
    assert read_schemas == [
        "customer_dim_id:bigint,amount:decimal(10,2)",
        "id:bigint,city:string",
    ]


def test_orders_by_customer_name_avoids_hash_shuffle(spark, data_dir, spread_out):
    assert "hashpartitioning" not in get_physical_plan(
        store.orders_by_customer_name(spark, data_dir)
    )


@pytest.mark.parametrize("query", [store.top_category, most_ordered_products])
def test_top_n_queries_avoid_global_sort(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_key_lookup_on_upserted_table_filters_before_shuffle(spark, location, hot_rows):
    snapshot = Snapshot.latest(spark, location).commit({"t": Replace(hot_rows)})
    snapshot = snapshot.commit(
        {"t": Upsert(hot_rows.filter("seq > 1").withColumn("key", F.lit(-1)), ["seq"])}
    )
    filtered_df = snapshot.read(
        "t", keys=broadcast_if_small(spark.range(3).toDF("seq"))
    )
    plan_above_scan = get_physical_plan(filtered_df).split("FileScan")[0]
    assert plan_above_scan.rindex("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange hashpartitioning"
    )
    assert_same_rows(filtered_df, [(0, 0), (1, 1), (-1, 2)])


def test_hot_key_is_distributed_across_partitions(spark, hot_rows):
    versions_df = spark.range(0, NUM_ROWS, 100).selectExpr(
        "0L AS key", "id AS seq", "id AS version"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "true AS known")
    results = [
        Timelines.measure(hot_rows, ["key"], "seq").asof_join(
            hot_rows, versions_df, "version"
        ),
        with_key_conflict(hot_rows, lookup_df.select("key")),
        salted_lookup(hot_rows, lookup_df, ["key"], spread_by="seq"),
        with_row_number(hot_rows, "position", "key", "seq"),
    ]
    assert all(get_max_partition_share(result) < 0.25 for result in results)


def test_asof_join_scans_input_once_and_forward_fills_slices_without_history(
    spark, hot_rows
):
    versions_df = spark.range(20_000, NUM_ROWS, 30_000).selectExpr(
        "0L AS key", "id AS seq", "id AS version"
    )
    joined_df = Timelines.measure(hot_rows, ["key"], "seq").asof_join(
        hot_rows, versions_df, "version"
    )
    assert get_physical_plan(joined_df).count(f"Range (0, {NUM_ROWS},") == 1
    assert_same_rows(
        joined_df.groupBy("version").count(),
        [(None, 40_000), (20_000, 15_000), (50_000, 5_000)],
    )


def test_row_numbers_are_consecutive_and_written_exactly_once_on_task_retry(
    spark, tmp_path, location, hot_rows
):
    failures_dir = tmp_path / "failures"
    failures_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 4 == 1:
            Path(failures_dir, str(context.taskAttemptId())).touch()
            raise RuntimeError("a failure made up for the test")

    numbered_df = with_row_number(
        hot_rows.mapInArrow(fail_first_attempt, hot_rows.schema), "id", "seq"
    ).select("seq", "id")
    write = Append(numbered_df.mapInArrow(fail_first_attempt, "seq bigint, id bigint"))
    stored_df = (
        Snapshot.latest(spark, location).commit({"numbered": write}).read("numbered")
    )
    assert len(list(failures_dir.iterdir())) >= 4
    assert_same_rows(stored_df, [(seq, seq + 1) for seq in range(NUM_ROWS)])
