import os
from decimal import Decimal
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.demand.incremental import reset_watermark, ingest_new_days
from orderloom.demand.totals import (
    REJECTED_LINES,
    read_demand,
    rebuild_from_baskets,
    rebuild_from_files,
)
from orderloom.forecast.publish import upsert_forecasts
from orderloom.plans.demand_service import DemandService, TriggerIntervals
from orderloom.schemas import (
    FORECAST_REQUESTS,
    INT,
    STORE_CALLS,
    STORE_CUSTOMERS,
    STORE_DELIVERIES,
    STORE_ORDERS,
    schema,
)
from orderloom.sources.snapshots import Snapshot
from orderloom.store.sql import (
    APPEND_DELIVERIES,
    LOAD_CART_ITEMS,
    LOAD_REVIEWS,
    STORE_APPLY_CALLS,
)
from orderloom.store.tables import (
    ANSWERS,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_CALLS,
    DEFERRED_CALLS,
    recreate_tables,
)
from orderloom.store.writes import UPDATE_STATUS
from orderloom.streaming.batches import AVAILABLE_NOW, TriggerConfig
from orderloom.streaming.demand import start_basket_demand, start_file_demand
from orderloom.streaming.forecast import read_answers, start_serving
from orderloom.streaming.queries import stream_store_calls
from orderloom.streaming.replay import replay
from orderloom.streaming.store import SPEND, start_customer_spend, start_store_calls
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    run_sql,
    stop_before_commit,
    table,
    write_files,
)

BASKETS = schema(order_id=INT, order_dow=INT, order_hour_of_day=INT, tea=INT)


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def store(spark, tmp_path):
    tables = {
        CUSTOMERS: table(spark, STORE_CUSTOMERS, [(1,), (2,), (3,)]),
        ORDERS: table(spark, STORE_ORDERS, [(1, 1, None, Decimal(10))]),
        DELIVERIES: table(
            spark, STORE_DELIVERIES, [(1, 1, None, "Pending"), (2, 1, None, "Pending")]
        ),
    }
    return recreate_tables(
        Snapshot.latest(spark, str(tmp_path / "store")), tables
    ).location


def append_to_inbox(spark, inbox, row_schema, rows):
    table(spark, row_schema, rows).coalesce(1).write.mode("append").parquet(inbox)


def test_basket_stream_counts_exactly_once_across_restarts(spark, inbox, location):
    def run_stream():
        start_basket_demand(
            spark, inbox, BASKETS, location, AVAILABLE_NOW
        ).awaitTermination()
        return collect_rows(read_demand(Snapshot.latest(spark, location)))

    append_to_inbox(spark, inbox, BASKETS, [(1, 0, 9, 1), (1, 0, 9, 1)])
    with stop_before_commit():
        run_stream()
    assert run_stream() == [(0, 9, "tea", 2)]

    original_commit = Snapshot.commit

    def commit_then_fail(*args, **state):
        original_commit(*args, **state)
        raise RuntimeError("stopped before Spark has noted the batch")

    append_to_inbox(spark, inbox, BASKETS, [(2, 0, 9, 10)])
    with patch.object(Snapshot, "commit", commit_then_fail), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    append_to_inbox(spark, inbox, BASKETS, [(3, 0, 9, 100)])
    assert run_stream() == run_stream() == [(0, 9, "tea", 112)]


def test_replay_orders_files_by_name_not_size(spark, tmp_path):
    for name, (start, end) in {
        "a": (0, 100),
        "b": (100, 1000),
        "c": (1000, 3000),
    }.items():
        spark.range(start, end, numPartitions=1).write.parquet(
            str(tmp_path / "table" / name)
        )
    source_df = spark.read.parquet(str(tmp_path / "table" / "*"))
    inbox_states = []

    def record_inbox_state(inbox):
        inbox_states.append(
            sorted(collect_rows(spark.read.parquet(f"{inbox}/delivery-*")))
        )
        return Mock()

    replay(source_df, record_inbox_state)
    assert [round(len(rows), -3) for rows in inbox_states] == [1000, 2000, 3000]
    assert all(rows == list(zip(range(len(rows)))) for rows in inbox_states)
    replay(source_df.union(source_df), record_inbox_state)
    assert inbox_states[-1] == sorted(2 * list(zip(range(3000))))


def test_stream_with_lost_checkpoint_fails_instead_of_double_counting(
    spark, inbox, location
):
    Snapshot.latest(spark, location).commit(
        {}, baskets={"stream": "one whose checkpoint is gone", "batch": 5}
    )
    append_to_inbox(spark, inbox, BASKETS, [(1, 0, 9, 1)])
    with pytest.raises(StreamingQueryException, match="would count twice"):
        start_basket_demand(
            spark, inbox, BASKETS, location, AVAILABLE_NOW
        ).awaitTermination()


def test_file_stream_ingests_late_files_split_files_and_new_categories(
    spark, tmp_path, location
):
    raw_dir = tmp_path / "raw"
    single_file_trigger = TriggerConfig(every_seconds=None, files_per_batch=1)
    write_files(
        raw_dir,
        {
            "5/a b.csv": "order_dow,tea\n1,2\nbroken\n",
            "5/b.csv.tmp": "order_dow,tea\n1,50\n",
        },
    )
    start_file_demand(
        spark, str(raw_dir), location, single_file_trigger
    ).awaitTermination()

    write_files(raw_dir, {"0/late.csv": "jam,tea,order_dow\n7,1,1\n"})
    os.utime(raw_dir / "0" / "late.csv", (10**9, 10**9))
    write_files(
        raw_dir / "6/long.csv",
        {
            "first_line=0/part-a": "tea,order_dow\n10,1\n",
            "first_line=2/part-a": "20,1\n",
        },
    )
    start_file_demand(
        spark, str(raw_dir), location, single_file_trigger
    ).awaitTermination()

    snapshot = Snapshot.latest(spark, location)
    assert_same_rows(read_demand(snapshot), [(1, None, "tea", 33), (1, None, "jam", 7)])
    assert collect_rows(snapshot.read(REJECTED_LINES), "file_path", "line_no") == [
        ("5/a b.csv", 2)
    ]


def test_file_stream_rejects_location_owned_by_incremental_job(
    spark, tmp_path, location
):
    raw_dir = write_files(tmp_path / "raw", {"0/a.csv": "order_dow,tea\n1,2\n"})
    ingest_new_days(spark, raw_dir, location)
    with pytest.raises(ValueError, match="incremental job"):
        start_file_demand(spark, raw_dir, location)


@pytest.mark.parametrize("backfill", ["full rebuild", "dropped mark", "basket table"])
def test_file_stream_does_not_double_count_after_backfill(
    spark, tmp_path, location, backfill
):
    raw_dir = write_files(tmp_path / "raw", {"0/a b.csv": "order_dow,tea\n1,2\n"})
    if backfill == "full rebuild":
        rebuild_from_files(spark, raw_dir, location)
    elif backfill == "dropped mark":
        reset_watermark(spark, ingest_new_days(spark, raw_dir, location).location)
    else:
        rebuild_from_baskets(spark, table(spark, BASKETS, [(1, 1, None, 2)]), location)
    write_files(tmp_path / "raw", {"0/late.csv": "order_dow,tea\n1,10\n"})
    start_file_demand(spark, raw_dir, location, AVAILABLE_NOW).awaitTermination()
    assert collect_rows(read_demand(Snapshot.latest(spark, location))) == [
        (1, None, "tea", 12)
    ]


@pytest.mark.parametrize("files_per_batch", [1, 10])
def test_store_call_acceptance_is_independent_of_batch_boundaries(
    spark, inbox, store, files_per_batch
):
    order = {"op": "add_order"}
    delivery = {"op": "add_delivery"}
    append_to_inbox(
        spark,
        inbox,
        STORE_CALLS,
        [order | {"seq": 2, "parent_seq": 1}, order | {"seq": 9, "parent_seq": 8}],
    )
    append_to_inbox(spark, inbox, STORE_CALLS, [{"seq": 1, "op": "add_customer"}])
    append_to_inbox(
        spark,
        inbox,
        STORE_CALLS,
        [order | {"seq": 3, "customer_id": 4}, delivery | {"seq": 4, "parent_seq": 2}],
    )
    start_store_calls(
        spark, inbox, store, TriggerConfig(None, files_per_batch)
    ).awaitTermination()
    snapshot = Snapshot.latest(spark, store)
    expected = [(1, 4, None), (2, 2, 4), (3, None, None), (4, 3, 2)]
    assert_same_rows(
        snapshot.read(ANSWERS).select("seq", "row_id", "parent_id"), expected
    )
    assert collect_rows(snapshot.read(DEFERRED_CALLS), "seq") == [(9,)]


def test_store_call_validation_does_not_rescan_customers_or_orders(
    spark, tmp_path, inbox, store
):
    start_store_calls(spark, inbox, store, AVAILABLE_NOW).awaitTermination()
    # Deliberately corrupt the Parquet files so that any scan of them fails.
    for name in (CUSTOMERS, ORDERS):
        for path in (tmp_path / "store" / name).rglob("*.parquet"):
            path.write_text("not Parquet")
    calls = [
        {"op": "add_order", "customer_id": 3},
        {"op": "add_order", "customer_id": 4},
        {"op": "add_delivery", "order_id": 1},
        {"op": "add_review", "customer_id": 2},
        {"op": "add_cart_item", "customer_id": 2, "product_id": 7},
    ]
    append_to_inbox(
        spark,
        inbox,
        STORE_CALLS,
        [call | {"seq": seq} for seq, call in enumerate(calls)],
    )
    start_store_calls(spark, inbox, store, AVAILABLE_NOW).awaitTermination()
    answers_df = Snapshot.latest(spark, store).read(ANSWERS)
    assert_same_rows(
        answers_df.select("seq", "accepted"),
        enumerate([True, False, True, True, False]),
    )


def test_streamed_store_calls_match_batch_results(spark):
    data_dir = get_data_dir("sf0.01")
    answers = {row.seq: row for row in stream_store_calls(spark, data_dir).collect()}
    loaded_queries = [
        f"SELECT seq FROM ({sql}) WHERE outcome = 'loaded'"
        for sql in (LOAD_CART_ITEMS, LOAD_REVIEWS)
    ]
    accepted_sql = " UNION ".join(
        [f"SELECT seq FROM ({STORE_APPLY_CALLS}) WHERE accepted", *loaded_queries]
    )
    assert_same_rows(
        [(seq,) for seq in answers if answers[seq].accepted],
        run_sql(data_dir, accepted_sql)[1],
    )
    assert_same_rows(
        zip(answers), run_sql(data_dir, "SELECT DISTINCT seq FROM store_calls")[1]
    )
    statuses = run_sql(
        data_dir, f"SELECT seq, status FROM ({APPEND_DELIVERIES}) WHERE seq IS NOT NULL"
    )[1]
    assert statuses == [(seq, answers[seq].final_status) for seq, _ in statuses]


def test_late_status_update_does_not_overwrite_newer_status(spark, inbox, store):
    unmatched_update = (4, 404, "Lost")
    for updates in (
        [(9, 1, None), (3, 2, "Shipped"), unmatched_update],
        [(5, 1, "Late"), (6, 2, ""), unmatched_update],
    ):
        calls = [
            {"seq": seq, "op": UPDATE_STATUS, "delivery_id": n, "status": status}
            for seq, n, status in updates
        ]
        append_to_inbox(spark, inbox, STORE_CALLS, calls)
        start_store_calls(spark, inbox, store, AVAILABLE_NOW).awaitTermination()
    snapshot = Snapshot.latest(spark, store)
    assert_same_rows(
        snapshot.read(DELIVERIES).select("id", "status", "status_seq"),
        [(1, None, 9), (2, "", 6)],
    )
    assert collect_rows(snapshot.read(REJECTED_CALLS), "seq", "reason") == [
        (4, "unknown_delivery")
    ]


def test_customer_spend_deduplicates_orders_and_rejects_unknown_customers(
    spark, inbox, store, location
):
    for orders in (
        [(7, 1, Decimal(5)), (8, 2, None), (9, None, None)],
        [(7, 1, Decimal(5)), (2, 1, Decimal(1))],
    ):
        calls = [
            {
                "seq": seq,
                "op": "add_order",
                "customer_id": customer_id,
                "total_amount": amount,
            }
            for seq, customer_id, amount in orders
        ]
        append_to_inbox(spark, inbox, STORE_CALLS, calls)
        start_customer_spend(
            spark, inbox, store, location, AVAILABLE_NOW
        ).awaitTermination()
    snapshot = Snapshot.latest(spark, location)
    assert_same_rows(
        snapshot.read(SPEND), [(1, 3, 2, 16), (2, 1, 1, None), (3, 0, 0, None)]
    )
    assert collect_rows(snapshot.read(REJECTED_CALLS), "seq") == [(9,)]


def test_request_is_served_once_from_currently_published_forecasts(
    spark, tmp_path, inbox, location
):
    forecasts_location = str(tmp_path / "forecasts")
    for publication, request_ids in enumerate([[5, 5], [5, 2]], start=1):
        forecasts_df = table(
            spark, "key string, value string", [("0:9:tea", f"{publication}.0")]
        )
        upsert_forecasts(
            Snapshot.latest(spark, forecasts_location), forecasts_df, publication
        )
        append_to_inbox(
            spark,
            inbox,
            FORECAST_REQUESTS,
            [(request_id, None, 0, 9, "tea") for request_id in request_ids],
        )
        start_serving(
            spark, inbox, forecasts_location, location, AVAILABLE_NOW
        ).awaitTermination()
    answers_df = read_answers(Snapshot.latest(spark, location))
    assert_same_rows(answers_df.select("request_id", "prediction"), [(5, 1), (2, 2)])


def test_service_defers_requests_until_model_is_available(
    spark, tmp_path, inbox, location
):
    append_to_inbox(
        spark,
        inbox,
        FORECAST_REQUESTS,
        [(1, None, 0, 9, "tea"), (2, None, 0, 9, "jam")],
    )
    with DemandService(
        spark,
        str(tmp_path / "raw"),
        inbox,
        location,
        TriggerIntervals(0.2, 0.2, 0.2, 0.2),
    ) as service:
        service.catch_up()
        assert service.answers().isEmpty()
        write_files(
            tmp_path / "raw",
            {"0/a.csv.tmp": "order_dow,order_hour_of_day,tea\n0,9,4\n0,8,4\n"},
        )
        (tmp_path / "raw" / "0" / "a.csv.tmp").rename(tmp_path / "raw" / "0" / "a.csv")
        service.catch_up()
    assert_same_rows(
        service.answers().select("request_id", "source", "prediction"),
        [(1, "table", 4), (2, "model", 4)],
    )
    assert spark.streams.active == []
