import random
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from orderloom.operators import joins
from orderloom.schemas import (
    STORE_CALLS,
    STORE_CUSTOMERS,
    STORE_DELIVERIES,
    STORE_ORDERS,
)
from orderloom.sources.snapshots import Snapshot
from orderloom.store import migration
from orderloom.store.csv_load import count_rejected_lines, load_store
from orderloom.store.engagement import add_cart_items, add_reviews
from orderloom.store.migration import migrate_store
from orderloom.store.tables import (
    ANSWERS,
    CART_ITEMS,
    CUSTOMERS,
    DELIVERIES,
    ORDERS,
    REJECTED_CALLS,
    REJECTED_LINES,
    REJECTED_ROWS,
    REVIEWS,
    DEFERRED_CALLS,
    recreate_tables,
)
from orderloom.store.writes import WRITE_OPS, apply_store_calls
from tests import one_by_one
from tests.support import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    collect_rows,
    stop_before_commit,
    table,
    write_files,
)

TABLES = {
    "customer": (CUSTOMERS, STORE_CUSTOMERS),
    "order": (ORDERS, STORE_ORDERS),
    "delivery": (DELIVERIES, STORE_DELIVERIES),
}

# Synthetic test data with fictional customers and deliberately malformed lines.
CSV_FILES = {
    "customers.csv": 'name,email,phone,address\n Ann ,,1,"1 Elm St, ""Rear"""\ntoo,few\n\nBo,b@shop.test,"",\n',
    "orders.csv": (
        "customer_id,order_date,total_amount,product_id,product_category,product_name\n"
        "1,2025-01-31,-7.505,3,Tools,Saw\n2,,,,,\n,,,,,\n4,2025-02-30,,,,\n4,,,,,\n"
    ),
    "deliveries.csv": "order_id,delivery_date,status\n5,2025-02-01,Shipped\n2,,Pending\n5,2025-02-01,Shipped\n",
}


def make_initial_rows():
    return {
        "customer": {
            n: {"id": n, "name": "Ann", "email": f"mail {n % 2}"} for n in (1, 2, 5)
        },
        "order": {n: {"id": n, "customer_id": n} for n in (2, 3, 4)},
        "delivery": {n: {"id": n, "order_id": n, "status": "Pending"} for n in (1, 3)},
    }


def create_store(spark, location, rows):
    tables = {
        name: table(spark, schema, rows[entity].values())
        for entity, (name, schema) in TABLES.items()
    }
    return recreate_tables(Snapshot.latest(spark, location), tables)


def generate_random_calls(seed, count=250):
    """Generate calls of all types, including duplicates and calls with missing, later, rejected or wrong-type parents."""
    rng = random.Random(seed)
    calls = [
        {
            "seq": seq,
            "op": rng.choice([*WRITE_OPS, *WRITE_OPS, "ADD_ORDER"]),
            "parent_seq": rng.choice([None, seq + 2 * rng.randint(-8, 1)]),
            **{
                f"{entity}_id": rng.choice([None, 1, 1, 2, 3, 3, 4, 5, 6, 7])
                for entity in TABLES
            },
            "name": rng.choice([None, "Ann", "ann"]),
            "email": rng.choice([None, "", "mail 0", *"abcdef"]),
            "status": rng.choice([None, "", "Shipped", "Delivered"]),
        }
        for seq in range(-20, 2 * count, 2)
    ]
    calls += rng.sample(calls, 20)
    rng.shuffle(calls)
    return calls


def assert_store_equals(store, expected):
    assert_same_rows(store.read(ANSWERS), expected.answers)
    for entity, (name, schema) in TABLES.items():
        assert_same_rows(
            store.read(name).select(schema.names),
            select_columns(expected.rows[entity].values(), schema.names),
        )
    rejected_seqs = [
        (seq,) for seq, _, accepted, *_ in expected.answers if not accepted
    ]
    assert_same_rows(
        store.read(REJECTED_CALLS).filter("reason IS NOT NULL").select("seq"),
        rejected_seqs,
    )


@pytest.mark.parametrize(
    ("seed", "unique_by"), [(1, ()), (2, ("email",)), (3, ("name", "email"))]
)
def test_batch_matches_sequential_execution(
    spark, location, spread_out, seed, unique_by
):
    calls = generate_random_calls(seed)
    expected = one_by_one.ReferenceStore(make_initial_rows(), unique_by)
    create_store(spark, location, make_initial_rows())
    expected.apply(calls)
    assert_store_equals(
        apply_store_calls(spark, table(spark, STORE_CALLS, calls), location, unique_by),
        expected,
    )


def test_later_batch_sees_earlier_inserts_with_broadcast_disabled(
    spark, location, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    calls = generate_random_calls(seed=4)
    expected = one_by_one.ReferenceStore({entity: {} for entity in TABLES})
    for batch in (
        [call for call in calls if call["seq"] < 200],
        [call for call in calls if call["seq"] >= 200],
    ):
        expected.apply(batch)
        store = apply_store_calls(spark, table(spark, STORE_CALLS, batch), location)
    assert_store_equals(store, expected)


def test_dependent_calls_resolve_across_single_call_batches(spark, location):
    for seq, op in enumerate([*WRITE_OPS, WRITE_OPS[-1]]):
        call = {
            "seq": seq,
            "op": op,
            "parent_seq": min(seq - 1, 2),
            "status": f"set by {seq}",
        }
        store = apply_store_calls(spark, table(spark, STORE_CALLS, [call]), location)
    assert collect_rows(store.read(DELIVERIES), "id", "order_id", "status") == [
        (1, 1, "set by 4")
    ]
    assert collect_rows(store.read(ANSWERS), "accepted") == [(True,)] * 5


def test_deferred_calls_match_single_batch_results(spark, location):
    calls = generate_random_calls(seed=6)
    expected = one_by_one.ReferenceStore(make_initial_rows())
    expected.apply(calls)
    create_store(spark, location, make_initial_rows())
    max_ids = {
        name: max(make_initial_rows()[entity]) for entity, (name, _) in TABLES.items()
    }
    for batch_idx in range(3):
        batch_df = table(spark, STORE_CALLS, calls[batch_idx::3])
        store = apply_store_calls(
            spark, batch_df, location, wait_for_parents=True, ids_up_to=max_ids
        )
    deferred = store.read(DEFERRED_CALLS).collect()
    received_seqs = {call["seq"] for call in calls if call["op"] in WRITE_OPS}
    assert {call.parent_seq for call in deferred} & received_seqs <= {
        call.seq for call in deferred
    }
    outcomes = collect_rows(store.read(ANSWERS), "seq", "accepted") + [
        (call.seq, False) for call in deferred
    ]
    assert_same_rows(
        outcomes, [(seq, accepted) for seq, _, accepted, *_ in expected.answers]
    )
    statuses = select_columns(expected.rows["delivery"].values(), ["seq", "status"])
    assert_same_rows(store.read(DELIVERIES).select("seq", "status"), statuses)
    assert_same_rows(store.read(ORDERS).select("id"), zip(expected.rows["order"]))


def test_migration_replaces_all_rows_and_quarantines_constraint_violations(
    spark, location
):
    add_customer_df = table(
        spark, STORE_CALLS, [{"seq": 1, "op": "add_customer", "name": "earlier"}]
    )
    apply_store_calls(spark, add_customer_df, location)
    rows = {
        "customer": [(7, "Ann"), (2, "Bo"), (2, "Cy"), (None, "Di")],
        "order": [(1, 7), (2, 2), (3, 404), (4, None)],
        "delivery": [(1, 1), (2, 3), (3, 404)],
    }
    tables = {
        name: table(spark, schema, rows[entity])
        for entity, (name, schema) in TABLES.items()
    }
    store = migrate_store(spark, tables, location)
    assert [collect_rows(store.read(name), "id") for name in tables] == [
        [(7,)],
        [(1,)],
        [(1,)],
    ]
    assert_same_rows(
        store.read(REJECTED_ROWS).select("table_name", "id", "name", "reason"),
        [
            *[(CUSTOMERS, 2, name, "duplicate_id") for name in ("Bo", "Cy")],
            (CUSTOMERS, None, "Di", "missing_value"),
            (ORDERS, 2, None, "parent_rejected"),
            (ORDERS, 3, None, "no_parent"),
            (ORDERS, 4, None, "missing_value"),
            (DELIVERIES, 2, None, "parent_rejected"),
            (DELIVERIES, 3, None, "no_parent"),
        ],
    )
    assert collect_rows(
        apply_store_calls(spark, add_customer_df, location).read(ANSWERS), "row_id"
    ) == [(8,)]


def create_migrated_store(spark, location, **rows):
    tables = {
        name: table(spark, schema, rows.get(entity, []))
        for entity, (name, schema) in TABLES.items()
    }
    return migrate_store(spark, tables, location)


def test_migration_validates_tables_without_shuffling_full_rows(
    spark, location, spread_out
):
    child_rows = [(1, 1), (2, 2)]
    with patch.object(
        migration, "checkpoint", wraps=migration.checkpoint
    ) as checkpoint_spy:
        store = create_migrated_store(
            spark,
            location,
            customer=[(1,), (2,), (2,)],
            order=child_rows,
            delivery=child_rows,
        )
    assert collect_rows(store.read(DELIVERIES), "id") == [(1,)]
    plans = [get_physical_plan(call.args[0]) for call in checkpoint_spy.call_args_list]
    assert plans and not any("Exchange hashpartitioning" in plan for plan in plans)


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_migration_reports_first_matching_rejection_reason_for_invalid_keys(
    spark, location, spread_out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    # Each tuple holds a row's keys followed by its expected rejection reason (None if valid).
    expected = {
        "customer": [(1, None), *[(2, "duplicate_id"), (None, "missing_value")] * 2],
        "order": [
            *[(1, 1, None), (2, 2, "parent_rejected"), (3, 404, "no_parent")],
            *[
                (4, 1, "duplicate_id"),
                (4, 2, "duplicate_id"),
                (4, 404, "duplicate_id"),
                (4, None, "missing_value"),
            ],
            *[(None, 2, "missing_value")] * 2,
        ],
        "delivery": [
            (1, 1, None),
            *((n, n, "parent_rejected") for n in (2, 3, 4)),
            (5, 5, "no_parent"),
        ],
    }
    store = create_migrated_store(
        spark,
        location,
        **{entity: [row[:-1] for row in rows] for entity, rows in expected.items()},
    )
    for entity, (name, schema) in TABLES.items():
        key_cols = schema.names[: len(expected[entity][0]) - 1]
        rejected_df = store.read(REJECTED_ROWS).filter(f"table_name = '{name}'")
        assert_same_rows(
            store.read(name).select(key_cols),
            [row[:-1] for row in expected[entity] if not row[-1]],
        )
        assert_same_rows(
            rejected_df.select(*key_cols, "reason"),
            [row for row in expected[entity] if row[-1]],
        )

    store = create_migrated_store(spark, location, order=[(1, 1)])
    assert collect_rows(store.read(REJECTED_ROWS), "table_name", "reason") == [
        (ORDERS, "no_parent")
    ]
    assert all(store.read(name).isEmpty() for name, _ in TABLES.values())


def test_apply_store_calls_is_atomic_and_idempotent(spark, location):
    before = create_store(spark, location, make_initial_rows())
    calls = generate_random_calls(seed=5, count=40)
    with stop_before_commit():
        apply_store_calls(spark, table(spark, STORE_CALLS, calls), location)
    assert Snapshot.latest(spark, location) == before

    after = apply_store_calls(spark, table(spark, STORE_CALLS, calls), location)
    expected = one_by_one.ReferenceStore(make_initial_rows())
    expected.apply(calls)
    assert_store_equals(after, expected)
    assert apply_store_calls(spark, table(spark, STORE_CALLS, calls), location) == after


def test_cart_items_get_defaults_and_require_existing_customer_and_product(
    spark, location
):
    rows = make_initial_rows()
    now = datetime(2026, 1, 2)
    earlier = datetime(2026, 1, 1)
    rows["order"][2]["product_id"] = rows["order"][3]["product_id"] = 70
    create_store(spark, location, rows)
    item_cols = ("seq", "customer_id", "product_id", "quantity", "added_at")
    items = [
        (5, 1, 70),
        (2, 1, 70, -1, earlier),
        (3, None, 71, 1),
        (4, 9, 71, 1),
        (1, 1, 71, 1),
    ]
    base_call = {"op": "add_cart_item", "called_at": now}
    calls_df = table(
        spark,
        STORE_CALLS,
        [base_call | dict(zip(item_cols, item)) for item in items * 2],
    )
    store = add_cart_items(spark, calls_df, location)
    assert_same_rows(
        store.read(CART_ITEMS), [(1, 1, 70, -1, earlier, 2), (2, 1, 70, 1, now, 5)]
    )
    expected_rejections = [
        (3, "missing_value"),
        (4, "unknown_customer"),
        (1, "unknown_product"),
    ]
    assert_same_rows(
        store.read(REJECTED_CALLS).select("seq", "reason"), expected_rejections
    )
    assert add_cart_items(spark, calls_df, location) == store


def test_review_fields_are_optional_and_ids_increment_across_batches(spark, location):
    create_store(spark, location, make_initial_rows())
    reviews = [
        {"rating": 0, "customer_id": 9},
        {"rating": 6},
        {"customer_id": 9},
        {"product_id": 1},
        {},
    ]
    reviews.append({"rating": 5, "customer_id": 1, "review_comment": "two\nlines"})
    calls = [
        {"seq": seq, "op": "add_review", **review} for seq, review in enumerate(reviews)
    ]
    add_reviews(spark, table(spark, STORE_CALLS, calls[:-1]), location)
    store = add_reviews(spark, table(spark, STORE_CALLS, calls), location)
    reviews_df = store.read(REVIEWS).select("review_id", "seq", "review_comment")
    assert_same_rows(reviews_df, [(1, 4, None), (2, 5, "two\nlines")])
    reasons = ["bad_rating", "bad_rating", "unknown_customer", "unknown_product"]
    assert_same_rows(
        store.read(REJECTED_CALLS).select("seq", "reason"), enumerate(reasons)
    )


def test_csv_load_uses_line_numbers_as_ids_and_is_idempotent(spark, tmp_path, location):
    csv_dir = write_files(tmp_path / "csv", CSV_FILES)
    for _ in range(2):
        store = load_store(spark, csv_dir, location)
        customers = [
            (1, " Ann ", None, "1", '1 Elm St, "Rear"'),
            (4, "Bo", "b@shop.test", None, None),
        ]
        assert_same_rows(store.read(CUSTOMERS).drop("seq"), customers)
        orders = [
            (1, 1, date(2025, 1, 31), Decimal("-7.51"), 3, "Tools", "Saw"),
            (5, 4, None, None, None, None, None),
        ]
        assert_same_rows(store.read(ORDERS).drop("seq"), orders)
        assert_same_rows(
            store.read(DELIVERIES).select("id", "order_id"), [(1, 5), (3, 5)]
        )
    assert collect_rows(
        store.read(REJECTED_LINES).filter("file_path = 'customers.csv'")
    ) == [("customers.csv", 2, "malformed", "too,few")]
    assert count_rejected_lines(store) == {
        ("customers.csv", "malformed"): 1,
        ("deliveries.csv", "no_parent"): 1,
        ("orders.csv", "malformed"): 1,
        ("orders.csv", "no_parent"): 2,
    }


def test_calls_can_be_replayed_after_reload(spark, tmp_path, location):
    calls_df = table(spark, STORE_CALLS, [{"seq": 1, "op": "add_customer"}])
    apply_store_calls(spark, calls_df, location)
    load_store(spark, write_files(tmp_path / "csv", CSV_FILES), location)
    assert collect_rows(
        apply_store_calls(spark, calls_df, location).read(ANSWERS), "row_id"
    ) == [(5,)]


def test_missing_csv_file_raises_without_committing(spark, tmp_path, location):
    csv_dir = write_files(
        tmp_path / "csv", {"customers.csv": CSV_FILES["customers.csv"]}
    )
    with pytest.raises(AnalysisException, match="orders.csv"):
        load_store(spark, csv_dir, location)
    assert Snapshot.latest(spark, location).version == 0
