import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from orderloom.operators import joins
from orderloom.schemas import DIM_CUSTOMERS, FACT_ORDERS, ORDER_DOCUMENT, SUMMARY_DOCS
from orderloom.sources.snapshots import Append, Replace, Snapshot, Upsert
from orderloom.warehouse import audits, reports
from orderloom.warehouse.summary import (
    SUMMARY_TABLE,
    SYNCED_UNTIL,
    bootstrap_summary,
    export_documents,
    read_exported_documents,
    sync_summary,
    upsert_documents,
)
from orderloom.warehouse.tables import (
    CUSTOMER,
    FACT_TABLE,
    PRODUCT,
    SCHEMAS,
    read_star_schema_for_facts,
)
from tests.support import (
    assert_same_rows,
    local_path,
    get_physical_plan,
    collect_rows,
    stop_before_commit,
    table,
)


def day(offset):
    return None if offset is None else datetime(2025, 1, 1) + timedelta(offset)


def facts(spark, *orders):
    """Build a fact DataFrame from (order ID, load day offset, customer surrogate key) tuples."""
    rows = [
        (order_id, 1, dim_id, day(0), Decimal("9.90"), day(load_day))
        for order_id, load_day, dim_id in orders
    ]
    return table(spark, SCHEMAS[FACT_TABLE], rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    tables = {
        CUSTOMER.table: table(
            spark, SCHEMAS[CUSTOMER.table], [(1, "C1", "Ann", None, None)]
        ),
        PRODUCT.table: table(
            spark, SCHEMAS[PRODUCT.table], [(1, "P1", "Saw", None, Decimal(10))]
        ),
        FACT_TABLE: facts(
            spark, ("early", 5, 1), ("recent", 6, 1), ("unpinned", 7, 404)
        ),
    }
    return Snapshot.latest(spark, str(tmp_path / "warehouse")).commit(
        {name: Replace(tables[name]) for name in tables}
    )


def make_summary_writes(spark):
    documents = [
        {"order_id": order_id, "customer_city": "Old", "note": order_id}
        for order_id in ("gone", "early", "recent")
    ]
    return {SUMMARY_TABLE: Replace(table(spark, SUMMARY_DOCS, documents))}


def test_full_sync_updates_all_fields_and_preserves_notes_and_unmatched_documents(
    spark, warehouse, location
):
    Snapshot.latest(spark, location).commit(make_summary_writes(spark))
    for _ in range(2):
        summary_df = sync_summary(spark, warehouse.location, location, full=True).read(
            SUMMARY_TABLE
        )
        assert_same_rows(
            summary_df.select("order_id", "customer_city", "amount", "note"),
            [
                ("gone", "Old", None, "gone"),
                ("early", None, 9.9, "early"),
                ("recent", None, 9.9, "recent"),
            ],
        )


def test_incremental_sync_processes_only_facts_loaded_after_watermark(
    spark, warehouse, location
):
    before = Snapshot.latest(spark, location).commit(
        make_summary_writes(spark), **{SYNCED_UNTIL: day(5).isoformat()}
    )
    with stop_before_commit():
        sync_summary(spark, warehouse.location, location)
    assert Snapshot.latest(spark, location) == before

    after = sync_summary(spark, warehouse.location, location)
    assert after.state[SYNCED_UNTIL] == day(7).isoformat()
    expected = [
        ("gone", "Old", "gone"),
        ("early", "Old", "early"),
        ("recent", None, "recent"),
    ]
    assert_same_rows(
        after.read(SUMMARY_TABLE).select("order_id", "customer_city", "note"), expected
    )
    assert sync_summary(spark, warehouse.location, location) == after


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 100])
def test_sync_upserts_only_existing_documents_and_reads_avoid_shuffle(
    spark, warehouse, location, spread_out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    Snapshot.latest(spark, location).commit(make_summary_writes(spark))
    sync_summary(spark, warehouse.location, location)
    warehouse.commit({FACT_TABLE: Append(facts(spark, ("new", 8, 1), ("gone", 8, 1)))})
    snapshot = sync_summary(spark, warehouse.location, location)
    expected = [
        ("new", 9.9, None),
        *((order_id, 9.9, order_id) for order_id in ("gone", "early", "recent")),
    ]
    assert_same_rows(
        snapshot.read(SUMMARY_TABLE).select("order_id", "amount", "note"), expected
    )
    assert collect_rows(
        spark.read.parquet(*snapshot.entries[SUMMARY_TABLE].upserts), "order_id"
    ) == [("gone",)]
    assert "hashpartitioning" not in get_physical_plan(snapshot.read(SUMMARY_TABLE))


def test_incremental_sync_skips_already_synced_fact_files(spark, warehouse, location):
    for load_day in (8, 9):
        sync_summary(spark, warehouse.location, location)
        # Deliberately corrupt the synced files so that any scan of them fails.
        for path in local_path(warehouse.folders(FACT_TABLE)[-1]).glob("*.parquet"):
            path.write_bytes(b"not a Parquet file")
        warehouse = warehouse.commit(
            {FACT_TABLE: Append(facts(spark, (f"day {load_day}", load_day, 1)))}
        )
    summary_df = sync_summary(spark, warehouse.location, location).read(SUMMARY_TABLE)
    assert_same_rows(
        summary_df.select("order_id"), zip(["early", "recent", "day 8", "day 9"])
    )


def test_rewinding_watermark_backfills_older_facts(
    spark, tmp_path, warehouse, location
):
    Snapshot.latest(spark, location).commit({}, **{SYNCED_UNTIL: day(5).isoformat()})
    assert collect_rows(
        sync_summary(spark, warehouse.location, location).read(SUMMARY_TABLE),
        "order_id",
    ) == [("recent",)]
    bootstrap_summary(spark, str(tmp_path), location, synced_until=day(4))
    summary_df = sync_summary(spark, warehouse.commit({}).location, location).read(
        SUMMARY_TABLE
    )
    assert_same_rows(summary_df.select("order_id"), zip(["early", "recent"]))


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_upsert_preserves_current_notes_with_null_duplicate_and_deleted_ids(
    spark, warehouse, location, spread_out, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)

    def make_documents(notes):
        return table(
            spark,
            SUMMARY_DOCS,
            [{"order_id": order_id, "note": note} for order_id, note in notes.items()],
        )

    ids = ["kept", "edited", "cleared", "removed", None]
    edits = Upsert(
        make_documents({"edited": "new", "cleared": None}),
        ["order_id"],
        removed=make_documents({"removed": None}),
    )
    before = Snapshot.latest(spark, location).commit(
        {SUMMARY_TABLE: [Replace(make_documents(dict.fromkeys(ids, "old"))), edits]}
    )
    batch_df = facts(
        spark, *((order_id, 8, 1) for order_id in [*ids, "twice", "twice"])
    )
    writes = upsert_documents(before, read_star_schema_for_facts(batch_df, warehouse))
    expected_notes = [
        ("kept", "old"),
        ("edited", "new"),
        *((order_id, None) for order_id in [*ids[2:], "twice", "twice"]),
    ]
    assert_same_rows(
        before.commit({SUMMARY_TABLE: writes})
        .read(SUMMARY_TABLE)
        .select("order_id", "note", "amount"),
        [
            (None, "old", None),
            *((order_id, note, 9.9) for order_id, note in expected_notes),
        ],
    )


def test_initial_sync_creates_summary_with_full_load(spark, warehouse, location):
    summary_df = sync_summary(spark, warehouse.location, location).read(SUMMARY_TABLE)
    assert summary_df.schema == SUMMARY_DOCS
    assert_same_rows(
        summary_df.select("order_id", "note"), [("early", None), ("recent", None)]
    )


def test_sync_raises_when_warehouse_is_missing(spark, tmp_path, location):
    with pytest.raises(FileNotFoundError):
        sync_summary(spark, str(tmp_path / "nowhere"), location)


def test_export_overwrites_previous_export(spark, warehouse, location):
    export_documents(spark, warehouse.location, location)
    warehouse.commit({FACT_TABLE: Append(facts(spark, ("new", 8, 1)))})
    export_documents(spark, warehouse.location, location)
    documents_df = read_exported_documents(spark, f"{location}/order_documents")
    assert_same_rows(documents_df.select("order_id"), zip(["early", "recent", "new"]))


def test_drift_audit_reports_mismatched_fields(spark):
    base_fields = {"customer_city": None, "amount": 1.0, "order_date": day(1)}
    expected = [
        {**base_fields, "order_id": order_id}
        for order_id in ("close", "stale", "missing")
    ]
    stale = {
        "order_id": "stale",
        "customer_city": "",
        "amount": None,
        "order_date": day(1) + timedelta(microseconds=1),
    }
    stored = [
        {**base_fields, "order_id": "close", "amount": 1.004, "note": "ignored"},
        stale,
        {"order_id": "extra"},
    ]
    assert_same_rows(
        audits.find_document_drift(
            table(spark, ORDER_DOCUMENT, expected), table(spark, SUMMARY_DOCS, stored)
        ),
        [
            ("stale", "outdated", ["amount", "customer_city", "order_date"]),
            ("missing", "missing", []),
            ("extra", "extra", []),
        ],
    )


def test_scd2_audit_detects_each_violation_type(spark, spread_out):
    versions = {
        "sound": [(1, 0, 5, False), (2, 5, None, True)],
        "twice": [(4, 0, None, True), (3, 5, None, True)],
        "closed": [(5, 0, 4, False), (6, 5, 2, False)],
        "flags": [(7, 0, None, False), (8, 5, 9, True)],
    }
    rows = [
        (n, key, "", None, None, day(start), day(end), is_current)
        for key in versions
        for n, start, end, is_current in versions[key]
    ]
    assert_same_rows(
        audits.find_scd2_violations(table(spark, DIM_CUSTOMERS, rows), CUSTOMER).select(
            "id", "problem"
        ),
        [
            *[(3, "extra_current"), (4, "overlap")],
            *[(5, "gap"), (6, "no_current"), (6, "ends_before_start")],
            *[(7, "flag_mismatch"), (7, "overlap"), (8, "flag_mismatch")],
        ],
    )


def test_version_mismatch_audit_matches_brute_force_as_of_lookup(spark, spread_out):
    rng = random.Random(1)
    versions = {
        n: (rng.choice("AAAB"), day(start))
        for n, start in enumerate(rng.sample(range(40), 15))
    }
    orders = [
        (f"O{n}", 0, rng.randrange(17), day(rng.randrange(-3, 45))) for n in range(300)
    ]
    expected = []
    for order_id, _, dim_id, order_date in orders:
        if dim_id in versions:
            customer_id, _ = versions[dim_id]
            candidates = [
                (start, n)
                for n, (key, start) in versions.items()
                if key == customer_id and start <= order_date
            ]
            expected.append(
                (order_id, dim_id, max(candidates)[1] if candidates else None)
            )
    dimension_df = table(
        spark,
        DIM_CUSTOMERS,
        [(n, key, "", None, None, start) for n, (key, start) in versions.items()],
    )
    mismatches_df = audits.find_version_mismatches(
        table(spark, FACT_ORDERS, orders), dimension_df, CUSTOMER
    )
    assert_same_rows(
        mismatches_df.select("order_id", "pinned_id", "dated_id"),
        [row for row in expected if row[1] != row[2]],
    )


def test_document_and_star_schema_reports_differ_on_nulls_and_empty_input(
    spark, warehouse
):
    documents_df = table(
        spark,
        SUMMARY_DOCS,
        [{"order_id": "1"}, {"order_id": "2", "customer_city": "", "amount": -1.0}],
    )
    assert collect_rows(reports.document_revenue_per_city(documents_df)) == [
        (None, 0.0),
        ("", -1.0),
    ]
    assert collect_rows(reports.document_city_counts(documents_df)) == [(None, 2)]
    assert collect_rows(reports.document_price_gap(documents_df)) == [(0.0,)]
    assert collect_rows(reports.document_price_gap(documents_df.limit(0))) == []
    assert collect_rows(
        reports.price_gap(facts(spark), warehouse.read(PRODUCT.table))
    ) == [(None,)]
    assert collect_rows(reports.city_counts(warehouse.read(CUSTOMER.table))) == [
        ("C1", 0)
    ]


def test_approx_distinct_customers_per_city_are_within_five_percent(spark):
    customers_df = spark.range(150_000).selectExpr(
        "id",
        "IF(id < 2, '', CAST(id DIV 2 AS string)) AS customer_id",
        "CAST(floor(log2(id DIV 2)) AS string) AS city",
    )
    orders_df = spark.range(300_000).selectExpr("id DIV 2 AS customer_dim_id")
    estimates = reports.customers_per_city(orders_df, customers_df).collect()
    assert len(estimates) == 18
    for _, order_count, estimate in estimates:
        assert estimate == pytest.approx(order_count / 4, rel=0.05)
