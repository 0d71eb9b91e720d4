"""Test queries on small synthetic datasets against hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.demand import queries as demand
from orderloom.listings import queries as listings
from orderloom.sources.snapshots import Replace, Snapshot
from orderloom.store import queries as store
from tests.support import assert_same_rows, collect_rows, write_tables

EARLY = datetime(2026, 1, 5)
LATE = datetime(2026, 1, 20)
MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
FIRST = "raw/1/a.csv"
LONG = f"raw/2/{'я' * 100}.csv"
STRAGGLER = "raw/1/late.csv"
MANUAL = "raw/manual/m.csv"

FILES = {
    FIRST: (
        EARLY,
        ["order_dow,order_hour_of_day,tea,jam", "0,9,2,", "7,9,-1,1.5", "", "0,9,1,0"],
    ),
    LONG: (EARLY, ["jam,tea,order_hour_of_day,order_dow", "4,0,9,0"]),
    STRAGGLER: (LATE, ["order_dow,order_hour_of_day,tea,jam", "0,9,10,0"]),
    MANUAL: (EARLY, ["tea,5,note", "20,0,x"]),
}
IGNORED_PATHS = [
    "raw/2//b.csv",
    "raw/2/b.csv/lines-0",
    "raw/2/c.csv/first_line=0/part-0",
    f"raw/3/{'語' * 90}.csv.tmp",
]
FILES |= {
    path: (EARLY, ["order_dow,tea", "0,100"])
    for path in [*IGNORED_PATHS, "raw/top.csv"]
}
FILES |= {
    path: (EARLY, ["a line\nbreak"]) for path in ("raw/1/notes.txt", "store/notes.txt")
}

TABLES = {
    "landing_lines": [
        (path, n, timestamp, line)
        for path, (timestamp, lines) in FILES.items()
        for n, line in enumerate(lines)
    ],
    "baskets": [
        {
            "order_dow": 0,
            "order_hour_of_day": 9,
            "tea": 80,
            "jam": 0,
            "ham": 0,
            "oil": -2,
        },
        {"order_dow": 7, "order_hour_of_day": 9, "tea": 4, "jam": 500},
        {"order_dow": None, "order_hour_of_day": 9, "ham": 21},
    ],
    "forecast_requests": [
        *[(1, EARLY, 0, 9, "tea")] * 2,
        (2, EARLY, 1, 9, "tea"),
        (3, EARLY, 7, 9, "tea"),
        (4, EARLY, 0, 9, "oil"),
        (5, EARLY, 0, None, None),
    ],
    "store_customers": [(1, "Ann", "a@shop.test"), (2, "Bo", None)],
    "store_orders": [
        (1, 1, JUNE, Decimal(10), 7, "Tools", "Saw"),
        (2, 1, None, Decimal(5), 7, "Tools", "Saw"),
        (3, 9, MAY, None, 8, None, None),
        (4, 1, MAY, Decimal(3), None, "Toys", None),
        (5, 9, JUNE, Decimal(3), 9, "Tools", None),
    ],
    "store_deliveries": [
        (1, 1, JUNE, "Delivered"),
        (2, 1, None, "delivered"),
        (3, 3, MAY, None),
        (4, 99, None, None),
    ],
    "store_calls": [
        {"seq": 6, "op": "update_delivery_status", "parent_seq": 5, "status": "Lost"},
        {"seq": 5, "op": "add_delivery", "parent_seq": 2, "status": "New"},
        *[
            {
                "seq": 2,
                "op": "add_order",
                "customer_id": 2,
                "product_category": "Toys",
                "total_amount": Decimal(4),
            }
        ]
        * 2,
        {"seq": 3, "op": "add_order", "customer_id": 3, "product_category": "Lamps"},
        {"seq": 1, "op": "add_customer"},
        {"seq": 7, "op": "add_cart_item", "customer_id": 1, "product_id": 7},
        {"seq": 8, "op": "add_cart_item", "customer_id": 3, "product_id": 7},
        {"seq": 9, "op": "add_review", "product_id": 8, "rating": 4},
        {"seq": 10, "op": "add_delivery", "parent_seq": 4},
        {"seq": 11, "op": "refund"},
    ],
    "dim_customers": [
        (1, "C1", "Ann", None, "Oslo", EARLY, LATE, False),
        (2, "C1", "Ann", None, "Rome", LATE, None, True),
        (3, "C1", "Ann", None, "Bern", datetime(2026, 1, 1), None, True),
        (4, "C2", "Bo", None, None, EARLY, LATE, False),
    ],
    "dim_products": [
        (1, "P1", "Saw", None, Decimal(10), EARLY, LATE, False),
        (2, "P1", "Saw", "Tools", Decimal(12), LATE, None, True),
    ],
    "fact_orders": [
        ("O1", 1, 1, EARLY, Decimal(9), LATE),
        ("O2", 2, 4, EARLY, Decimal(15), EARLY),
        ("O3", 99, 1, EARLY, Decimal("0.5"), EARLY),
    ],
    "warehouse_calls": [
        {"seq": n, "op": "add_customer", "customer_id": f"C{n}", "name": "Cy"}
        for n in (1, 2)
    ],
    "summary_docs": [
        {"order_id": "O0", "customer_id": "C1", "customer_city": "Rome"},
        {
            "order_id": "O1",
            "customer_id": "C1",
            "customer_city": "Kyiv",
            "note": "keep",
        },
        {"order_id": "O3", "customer_id": "C2"},
    ],
}

SYNCED_ROWS = [
    ("O0", "Rome", None, None),
    ("O1", "Oslo", 10, "keep"),
    ("O2", None, 12, None),
    ("O3", None, None, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("examples"), **TABLES)


def test_listings_sort_nulls_last_ascending_and_nulls_first_descending(
    spark, data_dir, spread_out
):
    assert collect_rows(listings.orders_by_date(spark, data_dir), "order_id") == list(
        zip([3, 4, 1, 5, 2])
    )
    assert collect_rows(
        listings.products_by_orders(spark, data_dir), "product_id"
    ) == list(zip([7, 8, 9, None]))
    assert collect_rows(
        listings.most_ordered_products(spark, data_dir, count=2), "product_id"
    ) == [(7,), (8,)]


def test_recreating_table_overwrites_rows_and_schema(spark, data_dir, location):
    Snapshot.latest(spark, location).commit(
        {"store_orders": Replace(spark.sql("SELECT 77L AS id, 'x' AS legacy"))}
    )
    assert_same_rows(
        store.recreate_orders(spark, data_dir, location), TABLES["store_orders"]
    )


def test_second_scan_reads_empty_incremental_table_without_daily_files(spark, tmp_path):
    lines = [
        line
        for line in TABLES["landing_lines"]
        if line[0] not in (FIRST, LONG, STRAGGLER)
    ]
    data_dir = write_tables(
        tmp_path, baskets=TABLES["baskets"][:1], landing_lines=lines
    )
    assert collect_rows(demand.scan_preferred_source(spark, data_dir)) == [
        (1, "full", 0, 9, "tea", 80)
    ]
