import random
from collections import Counter
from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException

from orderloom.demand import baskets, incremental, queries, sql, totals
from orderloom.demand.basket_files import (
    union_files_by_name,
    find_malformed_lines,
    read_basket_files,
    refused_files,
)
from orderloom.demand.layout import (
    RAW_FILE_PATTERN,
    DAY_FILE_PATTERN,
    DEMAND_TABLE,
    is_up_to_date,
)
from orderloom.demand.totals import (
    REJECTED_LINES,
    read_demand,
    read_ingestion_log,
    read_published_demand,
)
from orderloom.plans.split_to_demand import split_and_publish
from orderloom.schemas import INT, LANDING_LINES, schema
from orderloom.session import scratch_folder
from orderloom.sources import text_files
from orderloom.sources.snapshots import Snapshot
from orderloom.sources.text_files import FileSet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    local_path,
    get_physical_plan,
    collect_rows,
    settings,
    started_ahead,
    stop_before_commit,
    table,
    write_files,
)

HEADER = "order_id,order_dow,order_hour_of_day,days_since_prior_order,fresh fruits,refrigerated,baker's mix\n"
FIRST_DAY_CSV = "1,0,12,,2,1,0\n2,0,12,7,3,0,0\n3,0,13,3,0,0,0\n"
SECOND_DAY_CSV = "4,1,9,30,,4,1\n5,1,9,2,0,-1,2\n"
FIRST_DAY_DEMAND = [(0, 12, "fresh fruits", 5), (0, 12, "refrigerated", 1)]
SECOND_DAY_DEMAND = [(1, 9, "refrigerated", 4), (1, 9, "baker's mix", 3)]


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw"


def test_demand_matches_reference_totals_with_arbitrary_column_names(spark):
    rng = random.Random(1)
    categories = [
        "a.b",
        "it's",
        "`",
        "Milk",
        "milk",
        "",
        "c0",
        "category",
        ' é, "',
        *(f"k{n}" for n in range(150)),
    ]
    columns = [*categories, *baskets.METADATA_COLUMNS]
    rng.shuffle(columns)
    rows = [
        {name: rng.choice([None, -2, 0, 0, 1, 2**31 - 1]) for name in columns}
        for _ in range(60)
    ] * 2
    expected = Counter()
    for row in rows:
        for name in categories:
            expected[row["order_dow"], row["order_hour_of_day"], name] += max(
                row[name] or 0, 0
            )
    placeholder_schema = schema(**{f"column_{n}": INT for n in range(len(columns))})
    baskets_df = table(
        spark, placeholder_schema, [tuple(row.values()) for row in rows]
    ).toDF(*columns)
    snapshot = totals.rebuild_from_baskets(
        spark, baskets_df, scratch_folder(spark, "demand")
    )
    assert_same_rows(
        read_demand(snapshot),
        [(*cell, count) for cell, count in expected.items() if count],
    )
    assert_same_rows(
        read_published_demand(spark, snapshot.location), read_demand(snapshot)
    )


def test_weekday_split_preserves_rows_and_supports_rebuild_from_files(
    spark, tmp_path, location
):
    source_path = (
        write_files(
            tmp_path, {"all.csv": HEADER + FIRST_DAY_CSV + SECOND_DAY_CSV + ",,,,,,\n"}
        )
        + "/all.csv"
    )
    baskets_df = baskets.read_baskets(spark, source_path)
    for _ in range(2):
        split = baskets.split_by_weekday(spark, baskets_df, str(tmp_path / "split"))
    expected_stats = [(0, 3, 3, 7, 0, 6), (1, 2, 2, 7, 1, 6), (None, 1, 0, 7, 3, 0)]
    assert_same_rows(
        baskets.describe_split(spark, split, baskets_df.schema), expected_stats
    )
    raw_dir = tmp_path / "split" / "raw"
    assert {path.parent.name for path in raw_dir.glob("*/*.csv")} == {
        "0",
        "1",
        "unknown",
    }
    assert all(path.read_text().startswith(HEADER) for path in raw_dir.glob("*/*.csv"))

    totals.rebuild_from_files(spark, str(raw_dir), location)
    assert (
        local_path(location) / "processed" / "orders.csv"
    ).read_text().splitlines() == [
        "day_of_week,hour_of_day,category,items_count",
        *(
            ",".join(map(str, cell))
            for cell in sorted(FIRST_DAY_DEMAND + SECOND_DAY_DEMAND)
        ),
    ]


def test_split_and_publish_rerun_leaves_no_stale_output(spark, tmp_path):
    def publish(*rows):
        baskets_df = table(
            spark,
            "order_id bigint, order_dow int, order_hour_of_day int, tea int",
            rows,
        )
        return split_and_publish(spark, baskets_df, str(tmp_path)).drop(
            "hour_of_day", "category"
        )

    max_int = 2**31 - 1
    assert_same_rows(
        publish((1, 3, 9, 2), (2, max_int, 9, max_int), (3, None, 9, 1), (4, -1, 9, 5)),
        [
            (3, 2, 2, 2),
            (max_int, max_int, None, max_int),
            (None, 1, None, None),
            (-1, 5, None, None),
        ],
    )
    assert collect_rows(publish((1, 4, 9, 7))) == [(4, 7, None, 7)]
    assert [path.parent.name for path in tmp_path.glob("raw/*/*.csv")] == ["4"]
    for output_dir in (tmp_path / "processed", tmp_path / "incremental" / "processed"):
        assert [
            path.read_text().splitlines()[1:] for path in output_dir.glob("*.csv")
        ] == [["4,9,tea,7"]]


def test_split_and_publish_scans_headers_once(spark, location):
    rows = [
        (1, 0, 9, 2),
        (1, 0, 9, 2),
        (2, 5, None, 1),
        (None, None, None, 3),
        (None, None, None, None),
    ]
    df = table(
        spark, "order_id bigint, order_dow int, order_hour_of_day int, tea int", rows
    )
    with patch.object(
        type(df), "checkpoint", autospec=True, side_effect=type(df).checkpoint
    ) as checkpoint_spy:
        published_df = split_and_publish(spark, df, location).drop("category")
    assert_same_rows(
        published_df,
        [(0, 9, 4, 4, 4), (5, None, 1, None, 1), (None, None, 3, None, None)],
    )
    assert (
        sum(
            "min_by(line_text" in get_physical_plan(call.args[0])
            for call in checkpoint_spy.call_args_list
        )
        == 1
    )
    assert split_and_publish(spark, df.limit(0), location).isEmpty()


def test_quarantine_reads_only_files_with_malformed_lines(spark, raw):
    # The line with too few fields is synthetic test data.
    files = {"0/even.csv": HEADER + FIRST_DAY_CSV, "0/é +.csv": HEADER + "1,2\n"}
    parsed = read_basket_files(
        FileSet(spark, write_files(raw, files), DAY_FILE_PATTERN)
    )
    (raw / "0" / "even.csv").unlink()
    assert collect_rows(find_malformed_lines(parsed)) == [
        ("0/é +.csv", 1, "wrong_field_count", "1,2")
    ]


@pytest.mark.parametrize("max_named_files", [1000, 1])
def test_quarantines_malformed_lines_across_splits_and_chunks_of_ingested_files_only(
    spark, raw, location, monkeypatch, max_named_files
):
    monkeypatch.setattr(text_files, "MAX_NAMED_FILES", max_named_files)
    # Synthetic malformed files.
    files = {
        "0/long.csv": "order_dow,tea\r\n" + "0,1\r\n" * 1000 + "\r\n0,1,1",
        "0/pieces.csv/first_line=0/part-0": "tea,order_dow\n5,0\n",
        "0/pieces.csv/first_line=2/part-0": "7\n",
        "0/headless.csv/first_line=3/part-0": "0,9\n",
        "0/empty.csv": "",
        "1/later.csv": "order_dow,tea\n1,1\n1\n",
    }
    all_files = FileSet(spark, write_files(raw, files), RAW_FILE_PATTERN)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        snapshot = incremental.ingest_new_days(
            spark, str(raw), location, up_to_day=0, all_files=all_files
        )
    assert collect_rows(read_demand(snapshot)) == [(0, None, "tea", 1005)]
    assert_same_rows(
        read_ingestion_log(snapshot),
        zip(["0/long.csv", "0/pieces.csv", "0/headless.csv"]),
    )
    assert_same_rows(
        snapshot.read(REJECTED_LINES),
        [
            ("0/long.csv", 1001, "wrong_field_count", ""),
            ("0/long.csv", 1002, "wrong_field_count", "0,1,1"),
            ("0/pieces.csv", 2, "wrong_field_count", "7"),
            ("0/headless.csv", 3, "no_header", "0,9"),
        ],
    )


def test_missing_input_fails_full_load_but_not_incremental_load(spark, raw, location):
    with pytest.raises(AnalysisException):
        baskets.read_baskets(spark, str(raw))
    with pytest.raises(AnalysisException):
        totals.rebuild_from_files(spark, str(raw), location)
    with pytest.raises(FileNotFoundError):
        totals.find_first_demand_snapshot(spark, [location])
    for _ in ("missing", "empty"):
        assert incremental.summarize_day_folders(
            incremental.list_day_files(spark, str(raw))
        ).isEmpty()
        assert incremental.ingest_new_days(spark, str(raw), location).version == 0
        raw.mkdir(exist_ok=True)


def test_ingests_each_day_once_and_late_files_only_after_watermark_reset(
    spark, raw, location
):
    def ingest():
        return incremental.ingest_new_days(spark, str(raw), location)

    write_files(
        raw,
        {
            "9/a.csv": HEADER + FIRST_DAY_CSV + "0,1\n",
            "11/b.csv.tmp": HEADER + SECOND_DAY_CSV,
        },
    )
    first = ingest()
    assert incremental.get_watermark(first) == 9
    assert_same_rows(read_demand(first), FIRST_DAY_DEMAND)

    write_files(raw, {"9/late.csv": HEADER + "6,2,8,,1,0,0\n"})
    assert ingest() == first

    write_files(raw, {"010/b.csv": HEADER + "\n" + SECOND_DAY_CSV})
    with stop_before_commit():
        ingest()
    second = ingest()
    assert incremental.get_watermark(second) == 10
    assert_same_rows(read_demand(second), FIRST_DAY_DEMAND + SECOND_DAY_DEMAND)
    assert_same_rows(read_ingestion_log(second), [("9/a.csv",), ("010/b.csv",)])

    incremental.reset_watermark(spark, location)
    reprocessed = ingest()
    assert incremental.get_watermark(reprocessed) == 10
    assert_same_rows(
        read_demand(reprocessed),
        [*FIRST_DAY_DEMAND, *SECOND_DAY_DEMAND, (2, 8, "fresh fruits", 1)],
    )
    for snapshot in (second, reprocessed):
        quarantined_df = snapshot.read(REJECTED_LINES).drop("reason")
        assert_same_rows(quarantined_df, [("9/a.csv", 4, "0,1"), ("010/b.csv", 1, "")])


def test_run_without_new_data_completes_interrupted_publish(spark, raw, location):
    raw_dir = write_files(raw, {"0/a.csv": HEADER + FIRST_DAY_CSV})
    with patch.object(totals, "publish_at", side_effect=OSError), pytest.raises(
        OSError
    ):
        incremental.ingest_new_days(spark, raw_dir, location)
    assert not is_up_to_date(raw_dir, location)
    assert incremental.ingest_new_days(spark, raw_dir, location).version == 1
    assert_same_rows(read_published_demand(spark, location), FIRST_DAY_DEMAND)
    assert is_up_to_date(raw_dir, location) and not is_up_to_date(
        write_files(raw, {"1/b.csv": HEADER}), location
    )


def test_unreadable_totals_are_not_overwritten(spark, raw, location):
    first = incremental.ingest_new_days(
        spark, write_files(raw, {"0/a.csv": HEADER + FIRST_DAY_CSV}), location
    )
    # Truncate a Parquet file to simulate corruption.
    next(local_path(first.path(DEMAND_TABLE)).glob("*.parquet")).write_bytes(b"")
    with pytest.raises(OSError, match="damaged"):
        incremental.ingest_new_days(
            spark, write_files(raw, {"1/b.csv": HEADER + SECOND_DAY_CSV}), location
        )
    assert Snapshot.latest(spark, location) == first


def test_incremental_load_after_full_rebuild_does_not_double_count(
    spark, raw, location
):
    incremental.ingest_new_days(
        spark, write_files(raw, {"0/a.csv": HEADER + FIRST_DAY_CSV}), location
    )
    totals.rebuild_from_files(
        spark, write_files(raw, {"1/b.csv": HEADER + SECOND_DAY_CSV}), location
    )
    assert_same_rows(
        read_demand(incremental.ingest_new_days(spark, str(raw), location)),
        FIRST_DAY_DEMAND + SECOND_DAY_DEMAND,
    )


def test_add_files_works_without_existing_totals(spark, raw, location):
    parsed = read_basket_files(
        FileSet(
            spark,
            write_files(raw, {"0/a.csv": HEADER + FIRST_DAY_CSV}),
            DAY_FILE_PATTERN,
        )
    )
    assert_same_rows(
        read_demand(totals.add_files(spark, parsed, location)), FIRST_DAY_DEMAND
    )


def test_rejected_file_is_reported_with_missing_and_extra_columns(spark, raw):
    files = {
        "a/1.csv": "order_dow,tea,jam\n1,02,0\n",
        "b/1.csv": "jam,order_dow,tea\n-3,x,1\n",
        "c/1.csv": "jam,Tea\n",
    }
    parsed = read_basket_files(
        FileSet(spark, write_files(raw, files), RAW_FILE_PATTERN)
    )
    lines_df = union_files_by_name(parsed)
    rejected_df = refused_files(parsed)
    assert_same_rows(
        lines_df,
        [
            ("a/1.csv", 1, 1, None, ["tea=2"]),
            ("b/1.csv", 1, None, None, ["jam=-3", "tea=1"]),
        ],
    )
    assert collect_rows(rejected_df) == [("c/1.csv", ["order_dow", "tea"], ["Tea"])]


@pytest.fixture(scope="module")
def odd_archive(spark, tmp_path_factory):
    """Build a synthetic archive with edge-case paths, headers, values, line numbers and arrival times."""
    rng, lines = random.Random(2), []
    folders = [
        "0",
        "1",
        "007",
        "7",
        "12",
        "999999999",
        "1234567890",
        "_x",
        "a b",
        "3/deep",
        "-1",
    ]
    columns = [
        "order_dow",
        "order_dow",
        "order_hour_of_day",
        "order_id",
        "7",
        "0",
        "",
        " tea",
        "tea",
        "Tea",
        '"jam"',
    ]
    values = [
        "0",
        "0",
        "00",
        "-0",
        "1",
        "7",
        "24",
        "-3",
        "",
        " 1",
        "1.5",
        "999999999",
        "1000000000",
        "x",
    ]
    for file_index in range(45):
        file_name = f"{rng.choice(['', '.', 'é+'])}{file_index}{rng.choice(['.csv'] * 5 + ['.CSV'])}"
        path = f"raw/{rng.choice(folders)}/{file_name}"
        header = (
            rng.sample(columns[:5], 5)
            if file_index % 2
            else rng.sample(columns, rng.randint(1, 6))
        )
        field_counts = [
            len(header) + rng.choice([0, 0, 0, 0, -1, 1])
            for _ in range(rng.randrange(8))
        ]
        records = [
            header,
            *(rng.choices(values, k=field_count) for field_count in field_counts),
        ]
        arrived_at = datetime(2026, 1, rng.choice([8, 9, 13, 20]))
        for line_no, record in enumerate(records):
            if rng.random() < 0.9:
                lines.append(
                    (
                        path,
                        line_no,
                        arrived_at + timedelta(microseconds=rng.random() < 0.1),
                        ",".join(record),
                    )
                )
    data_dir = tmp_path_factory.mktemp("archive")
    table(spark, LANDING_LINES, lines).write.parquet(
        str(data_dir / "landing_lines.parquet")
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_archive):
    def assert_query_matches_sql(name):
        assert_matches_sql(
            getattr(queries, name)(spark, odd_archive),
            odd_archive,
            getattr(sql, name.upper()),
        )

    with started_ahead(request, assert_query_matches_sql) as futures:
        yield futures


@pytest.mark.parametrize(
    "name",
    [
        "available_partitions",
        "basket_file_audit",
        "csv_scan_inferred",
        "demand_full_from_files",
        "demand_incremental",
        "demand_missed_by_mark",
        "demand_recover_lost_mark",
        "partitions_after_mark",
        "refused_basket_files",
        "rejected_basket_lines",
        "union_by_name",
    ],
)
def test_file_jobs_match_reference_sql_on_edge_case_files(request, comparisons, name):
    comparisons[request.node.name].result()
