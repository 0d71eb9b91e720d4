"""Tests for reading text files with line numbers, restoring archived files, and CSV and JSON round trips."""

import gzip
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderloom.schemas import LANDING_LINES
from orderloom.sources.archive import replay_arrivals, restore_files
from orderloom.sources.formats import (
    read_csv,
    read_json_lines,
    write_json_lines,
    write_single_csv,
)
from orderloom.sources.text_files import FileSet
from tests.support import assert_same_rows, collect_rows, settings, table, write_files

EDGE_CASE_TEXTS = [
    " padded ",
    'a "quote", and a comma',
    "back\\slash",
    "é é 😀",
    "tab\there",
    "x" * 50_000,
]


def read_lines(spark, root, pattern=r".*\.csv"):
    return (
        FileSet(spark, str(root), pattern)
        .numbered(lambda df: df)
        .select("file_path", "line_no", "line_text")
    )


def archive(spark, lines, arrived_at=datetime(2026, 1, 1)):
    return table(
        spark,
        LANDING_LINES,
        [(path, line_no, arrived_at, text) for path, line_no, text in lines],
    )


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path, spread_out):
    texts = [
        "" if line_no % 7 == 3 else f"{line_no} " + "é" * (line_no % 90)
        for line_no in range(2000)
    ]
    texts[500] = "longer than a block " * 1000
    root = write_files(
        tmp_path / "a b+c",
        {"big.csv": "\n".join(texts), "windows.csv": "head\r\none\r\n\r\nt\rwo\r\n"},
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = read_lines(spark, root)
        reason_col = F.when(F.col("line_text") == "", "empty")
        empty_lines_df = FileSet(spark, root, "big.csv").picked(
            lambda df: df.withColumn("reason", reason_col)
        )
    assert_same_rows(
        empty_lines_df,
        [
            ("big.csv", line_no, "empty", "")
            for line_no in range(2000)
            if not texts[line_no]
        ],
    )
    crlf_lines = [
        ("windows.csv", 1, "one"),
        ("windows.csv", 2, ""),
        ("windows.csv", 3, "t\rwo"),
    ]
    assert_same_rows(
        lines_df,
        [
            *(("big.csv", line_no, texts[line_no]) for line_no in range(1, 2000)),
            *crlf_lines,
        ],
    )


def test_files_not_matching_pattern_are_not_opened(spark, tmp_path):
    root = write_files(
        tmp_path,
        {
            "1/a.csv": "h\nx",
            "1/a.csv.tmp": "h\ny",
            "1/b.csv/c.csv": "h\nz",
            "top.csv": "h\nw",
        },
    )
    # This synthetic gzip file is deliberately truncated, so reading it would fail.
    (tmp_path / "1" / "old.gz").write_bytes(gzip.compress(b"h\nx" * 1000)[:30])
    assert collect_rows(read_lines(spark, root, r"[^/]+/[^/]+\.csv")) == [
        ("1/a.csv", 1, "x")
    ]


def test_small_file_is_restored_as_single_file(spark, tmp_path, spread_out):
    lines = [
        ("day/a.csv", line_no, f"line {line_no}") for line_no in reversed(range(50))
    ]
    restore_files(archive(spark, lines).repartition(5), str(tmp_path))
    assert (tmp_path / "day" / "a.csv").read_text() == "".join(
        f"line {line_no}\n" for line_no in range(50)
    )


def test_restore_round_trips_edge_case_paths_text_line_gaps_and_large_files(
    spark, tmp_path, spread_out
):
    names = [
        "_hidden/.dot.csv",
        "a b/c+d%20.csv",
        "crème/x:y,z=[1]*.csv",
        "../outside.csv",
    ]
    names += [
        "я" * 100 + "/" + "語" * 80 + ".csv",
        "x" * 240 + "_" * 11 + ".csv",
        "x" * 240 + ".csv",
        "a~/~b.csv",
    ]
    lines = [
        (name, line_no, f"{name} {line_no}") for name in names for line_no in range(3)
    ]
    lines += [
        ("texts.csv", line_no, text)
        for line_no, text in enumerate(
            ["header", *EDGE_CASE_TEXTS, "a\rb", "end\r", ""]
        )
    ]
    lines += [("long.csv", line_no, str(line_no)) for line_no in range(45)]
    lines += [("gaps.csv", line_no, str(line_no)) for line_no in (2, 3, 7, 10**12)]
    root = tmp_path / "root"
    restore_files(archive(spark, lines), str(root), piece_lines=10)
    assert_same_rows(read_lines(spark, root), [line for line in lines if line[1] > 0])
    assert len(list((root / "long.csv").glob("first_line=*"))) == 5
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


def test_restore_raises_on_embedded_newline(spark, tmp_path):
    with pytest.raises(Exception, match="line break within a line of a.csv"):
        restore_files(archive(spark, [("a.csv", 0, "two\nlines")]), str(tmp_path))


def test_replay_restores_file_only_after_all_lines_arrive(spark, tmp_path):
    cutoff = datetime(2026, 1, 2)
    after_cutoff = datetime(2026, 1, 2, microsecond=1)
    on_time_df = archive(spark, [("on_time.csv", 0, "h"), ("slow.csv", 1, "x")], cutoff)
    lines_df = on_time_df.union(archive(spark, [("slow.csv", 0, "h")], after_cutoff))
    files = FileSet(spark, str(tmp_path), r".*\.csv")
    listings = [
        sorted(collect_rows(files.listing(), "file_path"))
        for _ in replay_arrivals(lines_df, str(tmp_path), [cutoff])
    ]
    assert listings == [[("on_time.csv",)], [("on_time.csv",), ("slow.csv",)]]


def test_single_csv_round_trip_is_lossless(spark, tmp_path):
    df = table(
        spark, "id int, text string", enumerate([*EDGE_CASE_TEXTS, "two\nlines", None])
    )
    write_single_csv(df.repartition(4), str(tmp_path / "out"), "texts.csv")
    assert [path.name for path in (tmp_path / "out").glob("*.csv")] == ["texts.csv"]
    assert (tmp_path / "out" / "texts.csv").read_text().startswith("id,text\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema, multi_line=True), df
    )


def test_read_csv_raises_on_mismatched_column_order(spark, tmp_path):
    csv_dir = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, csv_dir).collect()


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    timestamp = datetime(2025, 3, 30, 2, 30, 0, 123456)
    df = table(
        spark,
        "text string, at timestamp_ntz",
        [(text, timestamp) for text in [*EDGE_CASE_TEXTS, "a\nb", "", None]],
    )
    write_json_lines(df.coalesce(1), str(tmp_path / "out"))
    assert (
        '{"text":null,"at":"2025-03-30T02:30:00.123456"}'
        in next((tmp_path / "out").glob("*.json")).read_text()
    )
    assert_same_rows(read_json_lines(spark, str(tmp_path / "out"), df.schema), df)
