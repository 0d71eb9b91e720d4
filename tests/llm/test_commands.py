"""The corpus commands, chained as a user would chain them. All texts and addresses are made up for the test."""

import pytest

from orderloom.cli import main
from orderloom.llm.__main__ import PARSER
from orderloom.llm.content_archive import read_archive
from tests.llm.corpus import DOCUMENTS_SCHEMA, edited, prose
from tests.support import assert_same_rows, table


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes the given tables and runs a command, expanding '@' to the test's temp directory."""

    def run_command(command, **tables):
        for name, (schema, rows) in tables.items():
            table(spark, schema, rows).write.parquet(str(tmp_path / name))
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], PARSER)
            == 0
        )

    return run_command


def test_pipeline_converts_raw_documents_to_shards(spark, tmp_path, run):
    first_text = prose(1, 200)
    second_text = prose(2, 200)
    benchmark_text = prose(3, 12)
    texts = [
        f"{first_text} ann [at] example [dot] org",
        edited(first_text, 1, 1),
        f"{second_text} {benchmark_text}",
        "too short",
    ]
    docs = DOCUMENTS_SCHEMA, [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(texts)
    ]
    run(
        "--output @good filter-quality @docs @labels",
        docs=docs,
        labels=("doc_id bigint, quality int", []),
    )
    run("--output @distinct deduplicate @good")
    run(
        "--output @clean decontaminate @distinct @items --cut-spans",
        items=("item_id int, text string", [(1, benchmark_text)]),
    )
    run("--output @redacted redact @clean")
    run("--output @identified identify-language @redacted @docs")
    run("--output @mixed mix @identified --budget-share 2")
    run("shard @mixed @shards 0 1")
    expected = [
        (0, f"{first_text} [EMAIL]", "en", 1),
        (2, f"{second_text} ", "en", 1),
    ] * 2
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(shards.select("doc_id", "text", "lang_pred", "shard"), expected)


def test_allowed_pages_round_trip_through_archive_export_and_import(
    spark, tmp_path, run
):
    pages = "page_id bigint, url string, html string", [
        (1, "http://a.test/", "a"),
        (2, "http://b.test/x", "b"),
    ]
    rules = "host string, path string, verdict string", [("b.test", "/", "block")]
    run("--output @allowed filter-urls @pages @rules", pages=pages, rules=rules)
    run("archive-pages @allowed @archive")
    run("archive-export @archive @files")
    run("archive-files @files @again")
    assert_same_rows(
        read_archive(spark, str(tmp_path / "again")).select("payload"), [(b"a",)]
    )


def test_formats_preference_pairs(spark, tmp_path, run):
    rows = [(1, "chosen", 0, "assistant", "Yes"), (1, "rejected", 0, "assistant", "No")]
    turns = "conv_id int, side string, turn int, role string, text string", rows
    run("--output @pairs format-preferences @turns", turns=turns)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pairs")).select("prompt", "trainable"),
        [("", True)],
    )
