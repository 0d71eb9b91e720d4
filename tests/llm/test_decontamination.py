import random

import numpy as np
import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_overlaps,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, table

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "What is the sum of two and three, if nobody counts?"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Blue whale"),
    (None, "école"),
    (4, None),
    (5, " ... "),
]


def collect_overlaps(spark, texts, items, **options):
    result = find_overlaps(
        documents(spark, texts), table(spark, BENCHMARK_SCHEMA, items), **options
    )
    return collect_rows(result.orderBy("doc_id"), "n_words", "hit_words", "items")


def test_matches_ignore_case_and_punctuation_and_do_not_span_documents(spark):
    texts = [
        "So: WHAT is the sum of two and\nthree -- if nobody?",
        "what is the sum of two and three if",
    ]
    assert collect_overlaps(
        spark, [*texts, "nobody blue", "whale, a blue_whale"], BENCHMARK_ITEMS
    ) == [
        (11, list(range(1, 11)), ["10", "9"]),
        (9, [], []),
        (2, [], []),
        (4, [2, 3], ["2"]),
    ]


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 70])
def test_random_and_edge_case_texts_match_brute_force_across_block_sizes(
    spark, block_words
):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcD", k=rng.randint(0, 30))) for _ in range(80)]
    items = [
        (item_id, " ".join(rng.choices("abcd", k=rng.randint(3, 12))))
        for item_id in range(20, 40)
    ] + BENCHMARK_ITEMS
    texts += [*EDGE_CASE_TEXTS, *texts[:5], f"{prose(1, 60_000)} {QUESTION}"]
    expected = [brute_force.overlap(text, items, 5) for text in texts]
    assert (
        collect_overlaps(spark, texts, items, window=5, block_words=block_words)
        == expected
    )


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "hash_rows", lambda rows: np.zeros(len(rows), np.uint64)
    )
    texts = [QUESTION, " ".join(reversed(QUESTION.split())), "whale blue whale"]
    assert collect_overlaps(spark, texts, BENCHMARK_ITEMS) == [
        brute_force.overlap(text, BENCHMARK_ITEMS, 10) for text in texts
    ]


def test_drops_contaminated_documents_in_one_scan_and_preserves_columns(spark):
    rows = [
        (1, QUESTION),
        (2, "clean"),
        (2, "clean"),
        (None, None),
        (None, "a blue whale"),
    ]
    docs = with_colliding_columns(
        table(spark, "doc_id bigint, text string", rows), "n_words", "items"
    )
    clean_docs = drop_contaminated(
        docs, table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    )
    assert_colliding_columns_preserved(clean_docs.collect(), "n_words", "items")
    assert (
        clean_docs.columns == docs.columns
        and "Exchange" not in get_physical_plan(clean_docs)
        and get_physical_plan(clean_docs).count("by_slice(") == 1
    )
    assert_same_rows(
        clean_docs.select("doc_id", "text"), [(2, "clean"), (2, "clean"), (None, None)]
    )


def test_removes_spans_by_code_point_offset(spark):
    docs = documents(
        spark, [f"😀 {QUESTION} Yes. A Blue  Whale!", "clean", None, "blue whale"]
    )
    clean_docs = cut_contaminated_spans(
        docs, table(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).orderBy("doc_id")
    assert collect_rows(clean_docs, "text", "removed_spans") == [
        ("😀 ? Yes. A !", [(2, 52), (61, 72)]),
        ("clean", []),
        (None, []),
        ("", [(0, 10)]),
    ]


def test_handles_empty_tables(spark):
    assert collect_overlaps(spark, [], BENCHMARK_ITEMS) == []
    assert collect_overlaps(spark, [QUESTION, None], []) == [(11, [], []), (0, [], [])]
