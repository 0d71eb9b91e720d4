"""Tests for the corpus queries against the supplied test tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from orderloom.llm import queries, sql
from tests.llm import brute_force
from tests.support import assert_same_rows, get_data_dir


@pytest.fixture(scope="module")
def data_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def pair_results_with_documents(result, docs):
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return [(row, docs[row.doc_id]) for row in rows]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.archived_pages,
        queries.url_verdicts,
        queries.near_duplicate_components,
    ],
)
def test_result_matches_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = connection.sql(getattr(sql, query.__name__.upper()))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def test_personal_data_spans(spark, data_dir, docs):
    for row, doc in pair_results_with_documents(
        queries.personal_data_spans(spark, data_dir), docs
    ):
        spans = brute_force.find_plain_pii_spans(doc["text"])
        serialized, kinds = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        counts = [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        assert list(row[1:]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        ]


def test_document_shards(spark, data_dir, docs):
    rows = pair_results_with_documents(queries.document_shards(spark, data_dir), docs)
    for row, doc in rows:
        assert (row.size, row.text_crc32) == (
            len(doc["text"].encode()) + 1,
            zlib.crc32(doc["text"].encode()),
        )
        assert row.shard in range(8) and row.grown_shard in (row.shard, 8)
    assert sum(row.grown_shard == 8 for row, _ in rows) / len(rows) == pytest.approx(
        1 / 9, abs=0.03
    )


def test_quality_verdicts(spark, data_dir, docs):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    outcomes = Counter()
    for row, doc in pair_results_with_documents(
        queries.quality_verdicts(spark, data_dir), docs
    ):
        assert all(
            row[name] == count
            for name, count in brute_force.quality_counts(doc["text"]).items()
            if name in row
        )
        if not row.base_failed and doc["lang"] == "en":
            outcomes[labels.get(row.doc_id), row.kept] += 1
    assert (
        outcomes[1, False] <= 0.02 * outcomes[1, True]
        and outcomes[0, True] <= 0.1 * outcomes[0, False]
    )


def test_training_mix(spark, data_dir, docs):
    budget = 1.5 * sum(len(doc["text"].split()) for doc in docs.values())
    sampled_tokens = Counter()
    rows = queries.training_mix(spark, data_dir).collect()
    for row in rows:
        sampled_tokens[row.source, row.source_weight] += row.n_tokens
    max_doc_tokens = max(row.n_tokens for row in rows)
    assert sum(weight for _, weight in sampled_tokens) == pytest.approx(1)
    assert all(
        abs(tokens - weight * budget) <= max_doc_tokens / 2
        for (_, weight), tokens in sampled_tokens.items()
    )


def test_language_identification_accuracy_on_held_out_documents(spark, data_dir, docs):
    rows = pair_results_with_documents(
        queries.predicted_languages(spark, data_dir), docs
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row, _ in rows
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97
