import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm.mixing import MixingConfig, mix_sources, compute_source_weights
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_preserved,
    with_colliding_columns,
)
from tests.support import assert_same_rows, get_physical_plan, settings, table

TOKENS_BY_SOURCE = {"web": 9000, "books": 900, "code": 90, None: 10}


def collect_source_weights(spark, **config_kwargs):
    sources = table(spark, "source string, tokens bigint", TOKENS_BY_SOURCE.items())
    return {
        row.source: row
        for row in compute_source_weights(
            sources, MixingConfig(**config_kwargs)
        ).collect()
    }


def normalized_entropy(rows):
    return -sum(row.weight * math.log(row.weight) for row in rows.values()) / math.log(
        len(rows)
    )


def test_exponent_achieves_target_entropy(spark):
    rows = collect_source_weights(spark, target_entropy=0.8, max_epochs=1000)
    powers = {
        source: tokens ** rows[source].exponent
        for source, tokens in TOKENS_BY_SOURCE.items()
    }
    assert all(
        rows[source].weight == pytest.approx(powers[source] / sum(powers.values()))
        for source in TOKENS_BY_SOURCE
    )
    assert normalized_entropy(rows) == pytest.approx(0.8, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = collect_source_weights(spark, budget_share=2, target_entropy=1, max_epochs=5)
    assert (
        4.999 < max(row.quota / row.tokens for row in rows.values()) <= 5
        and normalized_entropy(rows) < 0.5
    )


def test_proportions_are_unchanged_when_target_entropy_is_already_met(spark):
    rows = collect_source_weights(spark, target_entropy=0.1)
    assert {source: row.quota for source, row in rows.items()} == pytest.approx(
        TOKENS_BY_SOURCE
    )


def test_quotas_are_met_with_reshuffled_epochs_regardless_of_partitioning(
    spark, spread_out
):
    source = F.when(F.col("id") < 2400, "hot").when(F.col("id") < 2850, "middling")
    docs = (
        spark.range(3000)
        .select("id", source, F.col("id") % 9 + 1)
        .toDF("doc_id", "source", "n")
    )
    config = MixingConfig(target_entropy=0.95, max_epochs=10, block_tokens=200)
    result = mix_sources(docs, config, tokens=F.col("n"))
    mixed = sorted(result.collect(), key=lambda row: row.position)
    assert "Python" not in get_physical_plan(result)
    for name, num_docs in {"hot": 2400, "middling": 450, None: 150}.items():
        rows = [row for row in mixed if row.source == name]
        quota, counts = rows[0].source_weight * sum(
            n % 9 + 1 for n in range(3000)
        ), Counter(row.doc_id for row in rows)
        assert abs(sum(row.n for row in rows) - quota) <= 4.5
        assert [row.position * quota for row in rows[1:]] == pytest.approx(
            [r.position * quota + r.n for r in rows[:-1]]
        )
        assert (
            max(counts.values())
            - (min(counts.values()) if len(counts) == num_docs else 0)
            <= 1
        )
        assert (len(rows) < num_docs) == (name == "hot")
    first, second = (
        [row.doc_id for row in mixed if row.source is None and row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first != second and sorted(first) == sorted(second)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            mix_sources(docs.repartition(5), config, tokens=F.col("n")), mixed
        )


def test_handles_edge_case_rows_and_preserves_input_columns(spark):
    expected = [
        (None, "a b", None, None),
        (None, "c", None, None),
        (1, "a " * 200_000, None, "s"),
    ]
    expected += [(2, "d", "en", "s")] * 2
    empty_docs = [(3, None, None, "s"), (4, " \n", None, "silent")]
    docs = with_colliding_columns(
        table(spark, DOCUMENTS_SCHEMA, expected + empty_docs), "epoch", "position"
    )
    mixed = mix_sources(docs, MixingConfig(max_epochs=1), annotate=False)
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert_same_rows([row[:4] for row in rows], expected)
    assert_colliding_columns_preserved(rows, "epoch", "position")


def test_accepts_empty_input_and_rejects_budget_above_max_epochs(spark):
    assert mix_sources(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
    with pytest.raises(ValueError):
        MixingConfig(budget_share=2, max_epochs=1)
