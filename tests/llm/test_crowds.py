"""Data skew tests: rows sharing a hash or turn number are distributed across tasks without changing the results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderloom.llm import frames
from orderloom.llm.mixing import MixingConfig, mix_sources
from orderloom.llm.preferences import SIDES, format_preferences
from orderloom.llm.sharding import assign_shards
from tests.llm.corpus import with_colliding_columns
from tests.support import (
    assert_recovers_from_shuffle_loss,
    assert_same_rows,
    get_physical_plan,
)

NUM_ROWS = 4000


@pytest.fixture
def docs(spark, spread_out):
    """Create skewed documents: half have a null id, and nearly all of those are exact duplicates."""
    columns = [
        "IF(id % 2 = 0, NULL, id) AS doc_id",
        "IF(id % 10 = 1, 'rare', NULL) AS source",
    ]
    return spark.range(0, NUM_ROWS, 1, 4).selectExpr(
        *columns, "IF(id % 50 = 0, id % 7, 3) AS n"
    )


@pytest.fixture
def turns(spark, spread_out):
    """Create a synthetic conversation with only two distinct turn numbers and sides that diverge partway through."""
    sides = spark.range(NUM_ROWS // 2).withColumn("side", F.explode(F.lit(list(SIDES))))
    text_expr = "concat(lpad(id, 5, '0'), IF(id = 1001, side, '')) AS text"
    return sides.selectExpr(
        "1 AS conv_id", "side", "id % 2 AS turn", "'assistant' AS role", text_expr
    )


def sharded(docs):
    return assign_shards(docs, [1, 1])


def mixed(docs):
    return mix_sources(docs, MixingConfig(budget_share=1.5), tokens=F.col("n"))


def collect_with_max_partition_share(df):
    rows = df.select("*", F.spark_partition_id()).collect()
    return [row[:-1] for row in rows], max(
        Counter(row[-1] for row in rows).values()
    ) / len(rows)


@pytest.mark.parametrize("operator", [sharded, mixed])
def test_distributes_duplicate_rows_across_partitions(docs, monkeypatch, operator):
    expected, baseline_max_share = collect_with_max_partition_share(
        operator(with_colliding_columns(docs, "rows", "_tie"))
    )
    monkeypatch.setattr(frames, "MIN_CROWD_ROWS", 1)
    result = operator(with_colliding_columns(docs, "rows", "_tie"))
    rows, max_share = collect_with_max_partition_share(result)
    assert_same_rows(rows, expected)
    assert (
        max_share < 0.35 < 0.4 < baseline_max_share
        and "Python" not in get_physical_plan(result)
    )


def test_skew_splitting_preserves_order_with_duplicate_turn_numbers(turns, monkeypatch):
    expected = format_preferences(turns, segment_turns=64).collect()
    assert sum(row.prompt_turns for row in expected) == 1500
    monkeypatch.setattr(frames, "MIN_CROWD_ROWS", 1)
    assert_same_rows(format_preferences(turns, segment_turns=64), expected)


def test_skew_splitting_recovers_from_shuffle_loss(spark, docs, monkeypatch):
    monkeypatch.setattr(frames, "MIN_CROWD_ROWS", 1)
    assert_recovers_from_shuffle_loss(spark, lambda: sharded(docs))
