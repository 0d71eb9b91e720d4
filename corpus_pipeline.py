"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's output, materialized as Parquet. Every stage except the last preserves its input
columns, including any extra ones. All stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.frames import stored
from orderloom.llm.mixing import MixingConfig, mix_sources
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.queries import SHARD_WEIGHTS
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.llm.tables import read_table
from orderloom.session import build_session

# Use one epoch to avoid reintroducing duplicates. Sources are rebalanced by dropping 20% of the tokens.
MIXING_CONFIG = MixingConfig(budget_share=0.8, target_entropy=0.99, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules calibrated on ``labels``, including null and empty texts."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark``. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill the token budget by temperature sampling across sources.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mix_sources(docs, MIXING_CONFIG, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns. Rows with the same id go to the same shard."""
    return assign_shards(docs, SHARD_WEIGHTS, order_by=["doc_id"])


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.output)
