"""Mix sources by temperature sampling, using only built-in DataFrame functions.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: 1 keeps the natural
distribution and 0 makes it uniform. The exponent is found by bisection. Each source then fills its share of the token
budget by sampling its documents block by block, with the block order randomised in every epoch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    CELLS_PER_PARTITION,
    find_skewed_keys,
    hash_range_bucket,
    make_temp_column_names,
    stored,
    with_running_total,
)
from orderloom.operators.joins import broadcast_if_small
from orderloom.session import shuffle_partitions

# Each pass over the sources evaluates all midpoints of the next four bisections. Five passes give 1e-6 precision.
BISECTIONS_PER_PASS = 4
SEARCH_PASSES = 5

# Split the largest source into at least this many blocks so that even a small corpus is distributed across all tasks.
MIN_BLOCKS = 1024


@dataclass(frozen=True)
class MixingConfig:
    """Source mixing parameters. The distribution is flattened until it reaches the entropy target or epoch limit.

    ``budget_share`` is the number of tokens to sample, as a multiple of the corpus size. ``target_entropy`` is a
    fraction of the uniform distribution's entropy; a corpus that already meets it keeps its natural distribution.
    ``max_epochs`` limits the number of passes over any source. ``block_tokens`` limits the mean block size.
    """

    budget_share: float = 1.0
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    block_tokens: int = 2**18
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError("budget_share must be positive and at most max_epochs")
        if not 0 <= self.target_entropy <= 1 or self.block_tokens < 1:
            raise ValueError(
                "target_entropy must lie between 0 and 1, and block_tokens must be positive"
            )


def word_count(text: str = "text") -> Column:
    """Count words separated by ASCII whitespace, as a fallback for a tokenizer's count. Null counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("bigint")


def compute_source_weights(
    sources: DataFrame, config: MixingConfig = MixingConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``quota`` (tokens to sample), given one row per source with positive ``tokens``.

    Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    num_sources, total_tokens, min_tokens = sources.agg(
        F.count("*"), F.sum("tokens"), F.min("tokens")
    ).first()
    budget = config.budget_share * (total_tokens or 0)

    def exceeds_limits(exponent: float) -> Column:
        raw_weight = F.pow("tokens", F.lit(exponent))
        entropy = F.ln(F.sum(raw_weight)) - F.sum(
            raw_weight * F.ln(raw_weight)
        ) / F.sum(raw_weight)
        required_epochs = budget * min_tokens ** (exponent - 1) / F.sum(raw_weight)
        return (entropy > config.target_entropy * math.log(num_sources)) | (
            required_epochs > config.max_epochs
        )

    low, high, steps = 0.0, 1.0, 2**BISECTIONS_PER_PASS
    for _ in range(SEARCH_PASSES if num_sources > 1 else 0):
        exponents = [low + (high - low) * step / steps for step in range(steps + 1)]
        low_index = [
            *sources.agg(*map(exceeds_limits, exponents[1:])).first(),
            False,
        ].index(False)
        if low_index == steps:
            break
        low, high = exponents[low_index], exponents[low_index + 1]
    raw_weight = F.pow("tokens", F.lit(high))
    weight = raw_weight / (sources.agg(F.sum(raw_weight)).first()[0] or 1.0)
    return sources.withColumns(
        {"exponent": F.lit(high), "weight": weight, "quota": weight * budget}
    )


def mix_sources(
    docs: DataFrame,
    config: MixingConfig = MixingConfig(),
    key: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
    annotate: bool = True,
) -> DataFrame:
    """Return one row per sampled document and epoch. ``tokens`` is the document size (default: words in ``text``).

    Each source meets its quota to within half a document, and documents are sampled without replacement per epoch.
    With ``annotate``, ``epoch``, ``position``, ``source_weight`` and ``exponent`` are added. ``position`` is the
    fraction of the source's quota consumed before the row, so sorting by it interleaves sources by their weights.

    Documents are shuffled once, by source and block, so a skewed source is distributed across all tasks. Null is
    treated as a separate source. Documents without tokens are dropped. Duplicate rows count as separate documents;
    rows with the same key, including null, share a block, which is split across tasks if skewed. Long texts are not
    truncated, and an empty input gives an empty result. Existing columns are preserved unless an output column has
    the same name.
    """
    temp_cols = make_temp_column_names(
        docs, "origin", "draw", "size", "block", "visit", "offset"
    )
    source_col, hash_col, size_col, block_col, plan_col, offset_col = temp_cols
    prepared_df = docs.withColumns(
        {
            source_col: F.struct(source),
            hash_col: F.xxhash64(F.lit(config.seed), key),
            size_col: F.greatest(
                word_count() if tokens is None else tokens, F.lit(0)
            ).cast("bigint"),
        }
    )
    token_counts_df = stored(
        prepared_df.select(source_col, hash_col, size_col), "token-ledger"
    )
    sources_df = stored(
        token_counts_df.groupBy(source_col)
        .agg(F.sum(size_col).alias("tokens"))
        .filter("tokens > 0"),
        "source-tokens",
    )
    max_source_tokens = sources_df.agg(F.max("tokens")).first()[0] or 0
    block_id = F.pmod(
        hash_col,
        F.lit(max(MIN_BLOCKS, math.ceil(max_source_tokens / config.block_tokens))),
    )
    grouped_by_block = token_counts_df.groupBy(source_col, block_id.alias(block_col))
    blocks_df = stored(
        grouped_by_block.agg(
            F.sum(size_col).alias("block_tokens"), F.count("*").alias("rows")
        ),
        "blocks",
    )
    weighted_df = blocks_df.filter("block_tokens > 0").join(
        broadcast_if_small(compute_source_weights(sources_df, config)), source_col
    )
    plan_df = _plan_block_epochs(
        weighted_df, source_col, block_col, config.seed
    ).withColumnRenamed("visits", plan_col)

    sampled_df = _join_block_epochs(
        prepared_df.withColumn(block_col, block_id),
        blocks_df,
        plan_df,
        [source_col, block_col],
        hash_col,
        size_col,
        offset_col,
    )
    plan = F.col(plan_col)
    consumed_tokens = plan.spent + F.col(offset_col)
    sampled_df = sampled_df.withColumn(plan_col, F.explode(plan_col)).filter(
        (F.col(size_col) > 0) & (consumed_tokens + F.col(size_col) / 2 <= plan.quota)
    )
    metadata_columns = dict(
        epoch=plan.epoch,
        position=consumed_tokens / plan.quota,
        source_weight=plan.weight,
        exponent=plan.exponent,
    )
    return (sampled_df.withColumns(metadata_columns) if annotate else sampled_df).drop(
        *temp_cols
    )


def _join_block_epochs(
    docs: DataFrame,
    blocks_df: DataFrame,
    plan_df: DataFrame,
    join_keys: list[str],
    hash_col: str,
    size_col: str,
    offset_col: str,
) -> DataFrame:
    """Join documents to their block's epoch plan and add ``offset_col``, their token offset within the block."""
    preceding_rows = (
        Window.partitionBy(join_keys)
        .orderBy(hash_col, size_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    skewed_keys_df = find_skewed_keys(blocks_df, *join_keys)
    non_skewed_df = (
        docs if skewed_keys_df is None else docs.join(skewed_keys_df, join_keys, "anti")
    )
    joined_df = non_skewed_df.join(plan_df, join_keys).withColumn(
        offset_col, F.zeroifnull(F.sum(size_col).over(preceding_rows))
    )
    if skewed_keys_df is None:
        return joined_df
    skewed_df = docs.join(
        broadcast_if_small(plan_df.join(skewed_keys_df, join_keys)), join_keys
    )
    return joined_df.union(
        with_running_total(
            skewed_df,
            offset_col,
            F.col(size_col),
            join_keys,
            F.lit(0),
            [hash_col, size_col],
        )
    )


def _plan_block_epochs(
    blocks_df: DataFrame, source_col: str, block_col: str, seed: int
) -> DataFrame:
    """Return the epochs in which each block is sampled, with the tokens its source has consumed up to that point."""
    last_epoch = F.floor(F.col("quota") / F.col("tokens")).cast("int")
    epochs_df = blocks_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_key = F.xxhash64(F.lit(seed), source_col, "epoch", block_col)
    bucket = hash_range_bucket(
        sort_key, CELLS_PER_PARTITION * shuffle_partitions(blocks_df.sparkSession)
    )
    permuted_df = with_running_total(
        epochs_df,
        "spent",
        F.col("block_tokens"),
        [source_col, "epoch"],
        bucket,
        [sort_key, block_col],
    )
    within_quota_df = permuted_df.withColumn(
        "spent", F.col("spent") + F.col("epoch") * F.col("tokens")
    ).filter("spent < quota")
    plan_entry = F.struct("epoch", "spent", "quota", "weight", "exponent")
    return within_quota_df.groupBy(source_col, block_col).agg(
        F.collect_list(plan_entry).alias("visits")
    )
