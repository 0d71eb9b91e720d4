"""Format chosen/rejected conversation pairs for preference training, using only DataFrame functions.

The longest common prefix of turns is rendered once as the prompt. The remaining turns on each side form its
completion, with a loss mask marking the characters to train on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import with_running_total
from orderloom.operators.joins import broadcast_if_small, join_per_key

SIDES = ("chosen", "rejected")
SEGMENT_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + separator + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def head(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn.role, F.lit(self.separator))

    def render(self, turns: Column) -> Column:
        return F.array_join(
            F.transform(
                turns, lambda t: F.concat(self.head(t), t.text, F.lit(self.closing))
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: rendered spans covering the text and closing token of each ``trained_role`` turn."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.offset + F.length(self.head(turn))
            end = start + F.length(turn.text) + len(self.closing)
            extended = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role == self.trained_role, extended).otherwise(
                acc.spans
            )
            return F.struct(end.alias("offset"), spans.alias("spans"))

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        return F.aggregate(
            turns,
            F.struct(F.lit(0).alias("offset"), empty_spans.alias("spans")),
            accumulate_spans,
        ).spans


def format_preferences(
    turns: DataFrame,
    key: str = "conv_id",
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build one row per pair from rows with ``key``, ``side`` (chosen or rejected), ``turn``, ``role`` and ``text``.

    Returns ``key``, ``segment``, ``prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected``,
    ``rejected_mask`` and ``trainable``. Each mask lists code point spans of its completion, with exclusive ends; the
    prompt is never trained on. ``trainable`` is true when both masks are non-empty.

    A pair with more than ``segment_turns`` turns on either side is split across several rows, so it is never collected
    in a single task. Concatenating segments 0, 1, ... reconstructs the full strings.

    Each side is sorted by ``turn`` (nulls first), role and text. Sides are compared by position, so their turn numbers
    may differ. Rows are deduplicated. A null text becomes an empty string, a null role becomes the template's unknown
    role, and null keys form their own pair. Identical sides have empty completions, and a missing side is treated as an
    empty conversation; neither case is trainable. Rows with any other side and extra columns are ignored. Long texts
    are not truncated, and empty input gives empty output.
    """
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    turns = turns.filter(F.col("side").isin(*SIDES)).select(
        F.struct(F.col(key).alias("id")).alias("pair"),
        "side",
        "turn",
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    turn_counts = turns.groupBy("pair").agg(
        F.greatest(*[F.count_if(F.col("side") == side) for side in SIDES]).alias(
            "turns"
        )
    )
    long_pairs = broadcast_if_small(
        turn_counts.filter(F.col("turns") > segment_turns).select("pair")
    )
    segments = _collect_turns(
        turns.join(long_pairs, "pair", "anti").withColumn(
            "segment", F.lit(0).cast("bigint")
        )
    )
    if not long_pairs.isEmpty():
        segments = segments.unionByName(
            _collect_multi_segment_turns(
                turns.join(long_pairs, "pair", "semi"), segment_turns
            )
        )

    columns = {"prompt": template.render(F.slice("chosen", 1, "prompt_turns"))}
    for side in SIDES:
        completion = F.slice(side, F.col("prompt_turns") + 1, F.size(side))
        columns |= {
            side: template.render(completion),
            f"{side}_mask": template.mask(completion),
        }
    rendered = [value.alias(name) for name, value in columns.items()]
    pairs = segments.select(
        F.col("pair.id").alias(key), "segment", "prompt_turns", *rendered
    )
    return pairs.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each segment's turns into one array per side and compute the length of their common prefix."""
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text", "side")))
    segments = turns.groupBy("pair", "segment").agg(sorted_turns.alias("turns"))

    def select_side(side: str) -> Column:
        side_turns = F.filter("turns", lambda turn: turn.side == side)
        return F.transform(
            side_turns, lambda turn: turn.dropFields("turn", "side")
        ).alias(side)

    turn_matches = F.array_append(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)), False
    )
    sides = segments.select("pair", "segment", *map(select_side, SIDES))
    return sides.withColumn(
        "prompt_turns", (F.array_position(turn_matches, False) - 1).cast("int")
    )


def _collect_multi_segment_turns(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long pairs into segments and apply ``_collect_turns``. The prompt ends where the sides first diverge."""
    bucket = F.floor(F.col("turn") / segment_turns)
    order_by = ["turn", "role", "text"]
    indexed = with_running_total(
        turns.distinct(), "place", F.lit(1), ["pair", "side"], bucket, order_by
    )
    segments = _collect_turns(
        indexed.withColumn("segment", F.floor(F.col("place") / segment_turns))
    )
    divergences = (
        segments.filter(F.col("prompt_turns") < segment_turns)
        .groupBy("pair")
        .agg(F.min("segment").alias("fork"))
    )
    prompt_turns = F.when(F.col("segment") > F.col("fork"), 0).otherwise(
        F.col("prompt_turns")
    )
    return (
        join_per_key(segments, divergences, ["pair"], "left")
        .withColumn("prompt_turns", prompt_turns)
        .drop("fork")
    )
