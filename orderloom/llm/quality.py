"""Document quality filters with a statistical guarantee on the false rejection rate.

``measure`` computes the metrics that the rules use. Two fixed base rules reject very short and very repetitive texts.
The other cutoffs are learned from labels, then tested (Angelopoulos et al., "Learn then Test", 2021):

1. A third of the labelled texts is used to fit a sequence of candidate cutoff sets, from lenient to strict.
2. The rest is the holdout. Per stratum, each candidate gets an exact binomial bound on the fraction of good documents
   rejected by its rules combined. Candidates are certified in order until one fails.
3. The significance level is split across the strata (Bonferroni); fixed-sequence testing needs no further correction.

With probability ``confidence``, simultaneously in all strata, the learned rules reject at most ``max_false_rejection``
of the good documents that pass the base rules, provided that the labelled texts are a random sample of their stratum.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.binomial import binomial_upper_bound
from orderloom.llm.frames import make_temp_column_names, with_fields
from orderloom.llm.words import (
    WHITESPACE_TOKEN_PATTERN,
    factorize_rows,
    split_words,
    make_text_udf,
    encode_utf8,
)
from orderloom.operators.joins import (
    broadcast_if_small,
    join_per_key,
    estimate_total_bytes,
)
from orderloom.session import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
)

# Each learned rule caps a ratio between 0 and 1: one count divided by another, or 1 minus that for long words.
RULES = {
    "symbols": lambda counts: F.try_divide(counts.n_symbols, counts.word_chars),
    "capitals": lambda counts: F.try_divide(counts.n_capitals, counts.word_chars),
    "repeated_lines": lambda counts: F.try_divide(counts.n_dup_lines, counts.n_lines),
    "repeated_words": lambda counts: F.try_divide(
        counts.n_repeat_words, counts.n_words
    ),
    "short_words": lambda counts: F.try_divide(counts.n_words, counts.word_chars),
    "long_words": lambda counts: 1 - F.try_divide(counts.n_words, counts.word_chars),
}

# Cutoffs are multiples of 1 / CUTOFF_GRID_SIZE.
CUTOFF_GRID_SIZE = 1000

# One cost per candidate cutoff set: how many bad documents a rule must reject to offset one false rejection.
FALSE_REJECTION_COSTS = (1024, 64, 8, 1)

# Broadcast label keys up to this total size, so that calibration computes metrics only for labelled documents.
MAX_LABEL_KEY_BYTES = 32 * 2**20


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` and ``text_hash``, computed on the full text. All counts are 0 for null and empty texts.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank lines are counted,
    and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts the words in repeated trigrams.
    """
    return with_fields(docs, _compute_text_metrics(text))


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select certified cutoffs for each stratum from ``labels`` (``key``, and ``quality``: 1 is good, 0 is bad).

    Returns one row per stratum with the holdout's ``n_good`` and ``n_bad``, plus the ``cutoffs``, ``good_rejected``,
    ``bad_rejected`` and ``risk_bound`` of the certified candidate with the fewest errors. If there are too few labels
    to certify any candidate, ``cutoffs`` is empty and rejects nothing. Null is its own stratum. Texts are deduplicated,
    as copies are not independent samples. Null labels are ignored, and a text with conflicting labels counts as good.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    counts = F.struct(*COUNT_COLUMNS)
    labels_by_key = labels.filter(F.col("quality").isin(0, 1)).groupBy(
        F.col(key).alias("key")
    )
    labels_by_key = labels_by_key.agg((F.max("quality") == 1).alias("good"))
    keyed_metrics = metrics.select(
        F.col(key).alias("key"),
        F.col(stratum).alias("stratum"),
        "text_hash",
        *COUNT_COLUMNS,
    )
    texts = join_per_key(
        keyed_metrics.dropna(subset="key"), labels_by_key, ["key"]
    ).groupBy("stratum", "text_hash", *COUNT_COLUMNS)
    examples = checkpoint(texts.agg(F.max("good").alias("good"))).filter(
        ~_fails_base_rules(counts)
    )

    is_train = F.pmod("text_hash", F.lit(3)) == 0
    candidates = _propose_cutoffs(examples.filter(is_train))
    is_good = F.col("good")
    rejection_flags = [
        F.size(_find_violated_rules(counts, _cutoffs_to_map(cutoffs))) > 0
        for cutoffs in candidates
    ]
    holdout = examples.filter(~is_train).groupBy("stratum")
    holdout_counts = checkpoint(
        holdout.agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(~is_good).alias("n_bad"),
            F.array(
                [F.count_if(is_good & is_rejected) for is_rejected in rejection_flags]
            ).alias("good_rejected"),
            F.array(
                [F.count_if(~is_good & is_rejected) for is_rejected in rejection_flags]
            ).alias("bad_rejected"),
        )
    )
    alpha = (1 - confidence) / max(1, holdout_counts.count())
    certify_udf = F.udf(
        lambda n_good, good_rejected, bad_rejected: _select_certified_cutoffs(
            candidates, n_good, good_rejected, bad_rejected, max_false_rejection, alpha
        ),
        "cutoffs map<string, double>, good_rejected bigint, bad_rejected bigint, risk_bound double",
        useArrow=True,
    )
    return checkpoint(
        with_fields(
            holdout_counts, certify_udf("n_good", "good_rejected", "bad_rejected")
        )
    )


def apply_quality_rules(
    metrics: DataFrame, calibration: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` (the violated learned rules) and ``kept`` to every row of ``metrics``.

    A ratio equal to its cutoff passes. Only the base rules apply to strata missing from the calibration.
    """
    (cutoffs_col,) = make_temp_column_names(metrics, "cutoffs")
    joined = _with_cutoffs(metrics, cutoffs_col, calibration, stratum)
    return with_fields(
        joined, _build_verdict(F.struct(*COUNT_COLUMNS), F.col(cutoffs_col))
    ).drop(cutoffs_col)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
    **risk_params: float,
) -> DataFrame:
    """Calibrate on the labelled rows of ``docs`` and return all rows that pass, unchanged. No text is shuffled.

    Null and empty texts are dropped, duplicate rows get the same verdict, and without labels only the base rules apply.
    Long texts are not truncated, empty input gives empty output, and all columns are preserved regardless of name.
    """
    labelled = docs
    if labels.agg(estimate_total_bytes(key)).first()[0] <= MAX_LABEL_KEY_BYTES:
        labelled = docs.join(F.broadcast(labels.select(key)), key, "semi")
    calibration = calibrate(
        measure(labelled, text), labels, key, stratum, **risk_params
    )
    counts_col, cutoffs_col = make_temp_column_names(docs, "counts", "cutoffs")
    joined = _with_cutoffs(
        docs.withColumn(counts_col, _compute_text_metrics(text)),
        cutoffs_col,
        calibration,
        stratum,
    )
    return joined.filter(
        _build_verdict(F.col(counts_col), F.col(cutoffs_col)).kept
    ).drop(counts_col, cutoffs_col)


def _compute_text_metrics(text: str) -> Column:
    counts = make_text_udf(
        _count, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )(text)
    return counts.withField("text_hash", F.xxhash64(text))


def _count(texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN, lower=False)
    starts, ngrams = words.windows(REPEAT_WINDOW)
    ngram_ids, _ = factorize_rows(words.text[starts], ngrams)
    repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.ids), np.bool_)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True

    ignored_bytes = string.whitespace.encode() + bytes(
        range(0x80, 0xC0)
    )  # Whitespace and UTF-8 continuation bytes
    capitals = string.ascii_uppercase.encode()
    other_counts = np.zeros((len(texts), len(COUNT_COLUMNS) - 2), np.int64)
    for row, text in enumerate(encode_utf8(texts)):
        lines = [line for line in text.split(b"\n") if line.strip()]
        char_counts = (
            len(text) - len(text.translate(None, charset))
            for charset in (SYMBOLS, capitals)
        )
        other_counts[row] = (
            len(text.translate(None, ignored_bytes)),
            *char_counts,
            len(lines),
            len(lines) - len(set(lines)),
        )
    return pa.StructArray.from_arrays(
        [words.counts, words.count_per_text(is_repeated), *other_counts.T],
        COUNT_COLUMNS,
    )


def _fails_base_rules(counts: Column) -> Column:
    return (counts.n_words < MIN_WORDS) | (
        100 * counts.n_repeat_words > MAX_REPEAT_PERCENT * counts.n_words
    )


def _find_violated_rules(counts: Column, cutoffs: Column) -> Column:
    return F.array_compact(
        F.array(
            [
                F.when(ratio_fn(counts) > cutoffs[rule], rule)
                for rule, ratio_fn in RULES.items()
            ]
        )
    )


def _build_verdict(counts: Column, cutoffs: Column) -> Column:
    base_failed = _fails_base_rules(counts)
    violations = _find_violated_rules(counts, cutoffs)
    # Avoid a conjunction: Spark would split it into two filters and recompute the text metrics for each.
    passed = base_failed.cast("int") + F.size(violations) == 0
    return F.struct(
        base_failed.alias("base_failed"),
        violations.alias("broken_rules"),
        passed.alias("kept"),
    )


def _cutoffs_to_map(cutoffs: dict[str, float]) -> Column:
    return F.create_map(
        [F.lit(part) for entry in cutoffs.items() for part in entry]
    ).cast("map<string, double>")


def _with_cutoffs(
    df: DataFrame, cutoffs_col: str, calibration: DataFrame, stratum: str
) -> DataFrame:
    (join_key,) = make_temp_column_names(df, "stratum")
    cutoffs = broadcast_if_small(
        calibration.select(
            F.col("stratum").alias(join_key), F.col("cutoffs").alias(cutoffs_col)
        )
    )
    return df.join(cutoffs, F.col(stratum).eqNullSafe(F.col(join_key)), "left").drop(
        join_key
    )


def _propose_cutoffs(examples: DataFrame) -> list[dict[str, float]]:
    """Fit each candidate by greedily adding the rule and cutoff with the highest gain on the examples it still accepts.

    This skips rules that are redundant with those already selected. Only fixed-size histograms are collected.
    """
    counts = F.struct(*COUNT_COLUMNS)
    bins = F.array(
        [F.ceil(ratio_fn(counts) * CUTOFF_GRID_SIZE) for ratio_fn in RULES.values()]
    )
    candidates: list[dict[str, float]] = [{} for _ in FALSE_REJECTION_COSTS]
    for _ in RULES:
        accepted_by = [
            F.when(
                F.size(_find_violated_rules(counts, _cutoffs_to_map(cutoffs))) == 0, i
            )
            for i, cutoffs in enumerate(candidates)
        ]
        remaining = examples.withColumn(
            "rung", F.explode(F.array_compact(F.array(accepted_by)))
        )
        bin_counts = (
            remaining.select("rung", "good", F.posexplode(bins))
            .groupBy("rung", "good", "pos", "col")
            .count()
        )
        histograms = np.zeros(
            (len(FALSE_REJECTION_COSTS), 2, len(RULES), CUTOFF_GRID_SIZE + 1), np.int64
        )
        for i, is_good, rule_index, bin_index, count in bin_counts.collect():
            histograms[i, int(is_good), rule_index, bin_index] = count
        bad_rejected, good_rejected = np.moveaxis(
            histograms.sum(axis=3, keepdims=True) - histograms.cumsum(axis=3), 1, 0
        )
        # Add a pseudocount of one false rejection, so that a few bad outliers do not justify a rule.
        gains = bad_rejected - np.reshape(FALSE_REJECTION_COSTS, (-1, 1, 1)) * (
            good_rejected + 1
        )
        if gains.max() <= 0:
            break
        for cutoffs, gain in zip(candidates, gains):
            if gain.max() > 0:
                rule_index = gain.max(axis=1).argmax()
                best_bins = np.flatnonzero(gain[rule_index] == gain.max())
                cutoffs[list(RULES)[rule_index]] = (
                    int(best_bins[len(best_bins) // 2]) / CUTOFF_GRID_SIZE
                )  # The middle bin leaves a margin on both sides
    return candidates


def _select_certified_cutoffs(
    candidates: Sequence[dict],
    n_good: int,
    good_rejected: Sequence[int],
    bad_rejected: Sequence[int],
    max_risk: float,
    alpha: float,
) -> dict:
    certified = [
        {"cutoffs": {}, "good_rejected": 0, "bad_rejected": 0, "risk_bound": 0.0}
    ]
    for cutoffs, n_good_rejected, n_bad_rejected in zip(
        candidates, map(int, good_rejected), map(int, bad_rejected)
    ):
        bound = binomial_upper_bound(n_good_rejected, n_good, alpha)
        if bound > max_risk:
            break
        certified.append(
            {
                "cutoffs": cutoffs,
                "good_rejected": n_good_rejected,
                "bad_rejected": n_bad_rejected,
                "risk_bound": bound,
            }
        )
    return max(
        certified,
        key=lambda candidate: candidate["bad_rejected"] - candidate["good_rejected"],
    )
