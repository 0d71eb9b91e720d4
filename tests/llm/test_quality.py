import math
import random

import pytest
from pyspark.sql import functions as F

from orderloom.llm import quality
from orderloom.llm.binomial import binomial_upper_bound
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)
from tests.support import get_physical_plan, collect_rows, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    return sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(events + 1)
    )


@pytest.mark.parametrize(
    ("events", "trials"), [(0, 1), (0, 59), (3, 100), (99, 100), (400, 1000)]
)
def test_binomial_cdf_at_upper_bound_equals_significance_level(events, trials):
    assert binomial_cdf(
        events, trials, binomial_upper_bound(events, trials, 0.01)
    ) == pytest.approx(0.01, rel=1e-6)


def test_upper_bound_is_one_with_no_trials_or_when_events_equal_trials():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(4, 4, 0.05) == 1


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(["a ", "b ", "A", "é", "\n", "\r\n", "#", "|\t"], k=n))
        for n in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b", "a b", prose(1, 40_000) + " " + prose(1, 30_000)]
    metrics = (
        quality.measure(documents(spark, texts))
        .orderBy("doc_id")
        .select(*quality.COUNT_COLUMNS)
    )
    assert [row.asDict() for row in metrics.collect()] == list(
        map(brute_force.quality_counts, texts)
    )


def test_base_rules_apply_at_exact_thresholds_without_labels(spark):
    at_limit, over_limit = (
        " ".join([prose(1, n), prose(2, 100 - 2 * n), prose(1, n)]) for n in (25, 26)
    )
    metrics = quality.measure(
        documents(spark, [prose(1, 49), prose(1, 50), at_limit, over_limit, None])
    )
    metrics = metrics.withColumn("lang", F.lit("en"))
    result = quality.apply_quality_rules(
        metrics, quality.calibrate(metrics, table(spark, LABELS_SCHEMA, []))
    ).orderBy("doc_id")
    assert collect_rows(result, "base_failed", "kept") == [
        (fails, not fails) for fails in (True, False, False, True, True)
    ]


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    """Symbols indicate low quality in prose but not in code. The tiny stratum has too few labels to set a cutoff."""
    doc_id = F.col("id")
    noise = F.pmod(F.xxhash64("id"), F.lit(100))
    stratum = (
        F.when(doc_id < 60, "tiny")
        .when(doc_id < 400, "code")
        .when(doc_id < 20_000, "prose")
    )
    is_good = doc_id % 3 > 0
    metrics = spark.range(30_000).select(
        doc_id.alias("doc_id"),
        stratum.alias("lang"),
        is_good.cast("int").alias("quality"),
        F.xxhash64(F.lit("text"), "id").alias("text_hash"),
        (noise + F.when(~is_good | (stratum == "code"), 98).otherwise(0)).alias(
            "n_symbols"
        ),
    )
    constants = {
        "n_words": 200,
        "word_chars": 1000,
        "n_lines": 5,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_capitals": 9,
    }
    metrics = metrics.withColumns(
        {name: F.lit(value) for name, value in constants.items()}
    )
    calibration = quality.calibrate(
        metrics, metrics.filter("doc_id % 2 = 0").select("doc_id", "quality")
    )
    by_stratum = {row.stratum: row for row in calibration.collect()}
    assert {name: list(row.cutoffs) for name, row in by_stratum.items()} == {
        "tiny": [],
        "code": [],
        "prose": ["symbols"],
        None: ["symbols"],
    }
    prose_row = by_stratum["prose"]
    assert (
        prose_row.risk_bound
        == binomial_upper_bound(
            prose_row.good_rejected, prose_row.n_good, (1 - 0.95) / 4
        )
        <= 0.05
    )

    held_out = quality.apply_quality_rules(metrics, calibration).filter(
        "doc_id % 2 = 1"
    )
    rates_df = held_out.groupBy("lang", "quality").agg(
        F.avg((~F.col("kept")).cast("int"))
    )
    rejection_rates = {(lang, label): rate for lang, label, rate in rates_df.collect()}
    assert (
        all(rejection_rates[lang, 1] <= 0.05 for lang in by_stratum)
        and min(rejection_rates["prose", 0], rejection_rates[None, 0]) > 0.95
    )


def test_drops_low_quality_documents_and_preserves_clean_rows(spark):
    texts = [
        prose(n, 60) if n % 4 else prose(n, 60).replace(" ", "## ") for n in range(400)
    ]
    rows = [(n, text, "en") for n, text in enumerate(texts)] + [
        (None, texts[1], None),
        (1, texts[1], "en"),
    ]
    docs = with_colliding_columns(
        table(
            spark, DOCUMENTS_SCHEMA, rows + [(999, text) for text in EDGE_CASE_TEXTS]
        ),
        "kept",
        "n_words",
    )
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (1, 0),
        (1, 1),
        (2, None),
        (None, 0),
        (5000, 1),
    ]
    result = quality.drop_low_quality(docs, table(spark, LABELS_SCHEMA, labels))
    result_rows = result.collect()
    assert sorted(row.doc_id or 0 for row in result_rows) == [
        0,
        1,
        *(n for n in range(400) if n % 4),
    ]
    assert (
        result.columns == docs.columns
        and get_physical_plan(result).count("by_slice(") == 1
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert_colliding_columns_preserved(result_rows, "kept", "n_words")


def test_calibration_counts_duplicate_texts_once(spark):
    rows = [(n, prose(n % 6, 60), "en") for n in range(600)]
    metrics = quality.measure(table(spark, DOCUMENTS_SCHEMA, rows))
    (row,) = quality.calibrate(
        metrics, table(spark, LABELS_SCHEMA, [(n, 1) for n in range(600)])
    ).collect()
    assert row.n_good <= 6


def test_empty_input(spark):
    assert (
        quality.drop_low_quality(
            table(spark, DOCUMENTS_SCHEMA, []), table(spark, LABELS_SCHEMA, [(1, 1)])
        ).collect()
        == []
    )
