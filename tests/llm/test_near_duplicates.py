import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm import near_duplicates
from orderloom.llm.components import connected_components
from orderloom.llm.minhash import (
    HASH_SPACE_SIZE,
    SimilarityConfig,
    hash_shingles,
    compute_signatures,
)
from orderloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    edited,
    prose,
    with_colliding_columns,
)
from tests.support import assert_same_rows, collect_rows, table


def test_signature_values_are_minima_under_circular_shifts_of_one_permutation():
    initial_perm, circulant_perm = SimilarityConfig().permutations()
    hashes, sizes = hash_shingles(pa.array([prose(1, 600)]), 5)
    (signature,) = compute_signatures(hashes, sizes, initial_perm, circulant_perm)
    assert (
        np.array_equal(np.sort(initial_perm), np.arange(HASH_SPACE_SIZE))
        and len(set(circulant_perm)) == HASH_SPACE_SIZE
    )
    for shift in (0, 1, 100, len(signature) - 1):
        assert (
            signature[shift]
            == np.roll(circulant_perm[:HASH_SPACE_SIZE], -shift)[
                initial_perm[hashes % HASH_SPACE_SIZE]
            ].min()
        )


def test_signature_and_band_collision_rates_match_jaccard_similarity():
    texts = [text for seed in range(300) for text in (prose(seed, 64), prose(seed, 49))]
    signatures = compute_signatures(
        *hash_shingles(pa.array(texts), 5), *SimilarityConfig().permutations()
    )
    matches = (signatures[::2] == signatures[1::2]).reshape(300, -1, 5)
    assert (
        matches.mean() == pytest.approx(0.75, abs=0.01)
        and matches.all(axis=2).any(axis=1).all()
    )
    assert matches.all(axis=2).mean() == pytest.approx(0.75**5, abs=0.02)


def test_similarity_is_exact_at_the_threshold(spark):
    pairs = [
        (prose(1, 104), prose(1, 79)),
        (prose(1, 104), prose(1, 78)),
        ("A  b", "a\nB"),
        ("É", "é"),
        ("", None),
    ]
    texts = table(spark, "a string, b string", pairs)
    assert collect_rows(
        texts.select(SimilarityConfig().holds(F.col("a"), F.col("b")))
    ) == [(n in (0, 2),) for n in range(5)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 150)),
        (70, 70),
        (100, 199),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = [
        (node, root)
        for node, root in enumerate(brute_force.label_connected_components(300, edges))
        if node != root
    ]
    assert_same_rows(
        connected_components(table(spark, "a bigint, b bigint", edges)), expected
    )


def test_clusters_match_brute_force(spark):
    texts = [edited(prose(1, 120), seed, seed % 6) for seed in range(120)]
    texts += [edited(prose(2, 90), seed, 1 + seed % 3) for seed in range(60)]
    texts += [
        f"{prose(3, 64)} {prose(100 + seed, 4 + seed % 22)}" for seed in range(90)
    ]
    texts += [
        " ".join(prose(4, 200).split()[start : start + 60])
        for start in range(0, 140, 7)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d",
        "a b c d e",
        prose(5, 50_000),
        edited(prose(5, 50_000), 1, 900),
    ]
    random.Random(7).shuffle(texts)
    roots = brute_force.near_duplicate_components(texts)
    expected = [
        (n, len(brute_force.shingles(texts[n])), root, n == root)
        for n, root in enumerate(roots)
    ]
    assert_same_rows(cluster_near_duplicates(documents(spark, texts)), expected)


def test_large_clusters_and_shared_passages_need_about_one_comparison_per_text(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = near_duplicates._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    texts = [edited(prose(1, 200), seed, 2) for seed in range(600)] + [
        prose(2, 80)
    ] * 600
    texts += [f"{prose(3, 100)} {prose(seed, 30)}" for seed in range(10, 610)]
    clusters = cluster_near_duplicates(documents(spark, texts))
    assert clusters.filter("kept").count() == 602 and sum(pair_counts) < 1300


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected = [
        (2, text),
        (5, other_text),
        (None, prose(3, 9)),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicates = [(2, text), (5, edited(text, 1, 1)), (None, other_text), (7, None)]
    docs = with_colliding_columns(
        table(spark, "doc_id bigint, text string", expected + duplicates),
        "kept",
        "component_id",
    )
    result = drop_near_duplicates(docs)
    rows = result.collect()
    assert result.columns == docs.columns
    assert_same_rows([row[:2] for row in rows], expected)
    assert_colliding_columns_preserved(rows, "kept", "component_id")


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
