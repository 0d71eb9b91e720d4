"""Cluster near-duplicates using circulant MinHash, LSH banding and exact Jaccard verification.

Exact duplicates are first merged into one node. Nodes that share an LSH bucket are candidates, but a bucket is never
expanded into all of its pairs:

1. Each node is verified against the most frequent leader among its buckets. This connects a near-duplicate cluster of
   any size with one comparison per member.
2. A bucket is resolved once all its pairs are connected or verified. The remaining buckets, typically texts that share
   only a passage, are pruned with an exact bound (prefix and positional filtering; Xiao et al., 2008). The remaining
   candidates are verified against a growing number of pivots until all are resolved.

Every pair that shares a bucket is therefore verified, transitively connected or proven dissimilar. Nothing is capped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.components import connected_components, with_component_root
from orderloom.llm.frames import make_temp_column_names, stored
from orderloom.llm.minhash import SimilarityConfig
from orderloom.operators.joins import broadcast_if_small, join_per_key

# Pivots per group in each iteration; the last value applies to all later iterations. For limits up to 1,000, Spark
# selects the top rows before the shuffle, which avoids sorting a large group in a single task.
PIVOTS = (1, 32, 1000)


def cluster_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return only ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest key in the row's connected component of similar texts, and ``kept`` is true if it
    equals the row's key. Texts that are null or have no words match nothing. Each row is clustered by its own text,
    even if keys are duplicated. Null keys sort last.
    """
    clusters_df = _assign_clusters(docs, key, text, similarity)
    return clusters_df.select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return the row with the smallest key in each cluster, unchanged and deduplicated by key and text.

    Texts without words are not clustered; one row is retained per key and text.
    """
    identity_col, row_number_col = make_temp_column_names(docs, "identity", "copy")
    canonical_df = (
        _assign_clusters(docs, key, text, similarity)
        .filter("kept")
        .select(F.struct("id", "digest").alias(identity_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(identity_col).orderBy(identity_col)
    )
    deduplicated_df = (
        docs.withColumn(identity_col, _identity(key, text))
        .withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
    )
    return deduplicated_df.join(canonical_df.distinct(), identity_col).drop(
        identity_col, row_number_col
    )


def _identity(key: str, text: str) -> Column:
    return F.struct(F.col(key).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _assign_clusters(
    docs: DataFrame, key: str, text: str, similarity: SimilarityConfig
) -> DataFrame:
    sketch = similarity.sketch(docs.sparkSession, F.col(text))
    sketches_df = docs.select(
        _identity(key, text).alias("identity"), sketch.alias("sketch")
    )
    sketches_df = stored(sketches_df.select("identity.*", "sketch.*"), "sketches")
    deduplicated_df = (
        sketches_df.filter("size > 0")
        .groupBy("digest", "buckets")
        .agg(F.min("id").alias("id"))
    )
    nodes_df = stored(
        deduplicated_df.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members_df = nodes_df.select("node", F.explode("buckets").alias("bucket"))
    leaders_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("members")
    )
    members_df = stored(
        join_per_key(
            members_df, leaders_df.filter("members > 1").drop("members"), ["bucket"]
        ),
        "members",
    )
    candidates_df = nodes_df.join(members_df.select("node").distinct(), "node").select(
        F.struct("id", "digest").alias("of"), "node"
    )
    texts = docs.select(_identity(key, text).alias("of"), F.col(text).alias("text"))
    texts = stored(
        texts.join(broadcast_if_small(candidates_df), "of")
        .select("node", "text")
        .distinct(),
        "candidate-texts",
    )

    components_df = _cluster_candidates(members_df, texts, similarity)
    node_roots_df = with_component_root(
        nodes_df.select("node", "id", "digest"), components_df
    )
    min_ids_df = node_roots_df.groupBy("root").agg(F.min("id").alias("smallest"))
    per_digest_df = join_per_key(node_roots_df, min_ids_df, ["root"]).select(
        "digest", "smallest"
    )
    component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id"))
    clusters_df = (
        sketches_df.drop("buckets")
        .join(per_digest_df, "digest", "left")
        .withColumn("component_id", component_id)
    )
    return clusters_df.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))


def _cluster_candidates(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected components of similar pairs among the bucket members (``bucket``, ``node``, ``leader``)."""
    leader_counts_df = (
        members_df.filter("node != leader").groupBy("node", "leader").count()
    )
    leader_pairs_df = leader_counts_df.groupBy("node").agg(
        F.max_by("leader", F.struct("count", -F.col("leader"))).alias("other")
    )
    leader_pairs_df = stored(leader_pairs_df, "guesses")
    components_df = connected_components(_verified(leader_pairs_df, texts, similarity))

    unresolved_df = _find_unresolved_nodes(
        members_df, with_component_root(leader_pairs_df, components_df)
    )
    index_df = _filter_cross_component_entries(
        _build_prefix_index(texts.join(unresolved_df, "node"), similarity)
    )
    iteration = 0
    while not index_df.filter("root != main").isEmpty():
        # The first pivot is the member most likely to match. Later pivots come from outside the largest component,
        # whose members do not need to be compared with each other.
        eligible_df = index_df.filter("root != main") if iteration else index_df
        rank = F.row_number().over(
            Window.partitionBy("shingle").orderBy(
                F.col("size") - F.col("reach"), "node"
            )
        )
        ranked_df = eligible_df.withColumn("rank", rank).filter(
            F.col("rank") <= PIVOTS[min(iteration, len(PIVOTS) - 1)]
        )
        pivots_df = stored(ranked_df, "pivots")
        candidates_df = index_df.alias("a").join(pivots_df.alias("b"), "shingle")
        candidates_df = candidates_df.filter(
            "a.root != b.root AND a.size <= b.reach AND b.size <= a.reach"
        )
        pairs = candidates_df.select(
            F.greatest("a.node", "b.node").alias("node"),
            F.least("a.node", "b.node").alias("other"),
        )
        edges_df = stored(_verified(pairs.distinct(), texts, similarity), "verified")
        index_df = index_df.join(pivots_df, ["shingle", "node"], "anti")
        if not edges_df.isEmpty():
            components_df = connected_components(components_df.union(edges_df))
            index_df = with_component_root(index_df, components_df)
        index_df = _filter_cross_component_entries(index_df)
        iteration = iteration + 1
    return components_df


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    # Join the leader last: with the member texts attached, skewed partitions are large enough for AQE to split them.
    text_pairs_df = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs_df.filter(
        similarity.holds(F.col("text"), F.col("other_text"))
    ).select("node", "other")


def _find_unresolved_nodes(
    members_df: DataFrame, leader_pairs_df: DataFrame
) -> DataFrame:
    """Return the nodes of buckets with a pair that is neither connected nor already checked in ``leader_pairs_df``."""

    def has_multiple_components(condition: str) -> Column:
        root = F.when(F.expr(condition), F.col("root"))
        return F.min(root) < F.max(root)

    member_roots_df = members_df.join(leader_pairs_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    is_unresolved = has_multiple_components("node != leader") | has_multiple_components(
        "NOT other <=> leader"
    )
    unresolved_buckets_df = (
        member_roots_df.groupBy("bucket")
        .agg(is_unresolved.alias("is_open"))
        .filter("is_open")
    )
    return (
        join_per_key(member_roots_df, unresolved_buckets_df, ["bucket"], "semi")
        .select("node", "root")
        .distinct()
    )


def _build_prefix_index(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each node by the shingles that could be the rarest it shares with a similar node in another component.

    The intersection of two sets contains only their rarest shared shingle and more frequent ones. This gives an upper
    bound, ``reach``, on the size of a matching set. Texts with too many unique shingles cannot match and are pruned.
    """
    shingle_sets_df = stored(
        texts.select(
            "node", "root", similarity.shingles(F.col("text")).alias("shingles")
        ),
        "shingle-sets",
    )
    postings_df = shingle_sets_df.select(
        "node", "root", F.size("shingles").cast("bigint").alias("size"), "shingles"
    )
    postings_df = postings_df.select(
        "node", "root", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats_df = postings_df.groupBy("shingle").agg(
        F.count("*").alias("holders"), (F.min("root") < F.max("root")).alias("shared")
    )
    shared_shingles_df = join_per_key(
        postings_df, shingle_stats_df.filter("shared"), ["shingle"]
    )
    shingles_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle")), asc=False
    ).shingle
    sorted_sets_df = shared_shingles_df.groupBy("node", "root", "size").agg(
        shingles_by_frequency.alias("shingles")
    )
    entries_df = sorted_sets_df.select(
        "node", "root", "size", F.posexplode("shingles").alias("at", "shingle")
    )
    max_overlap = F.col("at").cast("bigint") + 1
    percent = similarity.percent
    max_match_size = F.floor(max_overlap * (100 + percent) / percent) - F.col("size")
    prefixes_df = entries_df.filter(100 * max_overlap >= percent * F.col("size"))
    return stored(
        prefixes_df.withColumn("reach", max_match_size).drop("at"), "prefixes"
    )


def _filter_cross_component_entries(index_df: DataFrame) -> DataFrame:
    """Keep entries that could still match another component, and add ``main``, their shingle's largest component."""
    component_stats_df = index_df.groupBy("shingle", "root").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    shingle_stats_df = component_stats_df.groupBy("shingle").agg(
        F.max(F.struct("members", "root")).root.alias("main"),
        F.min("size").alias("smallest"),
        F.count("*").alias("roots"),
    )
    unresolved_df = join_per_key(
        index_df.drop("main"), shingle_stats_df.filter("roots > 1"), ["shingle"]
    ).filter("reach >= smallest")
    return stored(unresolved_df.drop("smallest", "roots"), "contested")
