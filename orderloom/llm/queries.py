"""Queries that apply the corpus operators to full tables in a data directory, each returning one row per decision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import quality, warc
from orderloom.llm.content_archive import read_archive, write_archive
from orderloom.llm.decontamination import find_overlaps
from orderloom.llm.frames import stored
from orderloom.llm.language import identify_language, train_language_model
from orderloom.llm.mixing import MixingConfig, mix_sources, word_count
from orderloom.llm.near_duplicates import cluster_near_duplicates
from orderloom.llm.personal_data import PII_KINDS, find_personal_data
from orderloom.llm.sharding import assign_shards, compute_shard_index
from orderloom.llm.tables import read_table
from orderloom.llm.urls import apply_url_rules
from orderloom.session import scratch_folder

SHARD_WEIGHTS = (1.0,) * 8
TRAINING_MIX = MixingConfig(budget_share=1.5, target_entropy=0.99, max_epochs=4)

# The crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

# Tracking, adult, gambling and spam sites, which are blocked when no policy rule matches.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with the benchmark, and summarise the matching items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of the plain spans, plus all spans including obfuscated ones."""
    scanned = find_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    scanned = scanned.withColumn(
        "plain", F.filter("personal_data", lambda span: ~span.disguised)
    )

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
        (F.size("personal_data") - F.size("plain")).cast("bigint").alias("n_disguised"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Archive every page as a WARC record, then read the archive back and return each record's metadata."""
    archive = archive or scratch_folder(spark, "page-archive")
    write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages")), archive
    )
    return read_archive(spark, archive).select(
        warc.extract_page_id("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        "payload_digest",
        warc.extract_header_field("WARC-Type").alias("record_type"),
        warc.extract_page_id("WARC-Refers-To").alias("refers_to"),
        F.sha2(warc.serialize_record(), 256).alias("record_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SHARD_WEIGHTS
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would get after adding one shard of average weight."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("bigint") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = compute_shard_index(
        F.col("doc_id"), [*weights, sum(weights) / len(weights)]
    )
    return assign_shards(docs, weights, order_by=["doc_id"]).withColumn(
        "grown_shard", rebalanced_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and those calibrated for its language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    metrics = stored(quality.measure(docs).drop("text"), "quality-measures")
    verdicts = quality.apply_quality_rules(
        metrics, quality.calibrate(metrics, read_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    violations = F.array_join("broken_rules", ",").alias("broken_rules")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", violations)


def training_mix(
    spark: SparkSession, data_dir: str, config: MixingConfig = TRAINING_MIX
) -> DataFrame:
    """Return one row per document occurrence in a training mix that balances sources by temperature sampling."""
    token_counts = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(
        stored(token_counts, "token-counts"), config, tokens=F.col("n_tokens")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
    blocked_domains: Sequence[str] = BLOCKED_DOMAINS,
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    one_row = spark.range(0, 1, 1, 1)
    entries = F.array([F.struct(*map(F.lit, rule)) for rule in rules])
    policy = one_row.select(
        F.inline(
            entries.cast("array<struct<host: string, path: string, verdict: string>>")
        )
    )
    blocklist = one_row.select(
        F.explode(F.lit(list(blocked_domains)).cast("array<string>")).alias("host")
    )
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), policy, blocklist
    )
    return verdicts.drop("url")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is kept as the cluster's representative."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_holdout.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).drop("text", "lang")
