"""Path-based CLI commands for the corpus operators. Tables are Parquet, with the schemas listed in ``tables``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import content_archive, decontamination, language, preferences, warc
from orderloom.llm.minhash import SimilarityConfig
from orderloom.llm.mixing import MixingConfig, mix_sources
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.personal_data import redact_personal_data
from orderloom.llm.quality import drop_low_quality
from orderloom.llm.sharding import assign_shards, write_shards
from orderloom.llm.urls import apply_url_rules


def archive_pages(spark: SparkSession, pages: str, archive: str) -> None:
    """Write crawled pages as WARC records to a new archive, deduplicating payloads."""
    content_archive.write_archive(
        warc.build_page_records(spark.read.parquet(pages)), archive
    )


def archive_files(spark: SparkSession, warc_files: str, archive: str) -> None:
    """Write the records of plain or gzipped WARC files to a new archive, deduplicating payloads."""
    content_archive.write_archive(warc.read_warc_files(spark, warc_files), archive)


def archive_export(spark: SparkSession, archive: str, folder: str) -> None:
    """Export an archive's records, byte for byte, as gzipped WARC files in a new folder."""
    warc.write_warc_files(content_archive.read_archive(spark, archive), folder)


def filter_urls(
    spark: SparkSession, pages: str, rules: str, blocklist: str | None = None
) -> DataFrame:
    """Keep pages that the rules (host, path, verdict) allow, or that match neither a rule nor a blocklisted host."""
    blocked_hosts = spark.read.parquet(blocklist) if blocklist else None
    return apply_url_rules(
        spark.read.parquet(pages), spark.read.parquet(rules), blocked_hosts
    ).filter("verdict = 'allow'")


def identify_language(spark: SparkSession, docs: str, examples: str) -> DataFrame:
    """Add each document's language, using a model trained on the text and lang columns of the examples."""
    model = language.train_language_model(spark.read.parquet(examples))
    return language.identify_language(spark.read.parquet(docs), model)


def filter_quality(
    spark: SparkSession,
    docs: str,
    labels: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Keep documents that pass the base rules and the per-language rules certified on the labeled data."""
    risk_params = {"max_false_rejection": max_false_rejection, "confidence": confidence}
    return drop_low_quality(
        spark.read.parquet(docs), spark.read.parquet(labels), **risk_params
    )


def deduplicate(
    spark: SparkSession,
    docs: str,
    shingle_words: int = SimilarityConfig.shingle_words,
    percent: int = SimilarityConfig.percent,
    bands: int = SimilarityConfig.bands,
    rows_per_band: int = SimilarityConfig.rows_per_band,
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The default LSH bands suit similarity thresholds of 75 percent and above. Use fewer rows per band for lower ones.
    """
    return drop_near_duplicates(
        spark.read.parquet(docs),
        similarity=SimilarityConfig(shingle_words, percent, bands, rows_per_band),
    )


def decontaminate(
    spark: SparkSession,
    docs: str,
    benchmark: str,
    window: int = decontamination.WINDOW_WORDS,
    cut_spans: bool = False,
) -> DataFrame:
    """Drop documents that contain a benchmark passage, or remove only the contaminated spans."""
    clean_fn = (
        decontamination.cut_contaminated_spans
        if cut_spans
        else decontamination.drop_contaminated
    )
    return clean_fn(
        spark.read.parquet(docs), spark.read.parquet(benchmark), window=window
    )


def redact(spark: SparkSession, docs: str) -> DataFrame:
    """Replace emails, IP addresses, card numbers and phone numbers with placeholders, even when obfuscated."""
    return redact_personal_data(spark.read.parquet(docs))


def format_preferences(spark: SparkSession, turns: str) -> DataFrame:
    """Format conversations with an extra side column (chosen or rejected) as prompts with two masked completions."""
    return preferences.format_preferences(spark.read.parquet(turns))


def mix(
    spark: SparkSession,
    docs: str,
    budget_share: float = MixingConfig.budget_share,
    target_entropy: float = MixingConfig.target_entropy,
    max_epochs: float = MixingConfig.max_epochs,
    seed: int = MixingConfig.seed,
) -> DataFrame:
    """Sample documents to fill a token budget, rebalancing sources with temperature sampling."""
    return mix_sources(
        spark.read.parquet(docs),
        MixingConfig(budget_share, target_entropy, max_epochs, seed=seed),
    )


def shard(
    spark: SparkSession,
    docs: str,
    folder: str,
    weights: Sequence[float],
    key: str = "doc_id",
) -> None:
    """Partition documents into shards, one per weight, and write them to a new folder."""
    write_shards(assign_shards(spark.read.parquet(docs), weights, key), folder)
