"""Publish files and folders at fixed paths, for tools that do not read the commit log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from orderloom.session import unique_name
from orderloom.sources.storage import Storage


def publish_at(
    spark: SparkSession, location: str, name: str, write: Callable[[str], str | None]
) -> str:
    """Publish new content at ``<location>/<name>`` and return that path.

    ``write`` writes to the given staging folder, and may return one file in it to publish instead of the folder.
    Readers never see partial output or a mix of old and new content, though the path is missing between two renames.
    The previous content is retained under ``<location>/_replaced``.
    """
    storage = Storage(spark, location)
    staging_dir = f"{location}/_drafts/{unique_name('draft')}"
    source_path = write(staging_dir) or staging_dir
    target_path = storage.qualify(f"{location}/{name}")
    if storage.exists(target_path):
        storage.move(
            target_path, f"{location}/_replaced/{unique_name('version')}/{name}"
        )
    storage.move(source_path, target_path)
    return target_path
