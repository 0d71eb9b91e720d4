"""Read the corpus tables, stored as ``<name>.parquet`` in a single data directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
- ``labels``: ``doc_id``, ``quality`` (1 is good, 0 is bad), for a subset of the documents
- ``benchmark``: ``item_id``, ``text``
- ``pages``: ``page_id``, ``url``, ``html``
- ``conversations``: ``conv_id``, ``turn``, ``role``, ``text``
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.inputs import input_path
from orderloom.sources.storage import unglob


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(unglob(input_path(data_dir, name)))
