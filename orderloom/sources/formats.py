"""Read and write CSV and JSON files for external tools, with lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.sources.storage import Storage, unglob

NULL_KEY_FOLDER = "unknown"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, or JSON Lines if the path ends in '.json' or '.jsonl'. Missing columns are null."""
    if path.endswith((".json", ".jsonl")):
        return read_json_lines(spark, path, schema)
    return spark.read.parquet(unglob(path)).to(schema)


def write_single_csv(df: DataFrame, folder: str, file_name: str) -> str:
    """Write an aggregate of bounded size as one sorted CSV file into a new folder, and return the file's path.

    ``df`` is computed in parallel; only the result passes through the single writer task.
    """
    df.repartition(1).sortWithinPartitions(df.columns).write.options(
        **_CSV_OPTIONS
    ).csv(folder)
    storage = Storage(df.sparkSession, folder)
    storage.move(storage.last_match(folder, "part-*"), f"{folder}/{file_name}")
    return f"{folder}/{file_name}"


def write_csv_per_key(df: DataFrame, folder: str, partition_col: str) -> None:
    """Write CSV files partitioned by ``partition_col`` into subfolders named after each value, keeping all columns.

    There is no shuffle: every task writes its own file for each value, so a skewed key is not a bottleneck.
    """
    subfolder = F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_KEY_FOLDER))
    df.withColumn("subfolder_", subfolder).write.partitionBy("subfolder_").options(
        **_CSV_OPTIONS
    ).csv(folder)
    storage = Storage(df.sparkSession, folder)
    for name in storage.names(folder):
        if name.startswith("subfolder_="):
            storage.move(
                f"{folder}/{name}", f"{folder}/{name.removeprefix('subfolder_=')}"
            )


def read_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files recursively, failing on malformed values or a header that does not match ``schema``.

    Without ``schema``, column names come from the header and all values are strings. ``multi_line`` allows line
    breaks within values, at the cost of reading each file in a single task.
    """
    options = {
        **_CSV_OPTIONS,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": multi_line,
        "recursiveFileLookup": True,
    }
    return spark.read.options(**options).csv(unglob(folder), schema=schema)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write one JSON object per row, with explicit nulls and microsecond-precision timestamps."""
    df.write.options(**_JSON_OPTIONS).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.json(unglob(folder), schema=schema, mode="FAILFAST")
