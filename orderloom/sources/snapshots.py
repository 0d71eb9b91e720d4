"""Atomic commits across a group of Parquet tables.

Plain Parquet has no transactions, but a batch must update several tables and its progress state
together. A job therefore writes its results to new folders under its *location* and then publishes a small
JSON manifest listing the folders of every table. Readers use the latest manifest. An interrupted job
leaves only unreferenced folders, and nothing is ever overwritten or deleted.

A location supports one writer at a time; a commit based on a stale snapshot is rejected.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.joins import (
    broadcast_if_within_limit,
    semi_join,
    estimate_total_bytes,
)
from orderloom.schemas import BIGINT, BOOLEAN, schema
from orderloom.session import (
    run_concurrently,
    empty_dataframe,
    shuffle_partitions,
    unique_name,
)
from orderloom.sources.storage import Storage, unglob

log = logging.getLogger(__name__)

# Compaction thresholds: the number of append or upsert folders that are compacted into one, and the
# fraction of the table size above which upserts are merged into the base data.
MAX_SMALL_FOLDERS = 32
MAX_UPSERT_SHARE = 0.1

# A key-only broadcast is mostly hash table overhead, and takes about this multiple of the raw key size.
_KEY_OVERHEAD = 4


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with these rows."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append these rows without rewriting existing data. ``folder`` is set by :meth:`Snapshot.stage`."""

    rows: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Upsert these rows on a unique, non-null key, and delete any other keys listed in ``removed``."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None


@dataclass(frozen=True)
class Attach:
    """Initialize the table from existing Parquet data, which is never copied or modified."""

    path: str
    schema: StructType


@dataclass(frozen=True)
class Export:
    """Export files in any other format by calling ``write`` with a new output folder."""

    write: Callable[[str], object]


Write = Replace | Append | Upsert | Attach | Export
Writes = Mapping[str, Write | Iterable[Write]]


@dataclass(frozen=True)
class _Entry:
    folders: list[str]
    schema: dict | None = None
    key: list[str] = field(default_factory=list)
    upserts: list[str] = field(default_factory=list)
    appends: int = 0
    size: int | None = None
    key_bytes: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """The tables and the job state of a location as of one commit. Version 0 is the empty location."""

    spark: SparkSession
    location: str
    version: int = 0
    entries: Mapping[str, _Entry] = field(default_factory=dict)
    state: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> Snapshot:
        storage = Storage(spark, location)
        location = storage.qualify(location)
        manifest_path = storage.last_numbered_file(f"{location}/commits")
        if manifest_path is None:
            return cls(spark, location)
        manifest = json.loads(storage.read_text(manifest_path))
        entries = {name: _Entry(**entry) for name, entry in manifest["tables"].items()}
        return cls(spark, location, manifest["version"], entries, manifest["state"])

    def has(self, name: str) -> bool:
        return name in self.entries

    def folders(self, name: str) -> list[str]:
        """Return all folders that make up a table or export."""
        entry = self._entry(name)
        return entry.folders + entry.upserts

    def is_intact(self, name: str) -> bool:
        """Check that all folders of a table or export exist and, if created by a single write, its size matches."""
        entry = self.entries.get(name)
        if entry is None or not all(
            Storage(self.spark, folder).exists(folder) for folder in self.folders(name)
        ):
            return False
        return entry.size is None or entry.size == Storage(
            self.spark, self.location
        ).size(entry.folders[0])

    def read(
        self,
        name: str,
        or_empty: StructType | None = None,
        keys: DataFrame | None = None,
        unique: bool = False,
    ) -> DataFrame:
        """Read a table. A missing table raises an error, unless ``or_empty`` provides a schema for an empty result.

        ``keys`` holds a subset of the table's columns and filters the rows with a semi join. The join runs
        before upserts are applied, so that looking up a small batch does not shuffle a large table.
        It is cheaper if the table is known to be ``unique`` on those columns.
        """
        if or_empty is not None and not self.has(name):
            return empty_dataframe(self.spark, or_empty)
        if keys is None:
            return self._rows(self._entry(name))
        return self.read_picked(
            name, lambda df: semi_join(df, keys, keys.columns, unique)
        )

    def read_picked(
        self, name: str, row_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a table filtered by ``row_filter``, which runs before upserts are applied."""
        return self._rows(self._entry(name), row_filter)

    def read_recent(
        self,
        name: str,
        or_empty: StructType,
        condition: Column,
        skip: Sequence[str] = (),
    ) -> DataFrame:
        """Read the rows matching a condition that usually matches nothing in the table's initial folder.

        That folder is probed using only the condition's columns, and pruned from the scan if nothing matches.
        ``skip`` lists folders known to contain no matching rows. Upsert folders are applied even if listed there.
        """
        if not self.has(name):
            return empty_dataframe(self.spark, or_empty)
        entry = self._entry(name)
        initial_folder = entry.folders[0]
        if (
            initial_folder not in skip
            and not self._scan([initial_folder], StructType.fromJson(entry.schema))
            .filter(condition)
            .count()
        ):
            skip = [*skip, initial_folder]
        folders = [folder for folder in entry.folders if folder not in skip]
        return self._rows(replace(entry, folders=folders)).filter(condition)

    def ever_written(
        self, name: str, columns: StructType, skip: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table's folders except those in ``skip``, including superseded rows, which avoids a join."""
        folders = (
            [folder for folder in self.folders(name) if folder not in skip]
            if self.has(name)
            else []
        )
        return self._scan(folders, columns)

    def path(self, name: str) -> str:
        """Return the folder of an export or of a table created by a single write. Raise if missing or corrupt."""
        folder = self._entry(name).folders[0]
        if not self.is_intact(name):
            raise OSError(f"the stored {name} at {folder} is damaged")
        return folder

    def stage(self, name: str, df: DataFrame) -> Append:
        """Stage an append before its commit, so that the job can reuse the materialized rows."""
        folder = self._save(name, df)
        return Append(self._scan([folder], df.schema), folder)

    def commit(self, writes: Writes, **state: Any) -> Snapshot:
        """Atomically commit all writes together with ``state``. Writes to the same table are applied in order."""
        updated_entries = run_concurrently(
            self.spark, lambda name: self._write(name, writes[name]), writes
        )
        entries = {**self.entries, **dict(zip(writes, updated_entries))}
        new_snapshot = Snapshot(
            self.spark,
            self.location,
            self.version + 1,
            entries,
            {**self.state, **state},
        )
        tables = {name: asdict(entry) for name, entry in entries.items()}
        storage = Storage(self.spark, self.location)
        staging_path = f"{self.location}/commits/{unique_name('_draft')}"
        storage.write_text(
            staging_path,
            json.dumps(
                {
                    "version": new_snapshot.version,
                    "state": new_snapshot.state,
                    "tables": tables,
                }
            ),
        )
        # Nest commits 100 entries per folder, so that finding the latest one does not slow down as the log grows.
        digits = f"{new_snapshot.version:010d}"
        storage.move(
            staging_path,
            f"{self.location}/commits/{digits[:4]}/{digits[4:6]}/{digits[6:8]}/{digits[8:]}.json",
        )
        log.info(
            "version %d of %s: %s",
            new_snapshot.version,
            self.location,
            ", ".join([*writes, *state]),
        )
        return new_snapshot

    def compact(self) -> Snapshot:
        """Rewrite every table fragmented by appends or upserts as a single plain Parquet folder."""
        fragmented_tables = [
            name for name in self.entries if len(self.folders(name)) > 1
        ]
        return (
            self.commit({name: Replace(self.read(name)) for name in fragmented_tables})
            if fragmented_tables
            else self
        )

    def _entry(self, name: str) -> _Entry:
        if not self.has(name):
            raise FileNotFoundError(f"no {name} is stored at {self.location}")
        return self.entries[name]

    def _scan(self, folders: Sequence[str], columns: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, columns)
        return self.spark.read.schema(columns).parquet(*map(unglob, folders))

    def _rows(
        self, entry: _Entry, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        apply_filter = row_filter or (lambda df: df)
        base_df = apply_filter(
            self._scan(entry.folders, StructType.fromJson(entry.schema))
        )
        if not entry.upserts:
            return base_df
        changed_keys_df = self._scan(entry.upserts, base_df.schema).select(entry.key)
        if row_filter is None and entry.key_bytes is not None:
            changed_keys_df = broadcast_if_within_limit(
                changed_keys_df, _KEY_OVERHEAD * entry.key_bytes
            )
        unchanged_df = base_df.join(changed_keys_df, entry.key, "anti").select(
            base_df.columns
        )
        return unchanged_df.union(
            apply_filter(self._newest_upserts(entry))
            .filter("NOT _removed")
            .select(base_df.columns)
        )

    def _newest_upserts(self, entry: _Entry) -> DataFrame:
        upsert_schema = schema(
            StructType.fromJson(entry.schema), _removed=BOOLEAN, _version=BIGINT
        )
        upserts_df = self._scan(entry.upserts, upsert_schema)
        if len(entry.upserts) == 1:
            return upserts_df
        dedup_window = Window.partitionBy(*entry.key).orderBy(
            F.desc("_version"), "_removed"
        )
        return (
            upserts_df.withColumn("_age", F.row_number().over(dedup_window))
            .filter("_age = 1")
            .drop("_age")
        )

    def _new_folder(self, name: str) -> str:
        return f"{self.location}/{name}/{unique_name(f'v{self.version + 1}')}"

    def _save(self, name: str, df: DataFrame) -> str:
        folder = self._new_folder(name)
        df.write.parquet(folder)
        return folder

    def _size(self, folders: Sequence[str]) -> int:
        return sum(Storage(self.spark, folder).size(folder) for folder in folders)

    def _write(self, name: str, writes: Write | Iterable[Write]) -> _Entry:
        entry = self.entries.get(name)
        for write in [writes] if isinstance(writes, Write) else writes:
            if isinstance(write, Attach):
                entry = _Entry(
                    [Storage(self.spark, write.path).qualify(write.path)],
                    write.schema.jsonValue(),
                )
            elif isinstance(write, Export):
                write.write(folder := self._new_folder(name))
                entry = _Entry([folder], size=self._size([folder]))
            elif isinstance(write, Replace):
                folders = [self._save(name, write.rows)]
                entry = _Entry(
                    folders,
                    write.rows.schema.toNullable().jsonValue(),
                    size=self._size(folders),
                )
            elif isinstance(write, Upsert) and entry:
                entry = self._upsert(name, entry, write)
            else:
                entry = self._append(
                    name,
                    entry or _Entry([], write.rows.schema.toNullable().jsonValue()),
                    write,
                )
        return entry

    def _append(self, name: str, entry: _Entry, write: Append | Upsert) -> _Entry:
        # Batches are often unions; coalesce to avoid writing one file per partition of every input.
        df = write.rows.to(StructType.fromJson(entry.schema)).coalesce(
            shuffle_partitions(self.spark)
        )
        folders = [
            *entry.folders,
            getattr(write, "folder", None) or self._save(name, df),
        ]
        tier_counter = entry.appends + 1
        # Tiered compaction limits write amplification: a row is rewritten only a few times, even in a long-running stream.
        while tier_counter % MAX_SMALL_FOLDERS == 0:
            folders[-MAX_SMALL_FOLDERS:] = [
                self._save(name, self._scan(folders[-MAX_SMALL_FOLDERS:], df.schema))
            ]
            tier_counter //= MAX_SMALL_FOLDERS
        return replace(entry, folders=folders, appends=entry.appends + 1)

    def _upsert(self, name: str, entry: _Entry, write: Upsert) -> _Entry:
        if len(entry.upserts) >= MAX_SMALL_FOLDERS:
            entry = replace(
                entry,
                upserts=[self._save(name, self._newest_upserts(entry))],
                key_bytes=None,
            )
            if self._size(entry.upserts) > MAX_UPSERT_SHARE * self._size(entry.folders):
                entry = self._write(name, Replace(self._rows(entry)))
        table_schema = StructType.fromJson(entry.schema)
        changes_df = write.rows.to(table_schema).withColumn("_removed", F.lit(False))
        if write.removed is not None:
            changes_df = changes_df.union(
                write.removed.select(*write.key)
                .to(table_schema)
                .withColumn("_removed", F.lit(True))
            )
        changes_df = changes_df.withColumn(
            "_version", F.lit(self.version + 1).cast(BIGINT)
        )
        folder = self._save(name, changes_df.coalesce(shuffle_partitions(self.spark)))
        upsert_folders = [*entry.upserts, folder]
        unmeasured_df = self._scan(
            upsert_folders if entry.key_bytes is None else [folder], table_schema
        )
        key_bytes = (entry.key_bytes or 0) + unmeasured_df.agg(
            estimate_total_bytes(*write.key)
        ).first()[0]
        return replace(
            entry, key=list(write.key), upserts=upsert_folders, key_bytes=key_bytes
        )
