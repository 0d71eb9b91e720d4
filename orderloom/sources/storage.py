"""File system utilities for any Hadoop-compatible path (local, HDFS or object store)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def unglob(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file system for ``path``. Does not support deleting or overwriting."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of components in the fully qualified path."""
        return self._fs.makeQualified(self._path(path)).depth()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def last_match(self, directory: str, pattern: str) -> str | None:
        """Return the lexicographically last path in ``directory`` that matches the glob ``pattern``, if any."""
        matches = self._fs.globStatus(self._path(f"{unglob(directory)}/{pattern}"))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def last_numbered_file(self, directory: str) -> str | None:
        """Return the last file under ``directory``, following only entries whose names start with a digit.

        Searches depth-first in reverse lexicographic order to avoid listing the whole tree.
        """
        for entry in reversed(
            self._fs.globStatus(self._path(f"{unglob(directory)}/[0-9]*")) or []
        ):
            path = entry.getPath().toString()
            if last_file := path if entry.isFile() else self.last_numbered_file(path):
                return last_file
        return None

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. Fails if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write ``text`` to a new file. Fails if ``path`` already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
