"""A minimal wrapper around the Hadoop FileSystem API, for any storage that Spark is configured to use."""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderEntry(NamedTuple):
    name: str
    is_folder: bool
    modified_ms: int


class Folder:
    """A path on any Hadoop-compatible file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._locate()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._locate(name))

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._locate())

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names directly under ``name``, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._locate(name)) if self.exists(name) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self, name: str = "") -> Iterator[FolderEntry]:
        """Yield the entries directly under ``name``, including hidden ones, from a paginated listing.

        If ``name`` is a file, yield its own entry.
        """
        listing = self._files.listStatusIterator(self._locate(name))
        while listing.hasNext():
            status = listing.next()
            yield FolderEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getModificationTime(),
            )

    def usage(self, name: str = "") -> dict[str, int]:
        """Return the file count (``n_files``) and total size (``n_bytes``) of everything under ``name``."""
        summary = self._files.getContentSummary(self._locate(name))
        return {"n_files": summary.getFileCount(), "n_bytes": summary.getLength()}

    def last_change(self, name: str = "") -> int:
        """Return the latest modification time, in epoch ms, of any file or empty directory at or under ``name``."""
        entries = self.entries(name)
        mtimes = [
            self.last_change(f"{name}/{child}") if is_folder else mtime
            for child, is_folder, mtime in entries
        ]
        return (
            max(mtimes)
            if mtimes
            else self._files.getFileStatus(self._locate(name)).getModificationTime()
        )

    def write_record(self, name: str, record: object) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        stream = self._files.create(self._locate(f"{name}.draft"))
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_record(self, name: str):
        stream = self._files.open(self._locate(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
