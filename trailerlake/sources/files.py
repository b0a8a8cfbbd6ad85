"""File utilities for any file system that Spark supports (HDFS, S3, local)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop FileSystem API.

    Each instance tracks the entries it creates and can delete only those.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_entries: set[str] = set()

    def exists(self, subpath: str = "") -> bool:
        """Return whether the folder, or `subpath` within it, exists."""
        return self._system.exists(self._resolve(subpath))

    def names(self, subpath: str = "") -> list[str]:
        """Return the sorted entry names in the folder or `subpath`; empty if it doesn't exist."""
        path = self._resolve(subpath)
        if not self._system.exists(path):
            return []
        entries = self._system.listStatus(path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order among any number of glob matches, or None."""
        sorted_matches = self._system.globStatus(self._resolve(pattern))
        return (
            sorted_matches[len(sorted_matches) - 1].getPath().getName()
            if sorted_matches
            else None
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {self.path}/{name} first.")
        self._own_entries.add(name)

    def new_subfolder(self, prefix: str) -> str:
        """Generate and track a unique subfolder name."""
        name = prefix + uuid.uuid4().hex
        self._own_entries.add(name)
        return name

    def remove_own_entries(self, keep: set[str]) -> None:
        """Delete the files and subfolders created through this instance, except those in `keep`."""
        for name in self._own_entries - keep:
            self._system.delete(self._resolve(name), True)
        self._own_entries &= keep

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
