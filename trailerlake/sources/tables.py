"""Partitioned and versioned output tables, and the store that manages them.

A `PartitionedTable` is a Hive-style directory for downstream systems to read; a rerun overwrites
its partitions. A `VersionedTable` is for read-modify-write jobs, which must not lose data if
interrupted: each write goes to a new directory and is committed atomically.
"""

from __future__ import annotations

import json
import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from trailerlake.periods import DayRange
from trailerlake.session import configure, allocate_scratch_folder
from trailerlake.sources.files import Folder

logger = logging.getLogger(__name__)

Schema = StructType | str
Reducer = Callable[[DataFrame], DataFrame]

# Partitions spread across more writes than this are eligible for compaction.
MAX_APPENDS = 32

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# On a mounted filesystem, Hadoop would write a hidden checksum file next to every file that
# consumers ingest. These options don't affect HDFS or object stores.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table concurrently. The job is safe to retry."""


class Table(ABC):
    """Base class for file-backed tables.

    Partitions are identified by the string value of the first partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._format = file_format
        self._options = options
        self._root = Folder(spark, path)

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""

    @abstractmethod
    def _contents(self) -> tuple[list[str], StructType | None]:
        """Return the data subdirectories and the schema, if known."""

    def partitions(self) -> set[str]:
        """Return the stored partition values, with an empty string for the null partition."""
        return {self._partition_of(folder) for folder in self._contents()[0]}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df` (low cardinality: days or buckets)."""
        if not self.partition_by:
            return set() if df.isEmpty() else {""}
        partitions_df = df.select(col(self.partition_by[0]).cast("string")).distinct()
        return {value or "" for (value,) in partitions_df.collect()}

    def read(
        self, partitions: Container[str] | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), without listing files in pruned ones.

        If `schema` is given, a table that was never written returns an empty DataFrame.
        """
        folders, stored_schema = self._contents()
        if partitions is not None:
            folders = [
                folder for folder in folders if self._partition_of(folder) in partitions
            ]
        schema = stored_schema or schema
        if not folders and not schema:
            raise FileNotFoundError(f"No such rows have been written to {self.path}.")
        paths = [f"{self.path}/{folder}" for folder in folders]
        options = {**self._options, "basePath": self.path} if paths else self._options
        df = self.spark.read.load(paths, self._format, schema, **options)
        return df.select(stored_schema.names) if stored_schema else df

    def _partition_of(self, folder: str) -> str:
        value = unquote(folder.rpartition("=")[2]) if self.partition_by else ""
        return "" if value == _NULL_PARTITION else value

    def _partition_folders(self, parent_folder: str = "") -> list[str]:
        prefix = f"{self.partition_by[0]}="
        return [
            name for name in self._root.names(parent_folder) if name.startswith(prefix)
        ]

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        """Build a writer, rebalancing by the partition columns unless `arranged` is set."""
        if self.partition_by and not arranged:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.format(self._format).options(
            **_WITHOUT_CHECKSUM_FILES, **self._options
        )
        return writer.partitionBy(self.partition_by)


class PartitionedTable(Table):
    """A table stored as Hive-style `column=value` directories."""

    _written_schema: StructType | None = None

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)
        self._written_schema = df.schema

    def write_partitions(
        self, df: DataFrame, arranged: bool = False, covering: Iterable[str] = ()
    ) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged.

        `covering` lists the partitions this run is responsible for. Any that exist from an earlier
        attempt but have no rows in `df` are overwritten with an empty file.
        """
        column = self.partition_by[0]
        covering = covering if self._root.exists() else ()
        existing_partitions = {
            name for name in covering if self._root.exists(f"{column}={name}")
        }
        writer = self._writer(df, arranged).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)
        self._written_schema = df.schema
        if existing_partitions:
            empty_writer = self._writer(
                df.drop(column).limit(0), arranged=True
            ).partitionBy([])
            for name in existing_partitions - self.partitions_of(df):
                empty_writer.mode("overwrite").save(f"{self.path}/{column}={name}")

    def _contents(self) -> tuple[list[str], StructType | None]:
        return self._partition_folders(), self._written_schema


@dataclass(frozen=True)
class _Version:
    """A table snapshot. `folders` lists write directories or their partition subdirectories."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    label: str | None = None

    @property
    def file(self) -> str:
        return f"_versions/{self.number:012d}.json"

    @property
    def entries(self) -> set[str]:
        """The manifest and write directories that must be retained to read this version."""
        return {self.file, *(folder.partition("/")[0] for folder in self.folders)}


class VersionedTable(Table):
    """A table whose latest manifest in `_versions` lists the active data directories.

    Commits are atomic, so readers never see a partial write. A single writer is expected; a commit
    is rejected if it would drop rows added since the last version this instance saw.

    Directories written by this instance are deleted once they are two versions out of date. Those
    from earlier runs are retained and reported by `unused_folders`.

    With a `fold` reducer, appends are merge-on-read upserts that write only the new rows: the
    reducer merges rows by key on every read or compaction. It must accept its own output as input.
    """

    fold: Reducer | None = None
    _last_seen: _Version | None = None

    def read(
        self, partitions: Container[str] | None = None, schema: Schema | None = None
    ) -> DataFrame:
        df = super().read(partitions, schema)
        return self.fold(df) if self.fold else df

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. The latest `label` is persisted so that loaders can track progress."""
        self._commit(self._write(df), (), df.schema, label)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace_partitions(df, self.partitions())

    def replace_partitions(
        self, df: DataFrame, partitions: Container[str], arranged: bool = False
    ) -> None:
        """Atomically drop the given partitions and append `df`."""
        self._commit(self._write(df, arranged), partitions, df.schema)

    def replace_days(self, df: DataFrame, days: DayRange) -> None:
        """Replace the given daily partitions. Single-day writes need no rebalancing."""
        self.replace_partitions(df, days, arranged=days.is_one_day)

    def drop_partitions(self, partitions: Container[str]) -> None:
        """Drop partitions and immediately delete this instance's unreferenced writes."""
        self._commit([], partitions)
        self._root.remove_own_entries(keep=self._latest().entries)

    def compact(self) -> None:
        """Rewrite partitions fragmented across more than `MAX_APPENDS` writes."""
        append_counts = Counter(
            self._partition_of(folder) for folder in self._contents()[0]
        )
        if fragmented := {
            name for name, count in append_counts.items() if count > MAX_APPENDS
        }:
            self.replace_partitions(self.read(fragmented), fragmented)

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._latest().number

    def last_label(self) -> str | None:
        """Return the label of the latest labelled append."""
        return self._latest().label

    def unused_folders(self) -> list[str]:
        """List unreferenced write directories for cleanup by the storage retention policy.

        The result includes in-progress writes, so only old directories are safe to delete.
        """
        write_folders = {
            name for name in self._root.names() if name.startswith("write_id=")
        }
        unreferenced = write_folders - self._latest().entries
        return [f"{self.path}/{name}" for name in sorted(unreferenced)]

    def _contents(self) -> tuple[list[str], StructType | None]:
        version = self._last_seen = self._latest()
        return version.folders, (
            StructType.fromJson(version.schema) if version.schema else None
        )

    def _latest(self) -> _Version:
        manifest_name = self._root.last_name("_versions/*.json")
        if manifest_name is None:
            return _Version()
        return _Version(
            **json.loads(self._root.read_text(f"_versions/{manifest_name}"))
        )

    def _write(self, df: DataFrame, arranged: bool = False) -> list[str]:
        folder = self._root.new_subfolder("write_id=w")
        self._writer(df, arranged).save(f"{self.path}/{folder}")
        if not self.partition_by:
            return [folder]
        return [f"{folder}/{name}" for name in self._partition_folders(folder)]

    def _commit(
        self,
        added_folders: list[str],
        dropped_partitions: Container[str],
        schema: StructType | None = None,
        label: str | None = None,
    ) -> None:
        base_version = self._latest()
        retained = [
            name
            for name in base_version.folders
            if self._partition_of(name) not in dropped_partitions
        ]
        if self._last_seen and set(base_version.folders) - {
            *retained,
            *self._last_seen.folders,
        }:
            raise ConcurrentWriteError(
                f"Another job has written to {self.path} meanwhile."
            )
        new_version = _Version(
            number=base_version.number + 1,
            folders=retained + added_folders,
            schema=schema.jsonValue() if schema else base_version.schema,
            label=label or base_version.label,
        )
        self._root.publish_text(new_version.file, json.dumps(asdict(new_version)))
        self._last_seen = new_version
        logger.info("%s is at version %d.", self.path, new_version.number)
        self._root.remove_own_entries(keep=base_version.entries | new_version.entries)


class Store:
    """The root directory for job tables, state and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._open: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, allocate_scratch_folder(spark))

    def versioned(
        self, name: str, *partition_by: str, fold: Reducer | None = None
    ) -> VersionedTable:
        """Return the named versioned Parquet table, opening it on first use."""
        if name not in self._open:
            self._open[name] = VersionedTable(
                self.spark, f"{self.root}/{name}", partition_by
            )
            self._open[name].fold = fold
        return self._open[name]

    def partitioned(
        self, name: str, partition_by: str, file_format: str = "parquet", **options: str
    ) -> PartitionedTable:
        """Return the named partitioned table, opening it on first use."""
        if name not in self._open:
            self._open[name] = PartitionedTable(
                self.spark,
                f"{self.root}/{name}",
                [partition_by],
                file_format,
                **options,
            )
        return self._open[name]

    def compact(self) -> None:
        """Compact the versioned tables opened through this instance."""
        for table in self._open.values():
            if isinstance(table, VersionedTable):
                table.compact()

    def names(self) -> list[str]:
        """List the names of the tables and other directories in the store."""
        return Folder(self.spark, self.root).names()

    def unused_folders(self) -> list[str]:
        """List unreferenced write directories across all versioned tables in the store."""
        root = Folder(self.spark, self.root)
        table_names = (
            name for name in root.names() if root.last_name(f"{name}/_versions/*.json")
        )
        tables = (
            VersionedTable(self.spark, f"{self.root}/{name}") for name in table_names
        )
        return [folder for table in tables for folder in table.unused_folders()]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"
