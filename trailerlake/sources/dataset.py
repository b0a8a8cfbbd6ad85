"""Batch and streaming access to the source tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailerlake.periods import DayRange
from trailerlake.session import configure
from trailerlake.sources.positions import from_landed, with_local_time
from trailerlake.sources.schemas import SOURCE_TABLES

# Approximate micro-batch size when a stream processes a backlog of files.
BATCH_BYTES = 16 * 2**30


class Dataset:
    """The source tables under one folder, each a Parquet file or folder named `<name>.parquet`.

    To read a table from another source, such as the catalog or a database, pass it as a keyword
    argument: `Dataset(spark, folder, vehicles=spark.table("register.vehicles"))`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        if unknown_tables := sorted(overrides.keys() - SOURCE_TABLES.keys()):
            raise ValueError(
                f"There is no source table named {', '.join(unknown_tables)}."
            )
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")
        self._elsewhere = overrides

    def table(self, name: str) -> DataFrame:
        """Read a raw source table with its declared schema."""
        if name in self._elsewhere:
            return self._elsewhere[name].to(StructType.fromDDL(SOURCE_TABLES[name]))
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Read a source table in the folder as a stream of incoming files."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name])
        # The file source only accepts a single file if its path is a glob pattern.
        pattern = f"{self.folder}/{{{name}}}.parquet"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(pattern)

    @cached_property
    def vehicles(self) -> DataFrame:
        """The vehicle registry."""
        return self.table("vehicles")

    @cached_property
    def positions(self) -> DataFrame:
        """The valid positions from the landing table."""
        return from_landed(self.table("positions"))

    @cached_property
    def local_positions(self) -> DataFrame:
        """The positions with local time columns, as stored in the position table."""
        return with_local_time(self.positions, self.vehicles)

    @cached_property
    def insert_days(self) -> DayRange:
        """The range of days over which positions were ingested."""
        return DayRange.spanning(self.positions, "insert_day")
