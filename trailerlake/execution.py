"""Helpers for checkpointing and caching DataFrames and running independent writes concurrently.

All helpers tolerate executor loss: none relies on a single executor's disk or memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from trailerlake.session import allocate_scratch_folder, shared_folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def snapshot(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet files so that Spark has accurate size statistics.

    Use this instead of `materialize` for the lookup side of a join with wide position rows. Spark
    broadcasts a snapshot below the broadcast threshold and shuffles a larger one. With only an
    estimate, it would shuffle the positions before learning the actual size.
    """
    spark = rows.sparkSession
    folder = allocate_scratch_folder(spark)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run actions concurrently to make use of idle cores, and return their results in order.

    The actions must not write to the same table. If one fails, its exception is raised after all
    actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def error_summary(error: Exception) -> str:
    """Summarize an exception in one line for a status table, omitting Spark's stack trace."""
    first_lines = " ".join(str(error).strip().splitlines()[:2])
    return f"{type(error).__name__}: {first_lines}"
