"""Spark session configuration and the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from functools import cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Applied only to keys that are not already set on the session.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions (a hot vehicle or partner) even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Data often grows 100x after a shuffle (nested arrays, XML), so limit partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM won't JIT-compile larger methods, so whole-stage codegen is slower above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # JSON and hex bodies compress more than tenfold, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Listing a month of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # A task that writes to few partitions keeps a file open for each instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the call site of every Column makes wide projections ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "trailerlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults to a session. Always set UTC, because all jobs assume UTC days."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, creating one only in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    # The config key itself cannot be changed on a running session.
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trailerlake-"))
    return spark.sparkContext.getCheckpointDir()


def allocate_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared folder. It is deleted when the application exits."""
    return f"{_create_app_folder(spark.sparkContext, shared_folder(spark))}/{uuid.uuid4().hex}"


@cache
def _create_app_folder(sc: SparkContext, shared_path: str) -> str:
    """Create a temporary folder for this application and return its fully qualified URI."""
    path = sc._jvm.org.apache.hadoop.fs.Path(
        f"{shared_path}/trailerlake-{uuid.uuid4().hex}"
    )
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()
