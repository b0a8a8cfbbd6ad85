"""Run log maintenance queries that operate on a scratch copy of the source log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.execution import materialize
from trailerlake.periods import SNAPSHOT_TIME
from trailerlake.plans.control.run_log import RunLog, get_latest_runs
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def _create_run_log(spark: SparkSession, data_dir: str) -> RunLog:
    run_log = RunLog(Store.scratch(spark))
    run_log.table.replace(Dataset(spark, data_dir).table("process_runs"))
    return run_log


def process_next_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incremental job's next data window, starting at the end of its previous one.

    Jobs with no previous window start at midnight yesterday. New windows are appended to the log.
    """
    return _create_run_log(spark, data_dir).advance(SNAPSHOT_TIME, materialize)


def process_runs_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after pruning it to the latest 30 runs per job and parameter value.

    All runs tied at the cutoff are retained.
    """
    run_log = _create_run_log(spark, data_dir)
    run_log.trim()
    return get_latest_runs(run_log.runs())
