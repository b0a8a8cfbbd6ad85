"""Queries that return the BI tables after extracting all due windows of the previous month."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trailerlake.periods import SNAPSHOT_MONTH, SNAPSHOT_TIME
from trailerlake.plans.bi import jobs
from trailerlake.plans.bi.tables import (
    MONITORING_OVERVIEW_COLUMNS,
    STATUS_OVERVIEW_COLUMNS,
)
from trailerlake.plans.reports.report import ReportData
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def _run_and_read_extract(
    spark: SparkSession, data_dir: str, extract: jobs.Extract, table: jobs.BiTable
) -> DataFrame:
    """Run an extract for a single table in a scratch store and read the result."""
    data = ReportData(Dataset(spark, data_dir))
    store = Store.scratch(spark)
    single_table_extract = replace(extract, tables=(table,))
    jobs.run_extract(
        store, data, single_table_extract, SNAPSHOT_TIME, SNAPSHOT_MONTH.start
    )
    return table.open(store).read().drop("bi_window")


def bi_index_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position index of subscribed vehicles, flattened for the BI store.

    One distinct row per installed device and position not yet delivered to the partner.
    """
    return _run_and_read_extract(spark, data_dir, jobs.INDEX, jobs.INDEX_TABLE)


def bi_index_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset slots in subscribed customers' positions, to accompany the BI index.

    A position with no asset slots yields one row with null asset columns.
    """
    return _run_and_read_extract(spark, data_dir, jobs.INDEX, jobs.ASSET_TABLE)


def bi_monitoring_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deduplicated overview of the BI monitoring table for subscribed vehicles.

    The full table also contains every scalar field of the monitoring document, and is exported as
    JSON for a partner.
    """
    df = _run_and_read_extract(spark, data_dir, jobs.MONITORING, jobs.MONITORING_TABLE)
    return df.select(*MONITORING_OVERVIEW_COLUMNS).distinct()


def bi_monitoring_wsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asset, probe and door readings in subscribed customers' positions.

    One distinct row per combination of the three within a payload, with nulls for an empty array.
    """
    return _run_and_read_extract(spark, data_dir, jobs.MONITORING, jobs.SENSOR_TABLE)


def bi_monitoring_tires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid tire slot in subscribed customers' positions, with its alert flags."""
    return _run_and_read_extract(spark, data_dir, jobs.MONITORING, jobs.TIRE_TABLE)


def bi_monitoring_reefer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reefer unit readings in subscribed customers' positions.

    One distinct row per combination of compartment, digital input and maintenance time, with nulls
    for an empty array.
    """
    return _run_and_read_extract(spark, data_dir, jobs.MONITORING, jobs.REEFER_TABLE)


def bi_status_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview columns of the flattened trip status table for subscribed vehicles.

    One row per device, undelivered trip and combination of the trip's tires, probes and assets.
    """
    return _run_and_read_extract(
        spark, data_dir, jobs.STATUS, jobs.STATUS_TABLE
    ).select(*STATUS_OVERVIEW_COLUMNS)


def bi_window_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each BI extract's processed windows and its next pending window.

    A window is due six days after its start. Only the checkpoints and history are updated here;
    no BI tables are loaded.
    """
    data = ReportData(Dataset(spark, data_dir))
    store = Store.scratch(spark)
    for extract in jobs.EXTRACTS:
        metadata_only_extract = replace(extract, tables=())
        jobs.run_extract(
            store, data, metadata_only_extract, SNAPSHOT_TIME, SNAPSHOT_MONTH.start
        )
    history = jobs.window_history_table(store).read()
    current = jobs.current_window_table(store).read()
    return history.unionByName(current).drop("message")
