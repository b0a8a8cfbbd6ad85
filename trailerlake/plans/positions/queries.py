"""Queries on positions and the position table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.plans.positions import facts, jobs
from trailerlake.plans.positions.staging import expand_by_run_day, list_zone_buckets
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def position_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rows into the position table read by all batch jobs and return its contents.

    One row per position, with its local time and day. Payloads are stored in full but returned
    here as counts.
    """
    dataset = Dataset(spark, data_dir)
    table = jobs.load_landed_positions(
        Store.scratch(spark), dataset.table("positions"), dataset.vehicles
    )
    return jobs.summarize_payloads(table.read()).select(
        "ingest_id",
        "vehicle_id",
        "customer_id",
        "position_time",
        "local_time",
        "local_day",
        "zone_slug",
        "data_insert",
        "session_number",
        "tpm_payloads",
        "ebs_payloads",
        "wsn_payloads",
        "reefer_payloads",
    )


def position_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined landed rows, used to identify unassigned or misconfigured devices.

    The reason is NO_VEHICLE, NO_TIME, or BAD_CLOCK for a timestamp outside the 32-bit clock range.
    """
    landed = Dataset(spark, data_dir).table("positions")
    table = jobs.set_aside_unusable(Store.scratch(spark), landed)
    return table.read().selectExpr(
        "ingest_id",
        "reason",
        "data_insert",
        "veiculo AS vehicle_id",
        "cliente AS customer_id",
        "pyaload_diag.header.owner_id AS unit_id",
        "data_posicao AS clock",
    )


def incremental_position_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's daily incremental run and whether that run processes it.

    A run reads only local days from five days before to two days after its run day. Positions
    outside this window are TOO_LATE or TOO_EARLY and never reach the warehouse feeds.
    """
    return facts.assign_incremental_runs(Dataset(spark, data_dir).local_positions)


def zone_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly staging data: all positions to date for vehicle-days with new data.

    One row per run day and position. `flag_new` is 1 when the run day is the position's insert
    day.
    """
    dataset = Dataset(spark, data_dir)
    buckets = list_zone_buckets(dataset.vehicles)
    table = jobs.stage_zones(
        Store.scratch(spark),
        dataset.local_positions,
        dataset.vehicles,
        buckets,
        dataset.insert_days,
    )
    return expand_by_run_day(jobs.read_staged(table, buckets)).select(
        "run_day",
        "ingest_id",
        "gmt_bucket",
        "vehicle_id",
        "local_day",
        "position_time",
        "flag_new",
    )


def position_duplicates_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate transmissions for the same vehicle and second into one row.

    Each field takes its maximum reported value, and `copies` is the number of transmissions.
    """
    return facts.merge_resent_positions(Dataset(spark, data_dir).positions)


def position_truck_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the towing truck and all coupled asset ids for each timeline position.

    The truck is the first active entry of the asset list, or 0 if there is none.
    """
    dataset = Dataset(spark, data_dir)
    return facts.get_trucks_and_assets(dataset.positions, dataset.vehicles).drop("day")


def firmware_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest firmware version, last-seen time and release label.

    All three are null for a vehicle that never reported a valid version.
    """
    return facts.get_latest_firmware(Dataset(spark, data_dir).positions)
