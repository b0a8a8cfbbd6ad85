"""Queries on the output of the nightly pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.plans.nightly.jobs import run_metrics_table, run_nightly_chain
from trailerlake.plans.positions.staging import list_zone_buckets
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def nightly_zone_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly pipeline and return each run's metrics for the vehicle-days it affected.

    One row per run day, vehicle and local day, with the staged and new positions, infractions and
    tire extremes. The latest run for a day holds its metrics restated for late-arriving data.
    """
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    run_nightly_chain(
        store,
        dataset.local_positions,
        dataset.vehicles,
        dataset.table("usage_policies"),
        list_zone_buckets(dataset.vehicles),
        dataset.insert_days,
    )
    return run_metrics_table(store).read()
