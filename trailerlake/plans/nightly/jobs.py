"""Nightly pipeline: stage positions, then update the infraction and tire tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trailerlake.execution import cached, run_concurrently
from trailerlake.periods import DayRange
from trailerlake.plans.conduct.infractions import (
    count_daily_infractions,
    infractions,
    get_monitored_speed_limits,
)
from trailerlake.plans.conduct.jobs import store_infractions
from trailerlake.plans.control.run_log import RunLog
from trailerlake.plans.nightly.figures import (
    VEHICLE_DAY_KEY,
    RUN_KEY,
    compute_run_metrics,
)
from trailerlake.plans.positions.jobs import read_staged, stage_zones
from trailerlake.plans.tires.jobs import daily_tire_table, load_tire_details
from trailerlake.plans.tires.readings import compute_daily_extremes
from trailerlake.sources.merges import restate, upsert
from trailerlake.sources.positions import PositionSource, resolve_positions
from trailerlake.sources.tables import Store, VersionedTable

PROCESS = "nightly_zone_chain"


def run_metrics_table(store: Store) -> VersionedTable:
    """Return the table of metrics per run and affected vehicle-day."""
    return store.versioned("nightly_figures", "run_day")


def infraction_day_table(store: Store) -> VersionedTable:
    """Return the daily infraction count table.

    It is partitioned by local day because runs restate entire local days.
    """
    return store.versioned("infraction_days", "local_day")


def run_nightly_chain(
    store: Store,
    local_positions: PositionSource,
    vehicles: DataFrame,
    policies: DataFrame,
    buckets: Sequence[str],
    insert_days: DayRange,
) -> None:
    """Run the nightly pipeline for each bucket's pending insert days.

    Buckets with the same pending days are processed in a single pass. A failure aborts the
    pipeline before the run is logged, so the next call retries that run.
    """
    run_log = RunLog(store, PROCESS)
    speed_limits = get_monitored_speed_limits(vehicles, policies)
    for days, pending_buckets in run_log.pending(PROCESS, insert_days, buckets).items():
        with run_log.recording(PROCESS, days, pending_buckets):
            positions = resolve_positions(local_positions, days)
            staging = stage_zones(store, positions, vehicles, pending_buckets, days)
            try:
                _update_derived_tables(
                    store,
                    read_staged(staging, pending_buckets),
                    vehicles,
                    speed_limits,
                    days,
                )
            finally:
                staging.drop_partitions(pending_buckets)


def _update_derived_tables(
    store: Store,
    staged: DataFrame,
    vehicles: DataFrame,
    speed_limits: DataFrame,
    days: DayRange,
) -> None:
    staged = staged.withColumn("is_new", expr("array_contains(run_days, insert_day)"))
    affected_days = staged.select(VEHICLE_DAY_KEY).distinct()
    with cached(
        infractions(staged, speed_limits, "insert_day", "local_day", "is_new")
    ) as infraction_details:
        store_infractions(store, infraction_details.filter("is_new"))
        restate(
            infraction_day_table(store),
            count_daily_infractions(infraction_details, "local_day"),
            affected_days,
        )

        daily_tire_extremes = compute_daily_extremes(staged, vehicles)
        run_metrics = compute_run_metrics(staged, vehicles, infraction_details)
        run_concurrently(
            store.spark,
            partial(load_tire_details, store, staged.filter("is_new"), vehicles, days),
            partial(
                restate, daily_tire_table(store), daily_tire_extremes, affected_days
            ),
            partial(upsert, run_metrics_table(store), run_metrics, RUN_KEY),
        )
