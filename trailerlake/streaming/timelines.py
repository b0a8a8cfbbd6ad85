"""Incrementally update odometer totals and trips from landed positions.

Both calculations store the columns they need in a timeline table. Each batch re-aggregates the
vehicle-days it affects, propagates state through those vehicles' later days, and writes the days
that changed. A late-arriving position therefore corrects its own day and all dependent days.

Each stored day references the vehicle's previous day. A batch therefore reads only from its
earliest day onward, plus one earlier day per vehicle, regardless of the length of the history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, min_by
from pyspark.sql.streaming import StreamingQuery

from trailerlake.execution import cached, materialize
from trailerlake.periods import VALID_DATE_RANGE, DayRange
from trailerlake.plans.odometer import totals
from trailerlake.plans.register.vehicles import of_vehicles
from trailerlake.plans.trips import segments
from trailerlake.sources.merges import (
    upsert_earliest,
    latest_revision_reducer,
    append_revisions,
)
from trailerlake.sources.positions import VEHICLE_DAY, from_landed
from trailerlake.sources.tables import Store, VersionedTable
from trailerlake.streaming.runner import start_stream


@dataclass(frozen=True)
class _DailyCalculation:
    """A batch calculation at vehicle-day granularity.

    Attributes:
        name: Identifier used in the table names.
        inputs: Column expressions to store in the timeline.
        summarize: Aggregates a timeline into one independent row per vehicle-day.
        chain: Adds columns that depend on earlier days, starting from an optional initial state.
        closing_state: Extracts the state to carry forward from one chained day per vehicle.
    """

    name: str
    inputs: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    chain: Callable[[DataFrame, DataFrame | None], DataFrame]
    closing_state: Callable[[DataFrame], DataFrame]

    def timeline_table(self, store: Store) -> VersionedTable:
        return store.versioned(f"live_{self.name}_timeline", "day")

    def day_table(self, store: Store) -> VersionedTable:
        return store.versioned(
            f"live_{self.name}_days", "day", fold=latest_revision_reducer(VEHICLE_DAY)
        )

    def last_day_table(self, store: Store) -> VersionedTable:
        return store.versioned(f"live_{self.name}_last_days", fold=_last_days)


_ODOMETER = _DailyCalculation(
    name="odometer",
    inputs=[totals.READING_EXPR],
    summarize=totals.summarize_days,
    chain=totals.chain_days,
    closing_state=totals.state_after,
)
_TRIPS = _DailyCalculation(
    name="trip",
    inputs=segments.RULE_INPUTS,
    summarize=segments.plan_days,
    chain=segments.with_carry_overs,
    closing_state=segments.closing_state,
)


def start_odometer_stream(
    landed: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the totals for `read_live_odometer` from landed positions."""
    return _start(_ODOMETER, landed, store, checkpoint, interval)


def read_live_odometer(store: Store) -> DataFrame:
    """Return the distance and closing total of each vehicle-day with a reading."""
    days = _ODOMETER.day_table(store).read().filter("position_count > 0")
    return days.selectExpr(
        "vehicle_id",
        "day AS odometer_day",
        "position_count",
        "distance",
        "closing_total",
    )


def start_trip_stream(
    landed: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the trips for `read_live_trips` from landed positions."""
    return _start(_TRIPS, landed, store, checkpoint, interval)


def read_live_trips(store: Store) -> DataFrame:
    """Return the trips derived from all positions landed so far."""
    return segments.explode_trips(_TRIPS.day_table(store).read())


def _start(
    calculation: _DailyCalculation,
    landed: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    timeline_table = calculation.timeline_table(store)
    day_table = calculation.day_table(store)
    last_day_table = calculation.last_day_table(store)

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            upsert_earliest(
                timeline_table, batch, ["vehicle_id", "position_time"], "ingest_id"
            )
            affected_keys = batch.select(VEHICLE_DAY).distinct()
            timeline = timeline_table.read(timeline_table.partitions_of(batch))
            with cached(
                calculation.summarize(
                    timeline.join(affected_keys, VEHICLE_DAY, "left_semi")
                )
            ) as updates:
                append_revisions(
                    day_table,
                    _recompute_changed_days(
                        calculation, day_table, last_day_table, updates
                    ),
                )
                last_day_table.append(_last_days(updates))

    columns = (*VEHICLE_DAY, "position_time", "ingest_id", *calculation.inputs)
    positions = from_landed(landed).selectExpr(*columns)
    return start_stream(positions, handle_batch, store, checkpoint, interval)


def _recompute_changed_days(
    calculation: _DailyCalculation,
    day_table: VersionedTable,
    last_day_table: VersionedTable,
    updates: DataFrame,
) -> DataFrame:
    """Recompute each vehicle from its first updated day onward and return new or changed rows.

    Earlier days are unaffected and only provide the initial state.
    """
    previous_day = lag("day").over(Window.partitionBy("vehicle_id").orderBy("day"))
    if not last_day_table.partitions():
        return calculation.chain(updates, None).withColumn("previous_day", previous_day)

    first_updated_days = updates.groupBy("vehicle_id").agg(
        F.min("day").alias("first_fresh")
    )
    recent_days = day_table.read(
        DayRange(DayRange.spanning(updates, "day").first, VALID_DATE_RANGE.last)
    )
    affected_days = of_vehicles(recent_days, updates).join(
        first_updated_days, "vehicle_id"
    )
    affected_days = affected_days.filter("day >= first_fresh").drop(
        "first_fresh", "revision"
    )

    # Seed from the stored day before the first affected one, falling back to the vehicle's last day.
    fallback_links = of_vehicles(last_day_table.read(), updates).selectExpr(
        "vehicle_id", "day + 1", "day"
    )
    day_links = affected_days.select(*VEHICLE_DAY, "previous_day").union(fallback_links)
    seed_day_expr = min_by("previous_day", "day").alias("day")
    seed_keys = materialize(day_links.groupBy("vehicle_id").agg(seed_day_expr))
    seed_days = day_table.read(day_table.partitions_of(seed_keys)).join(
        seed_keys, VEHICLE_DAY, "left_semi"
    )

    unchanged_summaries = affected_days.select(updates.columns).join(
        updates, VEHICLE_DAY, "left_anti"
    )
    recomputed_days = (
        calculation.chain(
            unchanged_summaries.unionByName(updates),
            calculation.closing_state(seed_days),
        )
        .join(seed_keys.withColumnRenamed("day", "anchor"), "vehicle_id", "left")
        .withColumn("previous_day", coalesce(previous_day, "anchor"))
    )
    return recomputed_days.select(affected_days.columns).subtract(affected_days)


def _last_days(days: DataFrame) -> DataFrame:
    return days.groupBy("vehicle_id").agg(F.max("day").alias("day"))
