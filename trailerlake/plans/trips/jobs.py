"""Daily trip jobs. Each overwrites the day partitions it processes, so reruns are idempotent."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from trailerlake.execution import materialize, run_concurrently
from trailerlake.periods import VALID_DATE_RANGE, ONE_DAY, DayRange
from trailerlake.plans.control.run_log import RunLog, run_logged
from trailerlake.plans.odometer import totals
from trailerlake.plans.odometer.jobs import odometer_state, store_odometer
from trailerlake.plans.positions.facts import (
    TRUCK_COLUMNS,
    TRUCK_INPUT_EXPR,
    with_trucks,
)
from trailerlake.plans.trips import episodes, segments, sensors, summaries
from trailerlake.sources.positions import (
    PositionSource,
    resolve_positions,
    filter_by_event_days,
    cached_timeline,
    timeline,
)
from trailerlake.sources.tables import Store, VersionedTable

PROCESS = "daily_trip_chain"


def last_position_table(store: Store) -> VersionedTable:
    """Return the state table holding the last position per vehicle-day."""
    return store.versioned("last_positions", "state_day")


def stop_move_table(store: Store) -> VersionedTable:
    """Return the table of timeline positions with their stop/move status, truck and assets."""
    return store.versioned("stop_move", "day")


def trip_table(store: Store) -> VersionedTable:
    """Return the table of per-trip route summaries."""
    return store.versioned("trips", "day")


def trip_detail_table(store: Store) -> VersionedTable:
    """Return the table of tire slots, cargo probes and asset slots per trip position."""
    return store.versioned("trip_details", "day")


def trip_temperature_table(store: Store) -> VersionedTable:
    """Return the table of cargo probe temperatures per trip position."""
    return store.versioned("trip_temperatures", "trip_day")


def get_run_inputs() -> list[str]:
    """Return the timeline column expressions that a `TripRun` needs to write all tables."""
    inputs = [
        *segments.RULE_INPUTS,
        *episodes.STOP_MOVE_INPUTS,
        *summaries.route().inputs,
    ]
    return [*inputs, sensors.PROBE_INPUT, TRUCK_INPUT_EXPR]


class TripRun:
    """Segments a date range into trips once and reuses the result to write the trip tables.

    `timeline_df` is the timeline for `days`, with the columns from `get_run_inputs`. The only
    history read is the previous day's stored last positions.
    """

    def __init__(self, store: Store, timeline_df: DataFrame, days: DayRange) -> None:
        self._store = store
        self._days = days
        self._trip_days = materialize(
            segments.build_trip_days(timeline_df, _read_previous_state(store, days))
        )
        self._tagged = segments.tag_with_trips(
            timeline_df, segments.explode_trips(self._trip_days)
        )

    def write_trips(self) -> VersionedTable:
        """Write one summary row per trip."""
        df = summaries.summarize(self._tagged, summaries.route())
        return self._write(trip_table(self._store), df)

    def write_stop_move(
        self, odometer_days: DataFrame, vehicles: DataFrame
    ) -> VersionedTable:
        """Write one stop/move row per timeline position."""
        enriched_df = with_trucks(self._tagged, self._trip_days, vehicles)
        df = episodes.stop_move(
            enriched_df, self._trip_days, odometer_days, *TRUCK_COLUMNS
        )
        return self._write(stop_move_table(self._store), df)

    def write_last_positions(self, odometer_days: DataFrame) -> VersionedTable:
        """Write the end-of-day state for the next run."""
        df = episodes.last_positions(self._trip_days, odometer_days)
        return self._write(last_position_table(self._store), df)

    def write_sensor_details(self, positions: DataFrame) -> VersionedTable:
        """Write the wide table of tire slots, cargo probes and asset slots for this run."""
        trips = segments.explode_trips(self._trip_days)
        (position_count,) = trips.selectExpr("zeroifnull(sum(position_count))").first()
        df = sensors.build_sensor_details(self._tagged, position_count, positions)
        table = trip_detail_table(self._store)
        table.replace_partitions(df, self._days, arranged=True)
        return table

    def write_cargo_temperatures(self) -> VersionedTable:
        """Write the probe temperatures for cold-chain reports."""
        df = sensors.extract_cargo_temperatures(self._tagged)
        return self._write(trip_temperature_table(self._store), df)

    def _write(self, table: VersionedTable, df: DataFrame) -> VersionedTable:
        table.replace_days(df, self._days)
        return table


def run_daily_chain(
    store: Store,
    positions: PositionSource,
    vehicles: DataFrame,
    days: DayRange,
    rerun: bool = False,
) -> None:
    """Run the odometer job and then the trip jobs, from the run log's watermark to `days.last`.

    All jobs in a run share one cached timeline; only the detail job reads its sensor values from
    the source. A failed run is not logged, so the next call retries it.

    Args:
        store: Store containing the tables, the state from earlier runs and the run log.
        positions: Position source; only the days being processed are read.
        vehicles: Vehicle register, which defines how each vehicle's truck is identified.
        days: The UTC days to process.
        rerun: Reprocess all of `days`, even if logged as complete, to pick up late-arriving
            positions. Later days depend on earlier ones, so the range should extend to the last
            completed day.
    """

    def process_batch(batch_days: DayRange) -> None:
        batch_positions = filter_by_event_days(
            resolve_positions(positions, batch_days), batch_days
        )
        with cached_timeline(batch_positions, *get_run_inputs()) as timeline_df:
            odometer_days = store_odometer(store, timeline_df, batch_days)
            run = TripRun(store, timeline_df, batch_days)
            run_concurrently(
                store.spark,
                run.write_trips,
                partial(run.write_stop_move, odometer_days, vehicles),
                partial(run.write_last_positions, odometer_days),
                partial(run.write_sensor_details, batch_positions),
                run.write_cargo_temperatures,
            )

    run_logged(store, PROCESS, days, process_batch, rerun)


class ChainResults:
    """Provides complete trips and odometer totals regardless of the daily pipeline's progress.

    Days covered by the run log are read from the store; all others are computed from positions.
    Without a store, all days are computed.
    """

    def __init__(self, store: Store | None = None) -> None:
        self._store = store
        self._done = RunLog(store, PROCESS).finished_days() if store else None

    def trips(self, positions: DataFrame, days: DayRange) -> DataFrame:
        """Return the key, `end_time` and `end_cause` of each trip within `days`.

        The result may include stored trips that are not in `positions`.
        """

        def compute_trips(
            day_range: DayRange, state: DataFrame | None = None
        ) -> DataFrame:
            timeline_df = timeline(
                filter_by_event_days(positions, day_range), *segments.RULE_INPUTS
            )
            return segments.explode_trips(segments.build_trip_days(timeline_df, state))

        completed_days = self._done
        trip_dfs = (
            [trip_table(self._store).read(days).filter(completed_days.holds("day"))]
            if completed_days
            else []
        )
        if not completed_days or days.first < completed_days.first:
            # A trip can carry over from the previous day, so earlier days must be segmented too.
            last_day = (
                min(days.last, completed_days.first - ONE_DAY)
                if completed_days
                else days.last
            )
            trip_dfs.append(
                compute_trips(DayRange(min(VALID_DATE_RANGE.first, last_day), last_day))
            )
        if completed_days and days.last > completed_days.last:
            pending_days = DayRange(completed_days.last + ONE_DAY, days.last)
            trip_dfs.append(
                compute_trips(
                    pending_days, _read_previous_state(self._store, pending_days)
                )
            )
        trip_dfs = [
            df.select(*segments.TRIP, "end_time", "end_cause") for df in trip_dfs
        ]
        return reduce(DataFrame.unionByName, trip_dfs).filter(days.holds("day"))

    def odometer(self, positions: DataFrame) -> DataFrame:
        """Return the current odometer state of each vehicle in `positions` or the stored state."""
        state = None
        if self._done:
            first_day = self._done.last + ONE_DAY
            pending_days = DayRange(first_day, max(first_day, VALID_DATE_RANGE.last))
            positions = filter_by_event_days(positions, pending_days)
            state = odometer_state(self._store).before(pending_days)
        odometer_days = totals.summarize_odometer_days(
            timeline(positions, totals.READING_EXPR), state
        )
        return totals.closing_state(odometer_days, state)


def _read_previous_state(store: Store, days: DayRange) -> DataFrame | None:
    state_table = last_position_table(store)
    previous_day_partitions = {str(days.first - ONE_DAY)} & state_table.partitions()
    return (
        state_table.read(previous_day_partitions) if previous_day_partitions else None
    )
