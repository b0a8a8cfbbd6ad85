"""Queue of valid braking events and their scoring status.

An event is *pending* while it is among its vehicle's latest 199, and *consumed* once it has started
a window. Pending events share one partition, the only one a regular run reads and rewrites.
Consumed events are appended to daily partitions and reread only for late-arriving events. Each
event stores the start time of the window it ends, which bounds that lookback.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, to_date

from trailerlake.execution import materialize
from trailerlake.periods import VALID_DATE_RANGE, DayRange, DaySet
from trailerlake.plans.brakes.scoring import MODEL_INPUTS
from trailerlake.sources.tables import Store

_PENDING = "pending"
_CHANGES_SCHEMA = "vehicle_id bigint, change_time timestamp"


class ScoringBatch(NamedTuple):
    """Input data for a single scoring run.

    Attributes:
        events: Consecutive braking events, through the latest, for each vehicle with new events.
        since: The timestamp of each such vehicle's earliest new event.
        stored: The subset of `events` already stored in the queue.
    """

    events: DataFrame
    since: DataFrame
    stored: DataFrame


class ScoringQueue:
    """Persists braking events and the latest load change applied to each vehicle."""

    def __init__(self, store: Store) -> None:
        self._table = store.versioned("brake_scoring_events", "shelf")
        self._changes = store.versioned("brake_load_changes")

    def events(self) -> DataFrame:
        """Return all braking events with a `consumed` flag."""
        return self._table.read().withColumn("consumed", col("shelf") != _PENDING)

    def knows(self, load_changes: DataFrame) -> bool:
        """Return whether `retire` has already processed all the given load changes."""
        return self._current(
            load_changes.withColumnRenamed("change_time", "message_time")
        ).isEmpty()

    def retire(self, load_changes: DataFrame) -> None:
        """Exclude events at or before each vehicle's `change_time` from future windows."""
        all_changes = self._changes.read(schema=_CHANGES_SCHEMA).unionByName(
            load_changes
        )
        latest = all_changes.groupBy("vehicle_id").agg(
            F.max("change_time").alias("change_time")
        )
        if _PENDING in self._table.partitions():
            self._table.replace_partitions(
                _filter_after_load_change(self._table.read([_PENDING]), latest),
                [_PENDING],
            )
        self._changes.replace(latest)

    def work_for(self, valid_events: DataFrame) -> ScoringBatch:
        """Build a scoring batch for the valid events that are not yet in the queue."""
        incoming = self._current(valid_events.select(MODEL_INPUTS))
        if not self._table.partitions():
            template = incoming.selectExpr(
                "*", "timestamp(NULL) AS window_from", "'' AS shelf"
            )
            return ScoringBatch(
                incoming, _get_earliest_event_times(incoming), template.limit(0)
            )

        pending = self._table.read([_PENDING])
        existing = self._table.read(DaySet.of(incoming, to_date("message_time"))).union(
            pending
        )
        incoming = materialize(
            incoming.join(existing.select("frame_id"), "frame_id", "left_anti")
        )
        start_times = _get_earliest_event_times(incoming)
        pending = pending.join(start_times, "vehicle_id", "left_semi")
        stored = pending.unionByName(self._reopened(pending, start_times))
        return ScoringBatch(
            stored.select(MODEL_INPUTS).unionByName(incoming), start_times, stored
        )

    def settle(self, batch: ScoringBatch, flagged_events: DataFrame) -> None:
        """Commit the batch's events with their `consumed` status and `window_from` in one write."""
        previous_state = batch.stored.selectExpr(
            "frame_id", "shelf", "window_from AS known_from"
        )
        rows = (
            flagged_events.join(previous_state, "frame_id", "left")
            .filter(f"shelf IS NULL OR shelf = '{_PENDING}'")
            .selectExpr(
                *MODEL_INPUTS,
                "coalesce(window_from, known_from) AS window_from",
                f"IF(consumed, string(date(message_time)), '{_PENDING}') AS shelf",
            )
        )
        if _PENDING in self._table.partitions():
            unaffected = self._table.read([_PENDING]).join(
                batch.since, "vehicle_id", "left_anti"
            )
            rows = rows.unionByName(unaffected)
        self._table.replace_partitions(rows, [_PENDING])

    def _reopened(self, pending: DataFrame, start_times: DataFrame) -> DataFrame:
        """Return the consumed events that share a window with a late-arriving event."""
        is_affected = "message_time >= since"
        late = (
            pending.join(start_times, "vehicle_id")
            .filter(is_affected)
            .select(start_times.columns)
            .distinct()
        )
        if (late := materialize(late)).isEmpty():
            return pending.limit(0)
        # An event that ends no window is among its vehicle's earliest, so read the full history.
        lookback_start = F.min(
            coalesce("window_from", lit(VALID_DATE_RANGE.start))
        ).alias("since")
        candidates = (
            self._consumed_since(late).unionByName(pending).join(late, "vehicle_id")
        )
        lookbacks = materialize(
            candidates.filter(is_affected).groupBy("vehicle_id").agg(lookback_start)
        )
        return self._current(self._consumed_since(lookbacks))

    def _consumed_since(self, start_times: DataFrame) -> DataFrame:
        days = DayRange(
            DayRange.spanning(start_times, to_date("since")).first,
            VALID_DATE_RANGE.last,
        )
        joined = self._table.read(days).join(start_times, "vehicle_id")
        return joined.filter("message_time >= since").drop("since")

    def _current(self, events: DataFrame) -> DataFrame:
        return (
            _filter_after_load_change(events, self._changes.read())
            if self._changes.partitions()
            else events
        )


def _filter_after_load_change(events: DataFrame, load_changes: DataFrame) -> DataFrame:
    joined = events.join(load_changes, "vehicle_id", "left")
    return joined.filter("(message_time <= change_time) IS NOT TRUE").drop(
        "change_time"
    )


def _get_earliest_event_times(events: DataFrame) -> DataFrame:
    return events.groupBy("vehicle_id").agg(F.min("message_time").alias("since"))
