"""Jobs that maintain the brake event and score tables."""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from trailerlake.periods import VALID_DATE_RANGE, DayRange
from trailerlake.plans.brakes import enrichment, scoring
from trailerlake.plans.brakes.frames import EVENT_KEY, decode_frames, rejected_frames
from trailerlake.plans.brakes.kinematics import (
    compute_kinematics,
    kinematics_from_frames,
)
from trailerlake.plans.brakes.queue import ScoringQueue
from trailerlake.plans.register.vehicles import of_vehicles
from trailerlake.sources.merges import append_new_keys, upsert_earliest, upsert
from trailerlake.sources.positions import filter_by_event_days
from trailerlake.sources.tables import Store, VersionedTable

FLAG_COLUMNS = ("change_time", "outdated")
_DEFAULT_FLAG_EXPRS = ("timestamp(NULL) AS change_time", "false AS outdated")


def event_table(store: Store) -> VersionedTable:
    """Return the table of deduplicated brake events. Vehicle and load are null until enriched."""
    return store.versioned("brake_events", "message_day")


def quarantine_table(store: Store) -> VersionedTable:
    """Return the table of raw rejected frames and their rejection reasons."""
    return store.versioned("rejected_frames")


def score_table(store: Store) -> VersionedTable:
    """Return the score table, with one row per vehicle and score time."""
    return store.versioned("brake_scores", "score_day")


def eligible_vehicle_table(store: Store) -> VersionedTable:
    """Return the table of eligible vehicles used by the latest enrichment run."""
    return store.versioned("brake_vehicles")


def quarantine_frames(store: Store, frames: DataFrame) -> None:
    """Append new frames that fail validation to the quarantine table."""
    append_new_keys(quarantine_table(store), rejected_frames(frames), ["frame_id"])


def store_events(store: Store, frames: DataFrame) -> None:
    """Decode frames and upsert them into the event table, keeping the earliest frame per event."""
    events = decode_frames(frames).selectExpr(
        "*",
        *(
            f"CAST(NULL AS {dtype}) AS {name}"
            for name, dtype in enrichment.ENRICHMENT_COLUMNS.items()
        ),
        *_DEFAULT_FLAG_EXPRS,
        "to_date(message_time) AS message_day",
    )
    upsert_earliest(event_table(store), events, EVENT_KEY, "frame_id")


def enrich_stored_events(
    store: Store,
    positions: DataFrame,
    vehicles: DataFrame,
    days: DayRange = VALID_DATE_RANGE,
) -> None:
    """Enrich the events sent on `days` that have no vehicle yet. Unmatched events stay pending."""
    eligible_table = eligible_vehicle_table(store)
    eligible_table.replace(enrichment.filter_eligible_vehicles(vehicles))
    table = event_table(store)
    existing = table.read(days)
    pending = existing.filter("vehicle_id IS NULL").drop(*enrichment.ENRICHMENT_COLUMNS)
    enriched = enrichment.enrich(
        pending, filter_by_event_days(positions, days), eligible_table.read()
    )
    table.replace_days(
        existing.filter("vehicle_id IS NOT NULL").unionByName(enriched), days
    )


def flag_stored_events(
    store: Store, versions: DataFrame, days: DayRange = VALID_DATE_RANGE
) -> None:
    """Flag brake events that predate their vehicle's latest load change."""
    update_outdated_flags(event_table(store), versions, "message_time", days)


def flag_stored_scores(
    table: VersionedTable, vehicles: DataFrame, versions: DataFrame
) -> None:
    """Flag eligible vehicles' scores in `table` that predate their latest load change."""
    update_outdated_flags(
        table,
        of_vehicles(versions, enrichment.filter_eligible_vehicles(vehicles)),
        "score_time",
    )


def update_outdated_flags(
    table: VersionedTable,
    versions: DataFrame,
    time_column: str,
    partitions: Container[str] | None = None,
) -> None:
    """Update the `FLAG_COLUMNS`, rewriting only partitions in which they change.

    No row is deleted and no flag is cleared.
    """
    flags_expr = f"struct({', '.join(FLAG_COLUMNS)})"
    existing = table.read(partitions).selectExpr("*", f"{flags_expr} AS stored")
    changed = enrichment.flag_outdated(existing, versions, time_column).filter(
        f"{flags_expr} != stored"
    )
    if affected_partitions := table.partitions_of(changed):
        df = table.read(affected_partitions)
        flagged = enrichment.flag_outdated(df, versions, time_column).select(df.columns)
        table.replace_partitions(flagged, affected_partitions)


def import_score_history(store: Store, history: DataFrame) -> VersionedTable:
    """Import scores from a legacy system, preserving their flags."""
    table = store.versioned("brake_score_history", "score_month")
    flag_exprs = "timestamp(NULL) AS change_time", "flagged AS outdated"
    scores = history.selectExpr(
        "*", *flag_exprs, "trunc(score_time, 'month') AS score_month"
    )
    append_new_keys(table, scores, ["score_id"])
    return table


def score_frames(
    store: Store,
    frames: DataFrame,
    positions: DataFrame,
    vehicles: DataFrame,
    versions: DataFrame,
) -> None:
    """Compute scores from raw frames and upsert them into the score table."""
    events = kinematics_from_frames(frames, positions, vehicles, versions)
    scores = _build_score_rows(
        scoring.number_events(events), vehicles, scoring.WINDOW_SIZE
    )
    upsert(score_table(store), scores, scoring.SCORE_KEY)


def score_stored_events(
    store: Store,
    positions: DataFrame,
    vehicles: DataFrame,
    versions: DataFrame,
    days: DayRange = VALID_DATE_RANGE,
) -> None:
    """Run the incremental job on the event table: enrich, flag, and score new windows.

    Processes the events sent on `days`. Ranges may overlap between runs, so use a lookback long
    enough to cover late-arriving frames and positions. Older days are read only after a vehicle's
    load settings change, or as far back as the windows containing a late event extend.
    """
    enrich_stored_events(store, positions, vehicles, days)
    queue = ScoringQueue(store)
    load_changes = enrichment.detect_load_changes(versions)
    if queue.knows(load_changes):
        flag_stored_events(store, versions, days)
    else:
        flag_stored_events(store, versions)
        if score_table(store).partitions():
            flag_stored_scores(score_table(store), vehicles, versions)
        queue.retire(load_changes)
    scorable_events = compute_kinematics(
        event_table(store).read(days), enrichment.filter_eligible_vehicles(vehicles)
    )
    score_new_events(store, scorable_events, vehicles)


def score_new_events(
    store: Store,
    new_events: DataFrame,
    vehicles: DataFrame,
    size: int = scoring.WINDOW_SIZE,
) -> None:
    """Enqueue scorable events, score the windows they complete or change, and mark consumed events.

    Each run fits the events received since the previous run, plus fewer than `size` older events
    per vehicle. A late event causes its vehicle's scores to be recomputed from that event's time.
    Scores are written before events are marked as consumed, so the call is safe to retry after a
    failure between the two steps.
    """
    queue = ScoringQueue(store)
    table = score_table(store)
    batch = queue.work_for(new_events)
    if table.version() and batch.since.isEmpty():
        return
    numbered_events = scoring.number_events(batch.events)
    scores = _build_score_rows(numbered_events, vehicles, size)
    _replace_scores(table, scores, batch.since)
    queue.settle(batch, scoring.with_consumed(numbered_events, size))


def read_scoring_progress(
    store: Store, vehicles: DataFrame, size: int = scoring.WINDOW_SIZE
) -> DataFrame:
    """Return each eligible vehicle's scoring progress as of the latest `score_new_events` run."""
    eligible_vehicles = enrichment.filter_eligible_vehicles(vehicles)
    events = ScoringQueue(store).events()
    return scoring.compute_scoring_progress(
        eligible_vehicles, events, score_table(store).read(), size
    )


def _build_score_rows(
    numbered_events: DataFrame, vehicles: DataFrame, size: int
) -> DataFrame:
    scores = scoring.scores(
        numbered_events, enrichment.filter_eligible_vehicles(vehicles), size
    )
    return scores.selectExpr("*", *_DEFAULT_FLAG_EXPRS, "date(score_time) AS score_day")


def _replace_scores(
    table: VersionedTable, new_scores: DataFrame, cutoffs: DataFrame
) -> None:
    """Overwrite the scores of each vehicle in `cutoffs` from its `since` timestamp onward."""
    if not table.partitions():
        table.append(new_scores)
        return

    def filter_scores(scores: DataFrame, condition: str) -> DataFrame:
        return (
            scores.join(cutoffs, "vehicle_id", "left").filter(condition).drop("since")
        )

    replace_condition = "score_time >= since"
    scan_days = DayRange(
        DayRange.spanning(cutoffs, to_date("since")).first, VALID_DATE_RANGE.last
    )
    affected_partitions = table.partitions_of(
        filter_scores(table.read(scan_days), replace_condition)
    )
    unchanged = filter_scores(
        table.read(affected_partitions), f"({replace_condition}) IS NOT TRUE"
    )
    table.replace_partitions(
        filter_scores(new_scores, replace_condition).unionByName(unchanged),
        affected_partitions,
    )
