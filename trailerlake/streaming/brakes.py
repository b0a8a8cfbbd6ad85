"""Streaming jobs that ingest brake frames and enrich them with their matching positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date
from pyspark.sql.streaming import StreamingQuery

from trailerlake.execution import cached
from trailerlake.plans.brakes import enrichment
from trailerlake.plans.brakes.frames import EVENT_KEY, POSITION_KEY, decode_frames
from trailerlake.plans.brakes.jobs import quarantine_frames, store_events
from trailerlake.plans.register.vehicles import of_vehicles
from trailerlake.sources.merges import (
    upsert_earliest,
    latest_revision_reducer,
    append_revisions,
)
from trailerlake.sources.positions import from_landed
from trailerlake.sources.tables import Store, VersionedTable
from trailerlake.streaming.runner import start_stream


def start_frame_stream(
    frames: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that stores deduplicated braking events and quarantines invalid frames."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            quarantine_frames(store, batch_df)
            store_events(store, batch_df)

    return start_stream(frames, process_batch, store, checkpoint, interval)


def enriched_event_table(store: Store) -> VersionedTable:
    """Return the table of braking events matched to a position with a load value."""

    def get_latest_active_events(df: DataFrame) -> DataFrame:
        return latest_revision_reducer(EVENT_KEY)(df).filter("vehicle_id IS NOT NULL")

    return store.versioned(
        "live_enriched_brakings", "message_day", fold=get_latest_active_events
    )


def start_enrichment_stream(
    frames: DataFrame,
    landed: DataFrame,
    vehicles: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich braking events with landed positions, regardless of arrival order or delay.

    Each side of the join is persisted in its own table. A micro-batch recomputes the join for only
    the affected keys, so a late position can also update or retract an earlier result.
    """
    events = store.versioned("live_brakings", "message_day")
    candidates = store.versioned(
        "live_braking_positions", "message_day", fold=enrichment.latest_candidates
    )
    eligible_vehicles = enrichment.filter_eligible_vehicles(vehicles)

    def pack_join_side(df: DataFrame, side: str) -> DataFrame:
        dated_df = df.withColumn("message_day", to_date("message_time"))
        return dated_df.selectExpr(*POSITION_KEY, "message_day", f"struct(*) AS {side}")

    def unpack_join_side(batch_df: DataFrame, side: str) -> DataFrame:
        return batch_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            upsert_earliest(
                events, unpack_join_side(batch_df, "event"), EVENT_KEY, "frame_id"
            )
            candidates.append(
                of_vehicles(unpack_join_side(batch_df, "offer"), eligible_vehicles)
            )

            affected_keys = batch_df.select(POSITION_KEY)
            days = events.partitions_of(batch_df)
            stored_dfs = events.read(days), candidates.read(days)
            join_inputs = (
                df.join(affected_keys, POSITION_KEY, "left_semi") for df in stored_dfs
            )
            append_revisions(
                enriched_event_table(store),
                enrichment.enrich_from_candidates(*join_inputs),
            )

    combined_df = pack_join_side(decode_frames(frames), "event").unionByName(
        pack_join_side(
            enrichment.build_enrichment_candidates(from_landed(landed)), "offer"
        ),
        allowMissingColumns=True,
    )
    return start_stream(combined_df, process_batch, store, checkpoint, interval)
