"""Streaming job for the live position topic. Each batch is decoded once for all outputs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailerlake.execution import cached, run_concurrently
from trailerlake.sources.tables import Store
from trailerlake.streaming import positions, routing, sensor_health, tires
from trailerlake.streaming.runner import start_stream


class OutputSpec(NamedTuple):
    """A writer for routed messages and the payload arrays it needs decoded."""

    write: Callable[[Store, DataFrame], None]
    payloads: tuple[str, ...] = ()


ROUTES = OutputSpec(routing.record_routes)
TRAILER_POSITIONS = OutputSpec(
    positions.store_trailer_positions, ("payload_tpm", "payload_ebs", "payload_wsn")
)
TRACKER_POSITIONS = OutputSpec(positions.store_tracker_positions)
NEW_VEHICLES = OutputSpec(positions.register_vehicles)
TIRE_DETAILS = OutputSpec(tires.store_tire_details, ("payload_tpm",))
TIRE_MESSAGES = OutputSpec(tires.publish_tire_messages, ("payload_tpm",))
TIRE_EXTREMES = OutputSpec(tires.store_daily_extremes, ("payload_tpm",))
SENSOR_HEALTH = OutputSpec(sensor_health.store_sensor_health, ("payload_tpm",))

ALL_OUTPUTS = (
    ROUTES,
    TRAILER_POSITIONS,
    TRACKER_POSITIONS,
    NEW_VEHICLES,
    TIRE_DETAILS,
    TIRE_MESSAGES,
    TIRE_EXTREMES,
    SENSOR_HEALTH,
)


def outputs_with_tire_sender(send: Callable[[DataFrame], None]) -> list[OutputSpec]:
    """Return all outputs, with tire messages passed to `send` instead of the file sink."""
    tire_output = TIRE_MESSAGES._replace(
        write=partial(tires.publish_tire_messages, send=send)
    )
    return [
        tire_output if output is TIRE_MESSAGES else output for output in ALL_OUTPUTS
    ]


def start_message_stream(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = None,
    outputs: Sequence[OutputSpec] = ALL_OUTPUTS,
) -> StreamingQuery:
    """Route a stream of messages (`message_id`, `received_at`, `body`) to the given outputs."""
    payloads = sorted({name for output in outputs for name in output.payloads})

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(routing.route_messages(batch_df, *payloads)) as routed_df:
            # Materialize the cache so the outputs don't each decode the batch.
            routed_df.count()
            run_concurrently(
                store.spark,
                *(partial(output.write, store, routed_df) for output in outputs),
            )

    return start_stream(messages, process_batch, store, checkpoint, interval)
