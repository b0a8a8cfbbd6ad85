"""Start a streaming query that merges each micro-batch into a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailerlake.sources.tables import Store

BATCHES_BETWEEN_COMPACTIONS = 100


def start_stream(
    source: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query that triggers every `interval`, e.g. "10 seconds".

    Without an interval, process all available data and then stop.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        handle_batch(batch, batch_id)
        if (batch_id + 1) % BATCHES_BETWEEN_COMPACTIONS == 0:
            store.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
