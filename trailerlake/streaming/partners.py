"""Streaming ingestion of notices about positions that a partner has already received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trailerlake.execution import cached
from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.plans.partners.notices import VALID_NOTICE_CONDITION, decode_notices
from trailerlake.sources.merges import append_new_keys
from trailerlake.sources.tables import Store, Table
from trailerlake.streaming.runner import start_stream


def notice_table(store: Store) -> Table:
    """Return the ORC staging table for notices, partitioned by date received."""
    return store.partitioned("partner_notices", "insert_date", "orc")


def rejected_notice_table(store: Store) -> Table:
    """Return the quarantine table of invalid notices, including their raw message bodies."""
    return store.partitioned("rejected_notices", "insert_date")


def start_notice_stream(
    messages: DataFrame,
    store: Store,
    checkpoint: str,
    interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Start a stream that stages deduplicated notices and quarantines invalid messages."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            decode_notices(deduplicate_by_key(batch_df, "message_id"))
        ) as decoded_df:
            valid_df = decoded_df.filter(VALID_NOTICE_CONDITION)
            rejected_df = decoded_df.filter(f"NOT ({VALID_NOTICE_CONDITION})")
            append_new_keys(notice_table(store), valid_df.drop("body"), ["message_id"])
            append_new_keys(rejected_notice_table(store), rejected_df, ["message_id"])

    return start_stream(messages, process_batch, store, checkpoint, interval)
