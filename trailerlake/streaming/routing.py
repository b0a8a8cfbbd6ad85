"""Classify and route messages from the live topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.sources.merges import append_new_keys
from trailerlake.sources.messages import decode_transmissions
from trailerlake.sources.positions import as_positions
from trailerlake.sources.tables import Store, Table

TRAILER, TRACKER = "TRAILER", "TRACKER"

TRACKER_PROTOCOLS = (81, 82)
TRAILER_PROTOCOLS = (83, 131)
CLOCK_TOLERANCE_SECONDS = 300

_ROUTE = f"""CASE
    WHEN NOT readable THEN 'UNREADABLE'
    WHEN cliente IS NULL THEN 'NO_CUSTOMER'
    WHEN protocolo IN {TRACKER_PROTOCOLS} THEN '{TRACKER}'
    WHEN (protocolo IN {TRAILER_PROTOCOLS}) IS NOT TRUE THEN 'OTHER_PROTOCOL'
    WHEN data_posicao > unix_seconds(received_at) + {CLOCK_TOLERANCE_SECONDS} THEN 'FUTURE'
    WHEN pyaload_diag IS NULL THEN 'NO_DIAG'
    ELSE '{TRAILER}' END"""
_ACCEPTED = f"route IN {(TRAILER, TRACKER)}"


def route_messages(messages: DataFrame, *payloads: str) -> DataFrame:
    """Deduplicate messages, decode the given payload lists and add a `route` column.

    Deduplication runs first because its shuffle also distributes parsing across all cores, even
    if the topic has few partitions. Only rejected messages keep their `body`.
    """
    decoded = decode_transmissions(
        deduplicate_by_key(messages, "message_id"), *payloads
    )
    return decoded.selectExpr("*", f"{_ROUTE} AS route").selectExpr(
        "* EXCEPT (body)", f"IF({_ACCEPTED}, NULL, body) AS body"
    )


def get_routed_positions(routed: DataFrame, *routes: str) -> DataFrame:
    """Convert messages on the given routes to positions. Live diagnostics require no session."""
    return as_positions(routed.filter(col("route").isin(*routes)), diag_counts="true")


def route_table(store: Store) -> Table:
    """Return the table that logs each message's route."""
    return store.partitioned("message_routes", "received_day")


def rejected_message_table(store: Store) -> Table:
    """Return the quarantine table of rejected messages, with their body and rejection reason."""
    return store.partitioned("rejected_messages", "received_day")


def record_routes(store: Store, routed: DataFrame) -> None:
    """Log every message's route and quarantine the rejected ones."""
    received_day_expr = "to_date(received_at) AS received_day"
    routes = routed.selectExpr(
        "message_id",
        "route",
        "IF(readable, veiculo, NULL) AS vehicle_id",
        "timestamp_seconds(IF(readable, data_posicao, NULL)) AS position_time",
        "IF(readable, protocolo, NULL) AS protocolo",
        received_day_expr,
    )
    rejected = routed.filter(f"NOT {_ACCEPTED}").selectExpr(
        "message_id", "received_at", "route AS reason", "body", received_day_expr
    )
    append_new_keys(route_table(store), routes, ["message_id"])
    append_new_keys(rejected_message_table(store), rejected, ["message_id"])
