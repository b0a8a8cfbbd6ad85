"""The canonical representation of trailer unit transmissions, shared by all jobs.

A *position* is a transmission with a vehicle ID and a valid timestamp. In addition to the raw
fields, it has `vehicle_id`, `customer_id`, `position_time`, its UTC `day` and the diagnostic
payload flattened into top-level columns, which allows Parquet column pruning.

Positions may contain duplicates with the same `ingest_id`. Deduplication requires a shuffle that
many results don't need, so each job deduplicates only where necessary, after filtering.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    from_utc_timestamp,
    lit,
    translate,
)

from trailerlake.execution import cached
from trailerlake.operators.ranking import top_n_per_key
from trailerlake.periods import DayRange, DaySet
from trailerlake.sources.schemas import DIAG_CONTENT

VEHICLE_DAY = ["vehicle_id", "day"]

# Either all positions, or a function that loads those needed for a run over the given days.
PositionSource = DataFrame | Callable[[DayRange], DataFrame]

# Unit timestamps are unsigned 32-bit seconds; out-of-range values are milliseconds or corrupt.
IS_VALID_POSITION = "veiculo IS NOT NULL AND data_posicao BETWEEN 0 AND 4294967295"
HAS_SESSION = "pyaload_diag.header.session_number > 0"

UNKNOWN_ZONE = "without-gmt"

# Incremental runs look back this many days for late-arriving positions.
LOOK_BACK_DAYS = 5
# They look ahead too, because a local day can be later than the UTC day and clocks run fast.
LOOK_AHEAD_DAYS = 2

_DIAG_PATHS = {
    "session_number": "header.session_number",
    "owner_id": "header.owner_id",
    "cause": "header.payload_cause",
    "received_epoch": "header.message_arrival_date.epoch",
    **{name: f"content.{name}" for name in DIAG_CONTENT},
}
# A row ingested exactly at midnight belongs to the previous day.
_INSERT_DAY = "to_date(data_insert - INTERVAL 1 MICROSECOND) AS insert_day"

# Columns that are derived on read rather than stored in the position table.
DERIVED_COLUMNS = ("day", "insert_day", *_DIAG_PATHS)


def as_positions(transmissions: DataFrame, diag_counts: str = HAS_SESSION) -> DataFrame:
    """Convert raw transmissions to positions. Diagnostics are null unless `diag_counts` is true."""
    return transmissions.filter(IS_VALID_POSITION).selectExpr(
        "veiculo AS vehicle_id",
        "cliente AS customer_id",
        "timestamp_seconds(data_posicao) AS position_time",
        "date_from_unix_date(int(data_posicao DIV 86400)) AS day",
        "* EXCEPT (veiculo, cliente, pyaload_diag)",
        f"IF({diag_counts}, pyaload_diag, NULL) AS payload_diag",
        *(
            f"IF({diag_counts}, pyaload_diag.{path}, NULL) AS {name}"
            for name, path in _DIAG_PATHS.items()
        ),
    )


def from_landed(landing_df: DataFrame) -> DataFrame:
    """Convert landing table rows to positions and add their ingestion date as `insert_day`."""
    return as_positions(landing_df).selectExpr("*", _INSERT_DAY)


def from_stored(stored_df: DataFrame) -> DataFrame:
    """Add the derived columns to rows from the position table or the staging table."""
    return stored_df.selectExpr(
        "*",
        "to_date(position_time) AS day",
        _INSERT_DAY,
        *(f"payload_diag.{path} AS {name}" for name, path in _DIAG_PATHS.items()),
    )


def with_local_time(
    positions: DataFrame, vehicles: DataFrame, default_zone: str | None = None
) -> DataFrame:
    """Add `local_time`, `local_day` and `zone_slug` in each vehicle's time zone.

    Vehicles that are unregistered or have no time zone fall back to `default_zone`, then UTC.
    """
    return in_local_time(with_time_zone(positions, vehicles), default_zone)


def with_time_zone(rows: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Add each vehicle's `timezone` from the vehicle registry."""
    return rows.join(vehicles.select("vehicle_id", "timezone"), "vehicle_id", "left")


def in_local_time(positions: DataFrame, default_zone: str | None = None) -> DataFrame:
    """Add the `with_local_time` columns to positions that already have a `timezone` column."""
    zone = coalesce("timezone", lit(default_zone))
    local_time = from_utc_timestamp("position_time", coalesce(zone, lit("UTC")))
    return positions.withColumns(
        {
            "local_time": local_time.cast("string"),
            "local_day": local_time.cast("date"),
            "zone_slug": translate(coalesce(zone, lit(UNKNOWN_ZONE)), "/", "-"),
        }
    ).drop("timezone")


def resolve_positions(source: PositionSource, days: DayRange) -> DataFrame:
    """Return the positions for a run. Call this after the run log has determined its days."""
    return source if isinstance(source, DataFrame) else source(days)


def filter_by_event_days(positions: DataFrame, days: DayRange) -> DataFrame:
    """Filter positions to the given UTC days, allowing partition pruning and file skipping."""
    if "local_day" in positions.columns:
        positions = positions.filter(days.widen(1, 1).holds("local_day"))
    if isinstance(days, DaySet):
        positions = positions.filter(days.holds("day"))
    start = int(days.start.timestamp())
    end = int(days.end.timestamp())
    return positions.filter(f"data_posicao >= {start} AND data_posicao < {end}")


def filter_by_insert_days(positions: DataFrame, insert_days: DayRange) -> DataFrame:
    """Return the positions ingested on the given days."""
    insert_time = col("data_insert")
    return positions.filter(
        (insert_time > insert_days.start) & (insert_time <= insert_days.end)
    )


def days_late() -> Column:
    """Return the days from `local_day` to `insert_day`; negative if the unit's clock was ahead."""
    return datediff("insert_day", "local_day")


def filter_incremental_window(
    local_positions: DataFrame, insert_days: DayRange, look_ahead: int = LOOK_AHEAD_DAYS
) -> DataFrame:
    """Return the positions processed by the daily incremental runs for `insert_days`.

    Each run only reads the local days around its insert day, so its cost does not grow with the
    size of the history.
    """
    return (
        filter_by_insert_days(local_positions, insert_days)
        .filter(insert_days.widen(LOOK_BACK_DAYS, look_ahead).holds("local_day"))
        .filter(days_late().between(-look_ahead, LOOK_BACK_DAYS))
    )


def timeline(positions: DataFrame, *inputs: str) -> DataFrame:
    """Select the given SQL expressions, keeping the first ingested row per vehicle and second.

    Deduplication caps each vehicle-day at 86,400 rows, however often a unit resends. That bound
    makes it safe to partition sorts and windows by vehicle and day.

    Each calculation declares the `inputs` it needs. To share one timeline between several, pass
    all of their inputs; duplicate expressions are selected once.
    """
    rows = positions.selectExpr(
        *VEHICLE_DAY, "position_time", "ingest_id", *dict.fromkeys(inputs)
    )
    return top_n_per_key(rows, ["vehicle_id", "position_time"], ["ingest_id"]).drop(
        "ingest_id"
    )


def cached_timeline(
    positions: DataFrame, *inputs: str
) -> AbstractContextManager[DataFrame]:
    """Cache a timeline, partitioned by vehicle and day, for reuse by jobs in a `with` block."""
    return cached(timeline(positions, *inputs).repartition(*VEHICLE_DAY))
