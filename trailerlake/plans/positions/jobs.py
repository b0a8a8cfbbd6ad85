"""Jobs that load the position table and stage subsets of it."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    now,
)

from trailerlake.execution import cached, run_concurrently
from trailerlake.functions.lists import null_if_empty
from trailerlake.operators.ranking import deduplicate_by_key
from trailerlake.operators.repeats import split_duplicate_candidates
from trailerlake.periods import DayRange, DaySet
from trailerlake.plans.positions.facts import firmware_sightings, find_invalid_rows
from trailerlake.plans.positions.staging import staged_positions
from trailerlake.sources.merges import append_new_keys, build_key_range_filter
from trailerlake.sources.messages import decode_transmissions
from trailerlake.sources.positions import (
    DERIVED_COLUMNS,
    as_positions,
    from_landed,
    from_stored,
    in_local_time,
    with_local_time,
    with_time_zone,
)
from trailerlake.sources.schemas import PAYLOAD_LISTS
from trailerlake.sources.tables import Store, VersionedTable
from trailerlake.streaming.runner import start_stream

# Lines read from files have no ingest id, so they get negative surrogate ids, with a separate range
# for every input split ever loaded. Spark uses `_LINE_BITS` bits for the row number within a split.
_FIRST_LINE_ID = -(2**63)
_LINE_BITS = 33

# Broadcast the time zone lookup when the vehicle register has at most this many rows.
MAX_BROADCAST_VEHICLES = 1_000_000


def position_table(store: Store) -> VersionedTable:
    """Return the position table read by batch jobs, partitioned by local day and time zone."""
    return store.versioned("positions", "local_day", "zone_slug")


def rejected_position_table(store: Store) -> VersionedTable:
    """Return the quarantine table for landed rows without a vehicle or a valid timestamp.

    Rows are stored in full, along with the rejection `reason`.
    """
    return store.versioned("rejected_positions")


def rejected_line_table(store: Store) -> VersionedTable:
    """Return the quarantine table of malformed position file lines and their source files."""
    return store.versioned("rejected_lines")


def staging_table(store: Store) -> VersionedTable:
    """Return the table of positions staged by each time-zone bucket's latest run."""
    return store.versioned("staging", "gmt_bucket")


def firmware_table(store: Store) -> VersionedTable:
    """Return the table of each vehicle's latest loaded position with a firmware version."""
    return store.versioned("vehicle_firmware", fold=firmware_sightings)


def read_positions(
    table: VersionedTable, local_days: DayRange | None = None
) -> DataFrame:
    """Read stored positions with their local time, optionally limited to `local_days`."""
    return from_stored(table.read(local_days))


def summarize_payloads(stored_positions: DataFrame) -> DataFrame:
    """Add the diagnostic session number and a count for each payload type."""
    # Count a single field of each array so Parquet column pruning skips the others.
    count_exprs = (
        f"array_size({name}.header.payload_type) AS {name.removeprefix('payload_')}_payloads"
        for name in PAYLOAD_LISTS
    )
    return stored_positions.selectExpr(
        "*", "payload_diag.header.session_number", *count_exprs
    )


def load_landed_positions(
    store: Store, landed: DataFrame, vehicles: DataFrame
) -> VersionedTable:
    """Append new landed rows to the position table and quarantine invalid ones."""
    table = position_table(store)
    positions = from_landed(landed)
    run_concurrently(
        store.spark,
        partial(table.append, find_new_positions(table, positions, vehicles)),
        partial(record_firmware, store, positions),
        partial(set_aside_unusable, store, landed),
    )
    return table


def find_new_positions(
    table: VersionedTable, positions: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return positions not yet in the table, deduplicated and prepared for storage.

    Nested rows are shuffled only if their id may be a duplicate or already stored. If the vehicle
    register is too large to broadcast, all rows are shuffled, but only once and never by vehicle.
    """
    existing_ids = None
    if table.partitions():
        candidate_ids = table.read(DaySet.of(positions, "day").widen(1, 1)).select(
            "ingest_id"
        )
        existing_ids = candidate_ids.filter(
            build_key_range_filter(positions, ["ingest_id"])
        )

    def filter_new_rows(df: DataFrame) -> DataFrame:
        deduplicated = deduplicate_by_key(df, "ingest_id")
        return (
            deduplicated
            if existing_ids is None
            else deduplicated.join(existing_ids, "ingest_id", "left_anti")
        )

    incoming = prepare_for_storage(positions).filter("ingest_id IS NOT NULL")
    if vehicles.count() > MAX_BROADCAST_VEHICLES:
        zone_lookup = with_time_zone(
            filter_new_rows(incoming.select("ingest_id", "vehicle_id")), vehicles
        )
        rows_with_zone = deduplicate_by_key(incoming, "ingest_id").join(
            zone_lookup.drop("vehicle_id"), "ingest_id"
        )
    else:
        new_rows, duplicate_candidates = split_duplicate_candidates(
            incoming, ["ingest_id"], existing_ids
        )
        rows_with_zone = with_time_zone(
            new_rows.unionByName(filter_new_rows(duplicate_candidates)),
            broadcast(vehicles),
        )
    return in_local_time(rows_with_zone.selectExpr("ingest_id", "* EXCEPT (ingest_id)"))


def record_firmware(store: Store, positions: DataFrame) -> None:
    """Update `firmware_table` so reports don't have to scan the position history for firmware."""
    firmware_table(store).append(firmware_sightings(positions))


def set_aside_unusable(store: Store, landed: DataFrame) -> VersionedTable:
    """Quarantine invalid landed rows so the devices that sent them can be investigated."""
    table = rejected_position_table(store)
    append_new_keys(table, find_invalid_rows(landed), ["ingest_id"])
    return table


def load_position_files(
    store: Store,
    input_dir: str,
    vehicles: DataFrame,
    default_zone: str | None = None,
    drop_unassigned: bool = False,
) -> VersionedTable:
    """Incrementally load new JSON Lines files from `input_dir` into the position table.

    Malformed lines are quarantined in a separate table. Vehicles without a time zone use
    `default_zone`, and `drop_unassigned` filters out vehicle ids <= 0. Call again to resume an
    interrupted load.
    """
    table = position_table(store)
    quarantine = rejected_line_table(store)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        last_batch_id, _, splits_used = (table.last_label() or " 0").partition(" ")
        if last_batch_id == str(batch_id):
            return
        first_id = _FIRST_LINE_ID + (int(splits_used or 0) << _LINE_BITS)
        ingest_columns = {
            "ingest_id": first_id + monotonically_increasing_id(),
            "data_insert": now(),
        }
        with cached(
            decode_transmissions(lines.withColumns(ingest_columns), *PAYLOAD_LISTS)
        ) as decoded:
            last_id = decoded.agg(coalesce(F.max("ingest_id"), lit(first_id))).first()[
                0
            ]
            if last_id >= 0:
                raise OverflowError(
                    f"{table.path} has used up its ids for the lines of files."
                )
            if quarantine.last_label() != str(batch_id):
                malformed = decoded.filter("NOT readable")
                rejected = malformed.select("source_file", "data_insert", "body")
                quarantine.append(rejected, label=str(batch_id))

            positions = as_positions(decoded.drop("body", "source_file", "readable"))
            if drop_unassigned:
                positions = positions.filter("vehicle_id > 0")
            record_firmware(store, positions)
            local_positions = with_local_time(
                prepare_for_storage(positions), vehicles, default_zone
            )
            table.append(
                local_positions,
                label=f"{batch_id} {(last_id - _FIRST_LINE_ID >> _LINE_BITS) + 1}",
            )

    # A carriage return is valid JSON whitespace and must not be treated as a line separator.
    file_stream = store.spark.readStream.text(input_dir, lineSep="\n")
    lines = file_stream.selectExpr(
        "value AS body", "_metadata.file_path AS source_file"
    )
    start_stream(
        lines, process_batch, store, store.checkpoint("position_files")
    ).awaitTermination()
    return table


def stage_zones(
    store: Store,
    local_positions: DataFrame,
    vehicles: DataFrame,
    buckets: Sequence[str],
    insert_days: DayRange,
) -> VersionedTable:
    """Overwrite the staging partitions of the given time-zone buckets, leaving others unchanged."""
    if isinstance(buckets, str) or not buckets or None in buckets:
        raise ValueError("Staging needs a list of one or more time-zone buckets.")
    table = staging_table(store)
    staged = staged_positions(local_positions, vehicles, buckets, insert_days)
    # With so few buckets, repartitioning by bucket isn't worth another shuffle of full rows.
    table.replace_partitions(staged.drop(*DERIVED_COLUMNS), buckets, arranged=True)
    return table


def read_staged(table: VersionedTable, buckets: Sequence[str]) -> DataFrame:
    """Read the staged positions for the given buckets."""
    # Spark reads an empty partition value back as null.
    return from_stored(table.read(buckets)).fillna("", "gmt_bucket")


def prepare_for_storage(positions: DataFrame) -> DataFrame:
    """Drop derived columns and replace empty payload arrays with null."""
    normalized_payloads = {name: null_if_empty(col(name)) for name in PAYLOAD_LISTS}
    return positions.drop(*DERIVED_COLUMNS).withColumns(normalized_payloads)
