"""Idempotent strategies for merging new rows into a stored table.

Only the partitions affected by the new rows are read, so rows with equal keys must fall in
the same partition. Keys must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, lit

from trailerlake.execution import cached
from trailerlake.operators.ranking import top_n_per_key
from trailerlake.sources.tables import Reducer, Table, VersionedTable


def append_new_keys(table: Table, rows: DataFrame, keys: list[str]) -> None:
    """Append the rows whose keys are not already in the table.

    If a key increases monotonically, like an offset or an ingest ID, min/max statistics let
    the scan skip files from earlier appends.
    """
    if not table.partitions():
        table.append(rows)
        return
    with cached(rows):
        if affected_partitions := table.partitions_of(rows):
            existing_keys = _find_stored_matches(
                table, rows, keys, affected_partitions
            ).select(keys)
            table.append(
                rows.join(existing_keys, keys, "left_anti").select(rows.columns)
            )


def upsert_earliest(
    table: VersionedTable,
    rows: DataFrame,
    keys: list[str],
    arrival_col: str,
    *tiebreakers: str,
) -> None:
    """Upsert the earliest row per key, ordered by `arrival_col`, then `tiebreakers` within a batch.

    This only appends as long as rows arrive in order. A partition is rewritten only when an
    out-of-order row precedes a stored one.
    """
    earliest_rows = top_n_per_key(rows, keys, [arrival_col, *tiebreakers])
    if not table.partitions():
        table.append(earliest_rows)
        return
    with cached(earliest_rows):
        stored = _find_stored_matches(
            table, earliest_rows, keys, table.partitions_of(earliest_rows)
        )
        stored = stored.select(*keys, col(arrival_col).alias("stored_arrival"))
        upserts = earliest_rows.join(stored, keys, "left").filter(
            f"stored_arrival IS NULL OR {arrival_col} < stored_arrival"
        )
        with cached(upserts):
            if upserts.isEmpty():
                return
            stale_partitions = table.partitions_of(
                upserts.filter("stored_arrival IS NOT NULL")
            )
            unchanged_rows = table.read(stale_partitions).join(
                upserts.select(keys), keys, "left_anti"
            )
            table.replace_partitions(
                upserts.select(rows.columns).unionByName(unchanged_rows),
                stale_partitions,
            )


def restate(table: VersionedTable, rows: DataFrame, scope: DataFrame) -> None:
    """Replace the stored rows that match `scope` on all of its columns with `rows`.

    Matching rows without a replacement are deleted. `scope` must include the table's
    partition column.
    """
    if not table.partitions():
        table.append(rows)
        return
    with cached(scope):
        if affected_partitions := table.partitions_of(scope):
            unchanged_rows = table.read(affected_partitions).join(
                scope, scope.columns, "left_anti"
            )
            table.replace_partitions(
                rows.unionByName(unchanged_rows), affected_partitions
            )


def upsert(table: VersionedTable, rows: DataFrame, keys: list[str]) -> None:
    """Insert `rows`, replacing stored rows with the same keys."""
    if not table.partitions():
        table.append(rows)
        return
    with cached(rows):
        if affected_partitions := table.partitions_of(rows):
            unchanged_rows = table.read(affected_partitions).join(
                rows.select(keys), keys, "left_anti"
            )
            table.replace_partitions(
                rows.unionByName(unchanged_rows), affected_partitions
            )


def append_revisions(table: VersionedTable, rows: DataFrame) -> None:
    """Upsert by appending a new revision. The table must use `latest_revision_reducer`."""
    table.append(rows.withColumn("revision", lit(table.version() + 1).cast("bigint")))


def latest_revision_reducer(keys: list[str]) -> Reducer:
    """Return a reducer that keeps the latest row written by `append_revisions` for each key."""
    return lambda rows: top_n_per_key(rows, keys, [desc("revision")])


def build_key_range_filter(rows: DataFrame, keys: list[str]) -> Column:
    """Build a min/max range predicate on the keys that can be pushed down to the source.

    String keys are excluded because a database may use a different collation.
    """
    range_keys = [
        (name, dtype) for name, dtype in rows.select(keys).dtypes if dtype != "string"
    ]
    bounds = (
        array(F.min(name), F.max(name)).cast("array<string>") for name, _ in range_keys
    )
    predicate = lit(True)
    for (name, dtype), (low, high) in zip(range_keys, rows.select(*bounds).first()):
        predicate &= col(name).between(lit(low).cast(dtype), lit(high).cast(dtype))
    return predicate


def _find_stored_matches(
    table: Table, rows: DataFrame, keys: list[str], partitions: set[str]
) -> DataFrame:
    """Semi-join the table to `rows`. For a small batch, this avoids shuffling the stored keys."""
    candidates = table.read(partitions, rows.schema).filter(
        build_key_range_filter(rows, keys)
    )
    return candidates.join(rows.select(keys), keys, "left_semi")
