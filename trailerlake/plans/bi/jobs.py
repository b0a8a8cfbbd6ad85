"""Jobs that run the BI extracts incrementally over their due windows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, date_format, expr, lit, unix_seconds

from trailerlake.execution import cached, error_summary, materialize, run_concurrently
from trailerlake.plans.bi import tables
from trailerlake.plans.bi.windows import TumblingWindows
from trailerlake.plans.reports.report import ReportData
from trailerlake.sources.merges import upsert
from trailerlake.sources.tables import PartitionedTable, Store, VersionedTable

# Window status values used by the BI store.
PENDING = "A processar"
PROCESSED = "Processado"
FAILED = "Erro"


@dataclass(frozen=True)
class BiTable:
    """A BI store table, partitioned by window."""

    name: str
    build: Callable[[ReportData, TumblingWindows], DataFrame]
    time_column: str = "position_time"
    json_copy: bool = False

    def open(self, store: Store) -> PartitionedTable:
        """Return the underlying partitioned table."""
        return store.partitioned(f"bi/{self.name}", "bi_window")

    def load(self, store: Store, data: ReportData, windows: TumblingWindows) -> None:
        """Write the windows' partitions, overwriting any output from an earlier attempt."""
        partition_col = date_format(
            windows.start_of(self.time_column), "yyyy-MM-dd_HHmmss"
        )
        df = self.build(data, windows).withColumn("bi_window", partition_col)
        if windows.count > 1:
            df = df.hint("rebalance", "bi_window")
        starts = (windows.start + i * windows.interval for i in range(windows.count))
        partitions = [f"{start:%Y-%m-%d_%H%M%S}" for start in starts]
        if not self.json_copy:
            self.open(store).write_partitions(df, arranged=True, covering=partitions)
            return
        json_table = store.partitioned(
            f"bi_copies/{self.name}", "bi_window", "json", compression="gzip"
        )
        with cached(df):
            self.open(store).write_partitions(df, arranged=True, covering=partitions)
            json_table.write_partitions(df, arranged=True, covering=partitions)


@dataclass(frozen=True)
class Extract:
    """A group of BI tables that share a window interval and a checkpoint."""

    report_type: str
    interval: timedelta
    tables: tuple[BiTable, ...]


INDEX_TABLE = BiTable("index", tables.index_rows)
ASSET_TABLE = BiTable("index_assets", tables.asset_rows)
MONITORING_TABLE = BiTable("monitoring", tables.monitoring_rows, json_copy=True)
SENSOR_TABLE = BiTable("monitoring_sensors", tables.sensor_rows)
TIRE_TABLE = BiTable("monitoring_tires", tables.tire_rows)
REEFER_TABLE = BiTable("monitoring_reefer", tables.reefer_rows)
STATUS_TABLE = BiTable("status", tables.status_rows, time_column="reported_begin")

INDEX = Extract("INDEX", timedelta(hours=24), (INDEX_TABLE, ASSET_TABLE))
MONITORING = Extract(
    "MONITORING",
    timedelta(hours=6),
    (MONITORING_TABLE, SENSOR_TABLE, TIRE_TABLE, REEFER_TABLE),
)
STATUS = Extract("STATUS", timedelta(hours=24), (STATUS_TABLE,))
EXTRACTS = (INDEX, MONITORING, STATUS)


def current_window_table(store: Store) -> VersionedTable:
    """Return the checkpoint table: each extract's next window, with the error if it last failed."""
    return store.versioned("bi_windows", "report_type")


def window_history_table(store: Store) -> VersionedTable:
    """Return the history table of processed windows (with position counts) and failed windows."""
    return store.versioned("bi_window_history", "report_type")


def run_extract(
    store: Store,
    data: ReportData,
    extract: Extract,
    now: datetime,
    first_start: datetime,
) -> None:
    """Process all due windows in one batch, from the checkpoint or, without one, `first_start`.

    The checkpoint advances only after all other writes succeed. On error, it stays at the same
    window and is marked as failed.
    """
    windows = TumblingWindows.due(
        _read_window_start(store, extract) or first_start, extract.interval, now
    )
    if not windows.count:
        return
    try:
        window_counts, *_ = run_concurrently(
            store.spark,
            partial(materialize, _with_position_counts(windows, data.positions)),
            *(partial(table.load, store, data, windows) for table in extract.tables),
        )
        _log(store, extract, window_counts, PROCESSED)
    except Exception as error:
        failed_window = windows.first().as_rows(store.spark)
        _log(store, extract, failed_window, FAILED, error_summary(error))
        _set_current_window(store, extract, failed_window, FAILED, error_summary(error))
        raise
    _set_current_window(
        store, extract, windows.following().as_rows(store.spark), PENDING
    )


def _read_window_start(store: Store, extract: Extract) -> datetime | None:
    table = current_window_table(store)
    if extract.report_type not in table.partitions():
        return None
    (epoch_seconds,) = (
        table.read([extract.report_type]).select(unix_seconds("window_start")).first()
    )
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def _with_position_counts(windows: TumblingWindows, positions: DataFrame) -> DataFrame:
    counts = (
        windows.positions_in(positions)
        .groupBy(windows.start_of("position_time").alias("window_start"))
        .agg(count_distinct("ingest_id").alias("position_count"))
    )
    window_counts = windows.as_rows(positions.sparkSession).join(
        counts, "window_start", "left"
    )
    return window_counts.fillna(0, "position_count")


def _build_log_entries(
    extract: Extract, windows: DataFrame, status: str, message: str | None
) -> DataFrame:
    has_counts = "position_count" in windows.columns
    return windows.select(
        lit(extract.report_type).alias("report_type"),
        "window_start",
        "window_end",
        lit(status).alias("status"),
        "position_count" if has_counts else expr("bigint(NULL) AS position_count"),
        lit(message).cast("string").alias("message"),
    )


def _log(
    store: Store,
    extract: Extract,
    windows: DataFrame,
    status: str,
    message: str | None = None,
) -> None:
    entries = _build_log_entries(extract, windows, status, message)
    upsert(
        window_history_table(store), entries, ["report_type", "window_start", "status"]
    )


def _set_current_window(
    store: Store,
    extract: Extract,
    window: DataFrame,
    status: str,
    message: str | None = None,
) -> None:
    entry = _build_log_entries(extract, window, status, message)
    current_window_table(store).replace_partitions(
        entry, [extract.report_type], arranged=True
    )
