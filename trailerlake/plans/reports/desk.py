"""Process report requests and track their status."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from trailerlake.execution import error_summary, materialize, run_concurrently
from trailerlake.functions.lists import alias_columns
from trailerlake.plans.reports.alerts import ALERT_REPORT
from trailerlake.plans.reports.index import INDEX_REPORT
from trailerlake.plans.reports.interventions import INTERVENTION_REPORT
from trailerlake.plans.reports.monitoring import MONITORING_REPORT
from trailerlake.plans.reports.report import Report, ReportData
from trailerlake.plans.reports.requests import (
    DONE,
    FAILED,
    IN_PROCESS,
    REQUESTED,
    get_request_ranges,
    resolve_requests,
)
from trailerlake.plans.reports.status import STATUS_REPORT
from trailerlake.sources.merges import restate
from trailerlake.sources.tables import Store, VersionedTable

logger = logging.getLogger(__name__)

REPORTS = (
    INDEX_REPORT,
    MONITORING_REPORT,
    STATUS_REPORT,
    INTERVENTION_REPORT,
    ALERT_REPORT,
)

_OUTCOME_COLUMNS = (
    "string(NULL) AS failure_message",
    "string(NULL) AS output_path",
    "bigint(NULL) AS row_count",
    "timestamp(NULL) AS last_info_time",
)

# The request table's two partitions. Only the open one is rewritten as requests are processed.
_OPEN, _FINISHED = "open", "finished"
_STATUS_PARTITION_EXPR = (
    f"IF(status IN ('{REQUESTED}', '{IN_PROCESS}'), '{_OPEN}', '{_FINISHED}')"
)


class RequestDesk:
    """Maintains the request table and generates the requested reports.

    All requests of one type are processed in a single pass over the data. Output is written to
    `reports/<type>/request_id=<id>`; large outputs are split into files whose names sort in time
    order. A request with no rows gets no output path, and any files from a previous attempt are
    replaced with an empty file.
    """

    def __init__(self, store: Store, data: ReportData, now: datetime) -> None:
        self.table = store.versioned("report_requests", "shelf")
        self._store = store
        self._data = data
        self._now = now
        self._updating = Lock()

    def submit(self, requests: DataFrame) -> None:
        """Insert the requests that are not already in the table."""
        new_requests = requests.selectExpr(
            "*", *_OUTCOME_COLUMNS, f"{_STATUS_PARTITION_EXPR} AS shelf"
        )
        if self.table.partitions():
            new_requests = new_requests.join(
                self.table.read().select("request_id"), "request_id", "left_anti"
            )
        self.table.replace_partitions(new_requests, (), arranged=True)

    def dispatch(self) -> DataFrame:
        """Accept or reject each open request, resolve its end time, and return the decisions."""
        decisions = materialize(
            resolve_requests(self._with_status(REQUESTED), self._now)
        )
        self._update(
            decisions.selectExpr(
                "request_id",
                "resolved_to AS date_to",
                "new_status AS status",
                "failure_message",
            )
        )
        return decisions

    def serve(
        self, report: Report, request_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Process the given requests, even if finished, or by default all open ones of this type.

        Returns the overview columns of the report rows.
        """
        requests = (
            self._with_status(REQUESTED)
            if request_ids is None
            else self._named(request_ids)
        )
        return self._serve(
            report, _filter_by_report_type(report, self._ranges(requests))
        )

    def serve_all(
        self, status: str = REQUESTED, reports: Sequence[Report] = REPORTS
    ) -> None:
        """Process all requests with the given status. A failed request does not block the rest."""
        self._serve_each_type(reports, self._with_status(status))

    def serve_again(self, request_ids: Sequence[int]) -> None:
        """Reprocess finished or failed requests of any type, overwriting their output."""
        self._serve_each_type(REPORTS, self._named(request_ids))

    def rejected_rows(self, report: Report) -> VersionedTable:
        """Return the report's quarantine table, which holds each request's rejected input rows."""
        return self._store.versioned(f"rejected_{report.report_type.lower()}_rows")

    def _with_status(self, status: str) -> DataFrame:
        return self.table.read([_OPEN]).filter(col("status") == status)

    def _named(self, request_ids: Sequence[int]) -> DataFrame:
        """Return the given requests, first moving any finished ones back to the open partition."""
        is_selected = col("request_id").isin(list(request_ids))
        finished_requests = self.table.read([_FINISHED])
        if not finished_requests.filter(is_selected).isEmpty():
            partition = when(is_selected, _OPEN).otherwise(_FINISHED)
            self.table.replace_partitions(
                finished_requests.withColumn("shelf", partition), [_FINISHED]
            )
        return self.table.read([_OPEN]).filter(is_selected)

    def _ranges(self, requests: DataFrame) -> DataFrame:
        """Materialize the request ranges to disk, because the table changes during processing."""
        return materialize(get_request_ranges(requests, self._now))

    def _serve_each_type(self, reports: Sequence[Report], requests: DataFrame) -> None:
        ranges = self._ranges(requests)
        tasks = (
            partial(
                self._serve_or_isolate, report, _filter_by_report_type(report, ranges)
            )
            for report in reports
        )
        run_concurrently(self._store.spark, *tasks)

    def _serve(self, report: Report, requests: DataFrame) -> DataFrame:
        report_rows = materialize(report.build(requests, self._data))
        output_dir = self._write_files(report, requests, report_rows)
        if report.rejects:
            rejected = report.rejects(requests, self._data)
            restate(self.rejected_rows(report), rejected, requests.select("request_id"))

        overview = report_rows.select(*report.overview, "reported_time")
        if report.overview_repeats:
            overview = overview.distinct()
        request_stats = overview.groupBy("request_id").agg(
            count("*").alias("found"), F.max("reported_time").alias("latest")
        )
        output_path = concat(lit(f"{output_dir}/request_id="), "request_id")
        self._update(
            requests.join(request_stats, "request_id", "left").select(
                "request_id",
                lit(DONE).alias("status"),
                expr("string(NULL) AS failure_message"),
                when(col("found") > 0, output_path).alias("output_path"),
                zeroifnull("found").alias("row_count"),
                coalesce("latest", report.empty_mark).alias("last_info_time"),
            )
        )
        return overview.drop("reported_time")

    def _write_files(
        self, report: Report, requests: DataFrame, report_rows: DataFrame
    ) -> str:
        table_name = f"reports/{report.report_type.lower()}"
        output_table = self._store.partitioned(
            table_name, "request_id", **report.file_options
        )
        # The hash is a tiebreaker, so even rows from the same second can be split across tasks.
        sort_keys = ("request_id", "reported_time", "device_name", "tie")
        hashed_rows = report_rows.withColumn("tie", xxhash64(*report.overview))
        sorted_rows = hashed_rows.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        output_rows = sorted_rows.select("request_id", *alias_columns(report.layout()))
        output_table.write_partitions(
            output_rows, arranged=True, covering=_iter_request_ids(requests)
        )
        return output_table.path

    def _serve_or_isolate(self, report: Report, requests: DataFrame) -> None:
        """Process the requests as a batch; on failure, bisect it to isolate the failing ones."""
        min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
        if (
            min_id is None
            or (failure_message := self._try_serving(report, requests)) is None
        ):
            return
        # If the report also fails on an empty batch, no request is at fault, so skip bisecting.
        if min_id == max_id or self._try_serving(report, requests.limit(0)):
            failure_columns = {
                "status": lit(FAILED),
                "failure_message": lit(failure_message),
            }
            self._update(requests.select("request_id").withColumns(failure_columns))
            return
        in_lower_half = col("request_id") <= (min_id + max_id) // 2
        self._serve_or_isolate(report, requests.filter(in_lower_half))
        self._serve_or_isolate(report, requests.filter(~in_lower_half))

    def _try_serving(self, report: Report, requests: DataFrame) -> str | None:
        try:
            self._serve(report, requests)
        except Exception as error:
            logger.exception("Serving %s requests failed.", report.report_type)
            return error_summary(error)
        return None

    def _update(self, updates: DataFrame) -> None:
        """Apply the columns of `updates` by `request_id`, leaving unmatched requests unchanged."""
        updates = updates.withColumn("shelf", expr(_STATUS_PARTITION_EXPR))
        update_structs = updates.selectExpr("request_id", "struct(*) AS changed")
        update_exprs = {
            name: expr(f"IF(changed IS NULL, {name}, changed.{name})")
            for name in updates.columns
        }
        with self._updating:
            joined = self.table.read([_OPEN]).join(update_structs, "request_id", "left")
            updated = joined.withColumns(update_exprs).drop("changed")
            self.table.replace_partitions(updated, [_OPEN], arranged=True)


def _iter_request_ids(requests: DataFrame) -> Iterator[str]:
    for (request_id,) in requests.select("request_id").toLocalIterator():
        yield str(request_id)


def _filter_by_report_type(report: Report, requests: DataFrame) -> DataFrame:
    return requests.filter(col("report_type") == report.report_type).drop("report_type")
