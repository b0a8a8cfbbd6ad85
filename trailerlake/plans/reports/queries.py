"""Queries that process the source report requests, writing partner files as a side effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailerlake.periods import SNAPSHOT_TIME
from trailerlake.plans.reports.alerts import ALERT_REPORT
from trailerlake.plans.reports.desk import RequestDesk
from trailerlake.plans.reports.index import INDEX_REPORT
from trailerlake.plans.reports.interventions import INTERVENTION_REPORT
from trailerlake.plans.reports.monitoring import MONITORING_REPORT
from trailerlake.plans.reports.report import ReportData
from trailerlake.plans.reports.status import STATUS_REPORT
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def _create_request_processor(spark: SparkSession, data_dir: str) -> RequestDesk:
    source = Dataset(spark, data_dir)
    processor = RequestDesk(Store.scratch(spark), ReportData(source), SNAPSHOT_TIME)
    processor.submit(source.table("report_requests"))
    return processor


def report_request_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each open request is accepted, along with its resolved end time.

    Unknown report types are rejected. A range that may still receive late data is made empty.
    """
    return _create_request_processor(spark, data_dir).dispatch()


def index_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner's trailer positions in the range of each open index request.

    One distinct row per request, installed device and undelivered position, with the total
    distance and the coupled assets. Partner files are written as XML.
    """
    return _create_request_processor(spark, data_dir).serve(INDEX_REPORT)


def monitoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview columns of the documents for each open monitoring request.

    One distinct row per request, installed device and undelivered position.
    The XML files contain the full documents.
    """
    return _create_request_processor(spark, data_dir).serve(MONITORING_REPORT)


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips for each open status request, with their brake and power metrics.

    One row per request, device and undelivered trip; a request may filter on a single trip mode.
    The XML files also list each trip's tires, probes and assets.
    """
    return _create_request_processor(spark, data_dir).serve(STATUS_REPORT)


def intervention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workshop orders updated in the range of each open intervention request.

    One row per request, order and device, with the status history, components and field notes.
    Partner files are written as JSON Lines.
    """
    return _create_request_processor(spark, data_dir).serve(INTERVENTION_REPORT)


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partner's alerts in the range of each open alert request, parsed from JSON.

    Partner files are written as XML. Malformed alerts are quarantined in a separate table.
    """
    return _create_request_processor(spark, data_dir).serve(ALERT_REPORT)


def report_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all open requests and return the row count and high-water mark of each.

    The partner's next request can start at `last_info_time`.
    """
    processor = _create_request_processor(spark, data_dir)
    processor.serve_all()
    processed_requests = processor.table.read().filter("last_info_time IS NOT NULL")
    return processed_requests.select(
        "request_id", "report_type", "row_count", "last_info_time"
    )
