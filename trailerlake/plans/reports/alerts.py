"""Alert report: the alerts raised for a partner, parsed from stored JSON strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailerlake.functions.lists import Value, project_fields
from trailerlake.functions.text import xml_safe, sanitize_xml_fields
from trailerlake.operators.parsing import parse_json_column
from trailerlake.plans.reports.report import Report, ReportData, xml_write_options
from trailerlake.plans.reports.requests import join_to_requests

# AlertLevel is an integer, but is read as a double because JSON writers may serialize it as 2.0.
ALERT_SCHEMA = """
    ROName string, EvtDateTime string, DriverId string, GPSLatitude double, GPSLongitude double,
    AlertUserLabel string, AlertType string, AlertLevel double, ThresholdLabel string,
    ThresholdValue double, ThresholdUnit string, ThresholdOperator string,
    vehicleExternalIdList array<struct<id string, name string>>,
    NotificationList array<struct<Channel string, Recipient string>>,
    RaisedValueList array<struct<Label string, Value double>>,
    WSNVIDList array<struct<WSNVIDId string, WSNVIDTag string>>"""

_ALERT_COLUMNS = {
    "device_name": "ROName",
    "event_time": "EvtDateTime",
    "driver_id": "DriverId",
    "latitude": "GPSLatitude",
    "longitude": "GPSLongitude",
    "label": "AlertUserLabel",
    "alert_type": "AlertType",
    "alert_level": "try_cast(AlertLevel AS int)",
    "threshold_label": "ThresholdLabel",
    "threshold_value": "ThresholdValue",
    "threshold_unit": "ThresholdUnit",
    "threshold_operator": "ThresholdOperator",
    "external_ids": "vehicleExternalIdList",
    "notifications": "CAST(NotificationList AS array<struct<channel string, recipient string>>)",
    "raised_values": "CAST(RaisedValueList AS array<struct<label string, value double>>)",
    "assets": "CAST(WSNVIDList AS array<struct<id string, tag string>>)",
}

OVERVIEW_COLUMNS = ("request_id", "alert_id", "raised_at", *_ALERT_COLUMNS)


def _parse_alerts(requests: DataFrame, data: ReportData) -> DataFrame:
    """Parse the alert JSON, joining to the requests first so only requested alerts are parsed."""
    alerts = data.source.table("raised_alerts").withColumn(
        "reported_time", col("raised_at")
    )
    return parse_json_column(
        join_to_requests(alerts, requests), "alert_json", ALERT_SCHEMA, "alert"
    )


def _build(requests: DataFrame, data: ReportData) -> DataFrame:
    alerts = (
        _parse_alerts(requests, data).filter("alert IS NOT NULL").select("*", "alert.*")
    )
    select_exprs = (f"{expr} AS {name}" for name, expr in _ALERT_COLUMNS.items())
    return alerts.selectExpr(
        "request_id", "alert_id", "raised_at", "reported_time", *select_exprs
    )


def _find_malformed_alerts(requests: DataFrame, data: ReportData) -> DataFrame:
    malformed_alerts = _parse_alerts(requests, data).filter("alert IS NULL")
    return malformed_alerts.select("request_id", "alert_id", "raised_at", "alert_json")


def _document_fields() -> dict[str, Value]:
    notifications = sanitize_xml_fields("notifications", "channel", "recipient")
    raised_values = sanitize_xml_fields("raised_values", "label")
    assets = sanitize_xml_fields("assets", "id", "tag")
    return {
        "ROName": xml_safe("device_name"),
        "EvtDateTime": xml_safe("event_time"),
        "vehicleExternalIdList": sanitize_xml_fields("external_ids", "id", "name"),
        "DriverId": xml_safe("driver_id"),
        "GPSLatitude": "latitude",
        "GPSLongitude": "longitude",
        "AlertUserLabel": xml_safe("label"),
        "AlertType": xml_safe("alert_type"),
        "NotificationList": project_fields(
            notifications, Channel="channel", Recipient="recipient"
        ),
        "AlertLevel": "alert_level",
        "ThresholdLabel": xml_safe("threshold_label"),
        "ThresholdValue": "threshold_value",
        "ThresholdUnit": xml_safe("threshold_unit"),
        "ThresholdOperator": xml_safe("threshold_operator"),
        "RaisedValueList": project_fields(raised_values, Label="label", Value="value"),
        "WSNVIDList": project_fields(assets, WSNVIDId="id", WSNVIDTag="tag"),
    }


ALERT_REPORT = Report(
    "ALERT",
    _build,
    OVERVIEW_COLUMNS,
    _document_fields,
    xml_write_options("alertsData", "alert"),
    rejects=_find_malformed_alerts,
)
