"""Monitoring report: the full monitoring document for each position."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trailerlake.execution import snapshot
from trailerlake.functions.lists import Value, length
from trailerlake.functions.text import format_iso_timestamp, xml_safe
from trailerlake.plans.monitoring.document import document
from trailerlake.plans.positions.facts import get_latest_firmware
from trailerlake.plans.reports.report import (
    Report,
    ReportData,
    filter_undelivered,
    xml_write_options,
)
from trailerlake.plans.reports.requests import join_to_requests

_POSITION_COLUMNS = (
    "cause",
    "latitude",
    "longitude",
    "odometro",
    "gnss_altitude",
    "gnss_heading",
    "gnss_speed",
    "gnss_hdop",
    "gnss_vdop",
)

OVERVIEW_COLUMNS = (
    "request_id",
    "vehicle_id",
    "device_name",
    "event_time",
    "external_id",
    "vehicle_label",
    "release",
    *_POSITION_COLUMNS,
    "tire_count",
    "asset_count",
)


def _build(requests: DataFrame, data: ReportData) -> DataFrame:
    """Match positions to requests on a narrow projection, then join the documents only once."""
    position_keys = ["vehicle_id", "position_time"]
    release_keys = ["request_id", "vehicle_id"]
    recipient_columns = [
        *position_keys,
        "request_id",
        "device_name",
        "external_id",
        "vehicle_label",
    ]
    positions = data.requested_positions(requests).select(
        *position_keys, "ingest_id", "software_version"
    )
    undelivered = join_to_requests(
        filter_undelivered(
            positions, data.devices.filter("installed"), "position_time"
        ),
        requests,
    )
    matched_positions = snapshot(
        undelivered.select(
            *recipient_columns, "reported_time", "ingest_id", "software_version"
        )
    )
    releases = get_latest_firmware(matched_positions, release_keys).select(
        *release_keys, "release"
    )
    recipients = matched_positions.select(
        *recipient_columns, "reported_time"
    ).distinct()
    documents = (
        data.positions_spanning(matched_positions)
        .select(*position_keys, *_POSITION_COLUMNS, document().alias("document"))
        .repartition(*position_keys)
        .distinct()
    )
    return (
        documents.join(recipients.join(releases, release_keys), position_keys)
        .withColumns(
            {
                "event_time": format_iso_timestamp("position_time"),
                "tire_count": length("document.TPMSList.TPMSElement"),
                "asset_count": length("document.WSNVIDList.WSNVIDElement"),
            }
        )
        .select(*OVERVIEW_COLUMNS, "reported_time", "document")
    )


def _document_fields() -> dict[str, Value]:
    return {
        "ROName": xml_safe("device_name"),
        "EvtDateTime": "event_time",
        "VID": xml_safe("vehicle_label"),
        "RORelease": "release",
        "VEvtID": "cause",
        "TyreCheckID": xml_safe("external_id"),
        "GPSLatitude": "float(latitude)",
        "GPSLongitude": "float(longitude)",
        "GPSAltitude": "gnss_altitude",
        "GPSDateTime": "event_time",
        "GPSHeading": "gnss_heading",
        "GPSDist": "odometro",
        "GPSHdop": "gnss_hdop",
        "GPSVdop": "gnss_vdop",
        "GPSSpeed": "gnss_speed",
        "Document": "document",
    }


MONITORING_REPORT = Report(
    "MONITORING",
    _build,
    OVERVIEW_COLUMNS,
    _document_fields,
    xml_write_options("dataTrailersMonitoring", "trailerMonitoring"),
    overview_repeats=True,
)
