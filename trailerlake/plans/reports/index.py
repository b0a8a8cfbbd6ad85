"""Index report: each trailer's positions, with its distance and coupled assets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, transform

from trailerlake.functions.lists import Value, first_payload_array, make_struct
from trailerlake.functions.text import format_iso_timestamp, xml_safe
from trailerlake.plans.monitoring.document import asset_list
from trailerlake.plans.reports.report import (
    Report,
    ReportData,
    filter_undelivered,
    xml_write_options,
)
from trailerlake.plans.reports.requests import join_to_requests

OVERVIEW_COLUMNS = (
    "request_id",
    "vehicle_id",
    "device_name",
    "event_time",
    "external_id",
    "vehicle_label",
    "latitude",
    "longitude",
    "odometro",
    "total_metres",
    "power_source",
    "assets",
)


def build_index_entries(
    positions: DataFrame,
    devices: DataFrame,
    odometer_totals: DataFrame,
    *extra_columns: Column,
) -> DataFrame:
    """Return each device's distinct undelivered index entries, including any `extra_columns`."""
    entries = positions.select(
        "vehicle_id",
        "position_time",
        "latitude",
        "longitude",
        "odometro",
        expr("IF(power_source, 1, 0) AS power_source"),
        *extra_columns,
    ).distinct()
    return filter_undelivered(
        entries, devices.join(odometer_totals, "vehicle_id", "left"), "position_time"
    )


def _assets() -> Column:
    coupled_assets = F.filter(
        first_payload_array("wsn", "vid"), lambda asset: asset["id"] != 0
    )
    return transform(
        coupled_assets,
        lambda asset: make_struct(
            slot=asset["index"] + 1,
            id=asset["id"],
            tag=asset["tag"],
            battery_status=asset["battery_status"],
        ),
    )


def _build(requests: DataFrame, data: ReportData) -> DataFrame:
    entries = build_index_entries(
        data.requested_positions(requests),
        data.devices.filter("installed"),
        data.total_metres(data.requested_vehicles(requests)),
        _assets().alias("assets"),
    )
    report_rows = join_to_requests(
        entries.withColumn("event_time", format_iso_timestamp("position_time")),
        requests,
    )
    return report_rows.select(*OVERVIEW_COLUMNS, "reported_time")


def _document_fields() -> dict[str, Value]:
    return {
        "ROName": xml_safe("device_name"),
        "EvtDateTime": "event_time",
        "TyreCheckID": xml_safe("external_id"),
        "VID": xml_safe("vehicle_label"),
        "RORelease": "''",
        "GPSLatitude": "float(latitude)",
        "GPSLongitude": "float(longitude)",
        "GPSFixQuality": "''",
        "GPSDateTime": "event_time",
        "VDist": "total_metres",
        "GPSTripDist": "odometro",
        "PowerSource": "power_source",
        "WSNVIDList": asset_list(col("assets")),
    }


INDEX_REPORT = Report(
    "INDEX",
    _build,
    OVERVIEW_COLUMNS,
    _document_fields,
    xml_write_options("dataTrailersStatus", "trailerIndex"),
)
