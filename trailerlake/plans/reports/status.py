"""Status report: each trip with its brake, power, tire and asset summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, transform, when

from trailerlake.functions.lists import Value, length, project_fields, make_struct
from trailerlake.functions.text import (
    format_iso_timestamp,
    xml_safe,
    sanitize_xml_fields,
)
from trailerlake.functions.tires import COM_CONNECTED
from trailerlake.operators.parsing import parse_json_column
from trailerlake.periods import DayRange
from trailerlake.plans.reports.report import (
    Report,
    ReportData,
    filter_undelivered,
    xml_write_options,
)
from trailerlake.plans.reports.requests import join_to_requests
from trailerlake.plans.trips import summaries
from trailerlake.plans.trips.sensors import SENSOR_INPUTS, with_sensor_lists

TRIP_OVERVIEW_COLUMNS = (
    "device_name",
    "vehicle_id",
    "begin_time",
    "end_time",
    "reported_begin",
    "external_id",
    "vehicle_label",
    "trip_mode",
    "distance_km",
    "load_average",
    "brake_count",
    "power_source",
    "climb_m",
)
OVERVIEW_COLUMNS = (
    "request_id",
    *TRIP_OVERVIEW_COLUMNS,
    "release",
    "tire_count",
    "asset_count",
)


def build_status_timeline(
    data: ReportData, scope: DataFrame, days: DayRange
) -> DataFrame:
    """Build the scope's tagged timeline for `summarize_trip_statuses` and the sensor summaries."""
    input_columns = [
        name for metric_group in _aspects() for name in metric_group.inputs
    ]
    return data.tagged_timeline(scope, days, *input_columns, *SENSOR_INPUTS)


def summarize_trip_statuses(tagged_timeline: DataFrame) -> DataFrame:
    """Aggregate the route, brake and power metrics for each trip."""
    return summaries.summarize(tagged_timeline, *_aspects())


def _aspects() -> list[summaries.MetricGroup]:
    return [
        summaries.route(),
        summaries.brake_metrics(),
        summaries.power_and_climb_metrics(),
    ]


def with_requested_mode(requests: DataFrame) -> DataFrame:
    """Add each request's trip mode filter as `wanted_mode`; null if missing or malformed."""
    mode_expr = "try_variant_get(get(filters.scopeParams, 0), '$.TRIP_TYPE')"
    parsed = parse_json_column(
        requests, "full_request", "scopeParams array<variant>", "filters"
    )
    return parsed.selectExpr(
        "* EXCEPT (filters, full_request)",
        f"IF(schema_of_variant({mode_expr}) = 'STRING', string({mode_expr}), NULL) AS wanted_mode",
    )


def _build(requests: DataFrame, data: ReportData) -> DataFrame:
    scope, days = data.requested_scope(requests)
    tagged_timeline = build_status_timeline(data, scope, days)
    statuses = with_sensor_lists(
        summarize_trip_statuses(tagged_timeline), tagged_timeline
    )
    devices = data.devices.join(data.releases(scope), "vehicle_id")
    report_rows = join_to_requests(
        filter_undelivered(statuses, devices, "reported_begin"),
        with_requested_mode(requests),
    )
    return report_rows.filter(
        "wanted_mode IS NULL OR wanted_mode = trip_mode"
    ).withColumns({"tire_count": length("tires"), "asset_count": length("assets")})


def _tire_element(tire: Column) -> Column:
    return make_struct(
        TireLocation=tire["tire_position"],
        WusId=tire["sensor"],
        FirstTirePressure=tire["first_pressure"],
        MinTirePressure=tire["min_pressure"],
        MaxTirePressure=tire["max_pressure"],
        FirstTireTemperature=tire["first_temperature"],
        MinTireTemperature=tire["min_temperature"],
        MaxTireTemperature=tire["max_temperature"],
        LastTirePressure=tire["last_pressure"],
        LastTireTemperature=tire["last_temperature"],
        WusComState=lit(COM_CONNECTED),
        WusConfigError=tire["conf"].eqNullSafe(1).cast("int"),
        WusLowBattery=tire["alert_battery"].cast("int"),
        TireNominalPressure=tire["nominal_pressure"],
        TireLowPressureThreshold1=tire["low_pressure_warning_thr"],
        TireLowPressureThreshold2=tire["low_pressure_alert_thr"],
    )


def _optional_list_element(element_tag: str, elements: Column) -> Column:
    """Wrap `elements` in an XML list element, which is omitted if `elements` is null."""
    return when(elements.isNotNull(), make_struct(**{element_tag: elements}))


def _build_layout() -> dict[str, Value]:
    receivers = project_fields(
        "receivers", RcuId="receiver", TireTempMaxThreshold="high_temperature_thr"
    )
    probes = project_fields(
        "probes",
        WSNTesFirstTemperature="first_temperature",
        WSNTesMinTemperature="min_temperature",
        WSNTesMaxTemperature="max_temperature",
    )
    assets = project_fields(
        sanitize_xml_fields("assets", "tag"),
        WSNVIDPosition="slot",
        WSNVIDId="asset",
        WSNVIDTag="tag",
        WSNVIDLastBatteryStatus="battery_status",
    )
    return {
        "ROName": xml_safe("device_name"),
        "EvtDateTime": format_iso_timestamp("end_time"),
        "EventDateTimeFirstIndex": format_iso_timestamp("reported_begin"),
        "VID": xml_safe("vehicle_label"),
        "TyreCheckID": xml_safe("external_id"),
        "RORelease": "release",
        "GPSStartLatitude": "begin_latitude",
        "GPSEndLatitude": "end_latitude",
        "GPSStartLongitude": "begin_longitude",
        "GPSEndLongitude": "end_longitude",
        "GPSStartDateTime": format_iso_timestamp("reported_begin"),
        "GPSEndDateTime": format_iso_timestamp("end_time"),
        "GPSVehDist": "distance_km",
        "GPSStartVehDist": "begin_gnss",
        "GPSStopVehDist": "end_gnss",
        "TPMSStatusList": _optional_list_element(
            "TPMSStatus", transform("tires", _tire_element)
        ),
        "TPMSRcuList": _optional_list_element("TPMSRcu", receivers),
        "WSNTesStatusList": _optional_list_element("WSNTesElement", probes),
        "WSNVIDStatusList": _optional_list_element("WSNVIDElement", assets),
        "NumberOfPowerOn": "battery_positions",
        "EBSLoadAverage": "load_average",
        "EBSBrakeCount": "brake_count",
        "EBSCanConnectionState": "IF(can_connected, 'True', 'False')",
        "EBSWarningYellowCount": "amber_count",
        "EBSWarningRedCount": "red_count",
        "EBSABSCount": "abs_count",
        "PowerBatteryStartVoltage": "start_voltage",
        "PowerBatteryStopVoltage": "stop_voltage",
        "EBS11ebsVdcActiveTowedCounter": "vdc_count",
        "EBS12ropSystemCounter": "rop_count",
        "EBS12ycSystemCounter": "yc_count",
        "EBS21ebsVdcActiveTowedCounter": "vdc_count",
        "PowerSource": "power_source",
        "PowerChargeLevelFirst": "first_charge",
        "PowerChargeLevelLast": "last_charge",
        "PositCumulGradient": "climb_m",
        "NegatCumulGradient": "descent_m",
    }


STATUS_REPORT = Report(
    "STATUS",
    _build,
    OVERVIEW_COLUMNS,
    _build_layout,
    xml_write_options("dataTrailersStatus", "trailerStatus"),
)
