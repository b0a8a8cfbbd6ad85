"""Build the monitoring document with the field names and order of the partner schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, when
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from trailerlake.functions.ebs import finished_activations, signal_state
from trailerlake.functions.lists import (
    Value,
    first_payload,
    project_fields,
    make_struct,
)
from trailerlake.functions.text import sanitize_xml_fields
from trailerlake.plans.monitoring import parts
from trailerlake.sources.schemas import EBS_MEASURES

# Brake fields in document order, keyed by the number of the bus message that carries them.
EBS_MESSAGES = {
    11: (
        "abs_active_towing",
        "brake_light",
        "service_brake_demand",
        "vdc_active_towing",
    ),
    12: ("rop_system", "yc_system", "abs_off_road", "wheel_based_speed_towing"),
    21: (
        "abs_active_towed",
        "service_brake",
        "auto_towed_veh_brake",
        "vdc_active_towed",
        "lateral_acc",
        "wheel_based_speed_towed",
    ),
    22: (
        "axle_load_sum",
        "veh_electrical_supply",
        "red_warning_signal",
        "amber_warning_signal",
        "loading_ramp",
        "supply_line_braking",
    ),
    23: ("brake_lining", "brake_temperature_status", "veh_pneumatic_supply"),
}
# Measured per wheel. The schema has a wheel position field, which the devices do not report.
WHEEL_MEASURES = ("brake_lining", "brake_temperature")

# Signals whose current state is included in the document, in document order.
EBS_STATES = (
    "brake_light",
    "abs_active_towing",
    "vdc_active_towing",
    "rop_system",
    "yc_system",
    "abs_off_road",
    "abs_active_towed",
    "service_brake",
    "auto_towed_veh_brake",
    "vdc_active_towed",
    "veh_electrical_supply",
    "amber_warning_signal",
    "red_warning_signal",
    "loading_ramp",
    "supply_line_braking",
    "brake_lining",
    "brake_temperature_status",
    "veh_pneumatic_supply",
)

_AXLE_LIST_SCHEMA = """struct<VAxleElement array<struct<
    VAxlePosition string, VAxleLiftPosition string, VAxleLoad string,
    VWheelBasedSpeedDiff string>>>"""

Fields = dict[str, Value]


def document() -> Column:
    """Build the full document struct for a position, preserving native data types."""
    return make_struct(**(_document_fields() | _list_fields()))


def scalar_fields() -> Fields:
    """Return the document's scalar fields, excluding lists and null placeholders."""
    return {
        name: value for name, value in _document_fields().items() if value is not None
    }


def with_text_document(positions: DataFrame) -> DataFrame:
    """Add a `Document` column with all leaf values cast to strings, as partners expect."""
    df = positions.withColumn("Document", document())
    string_schema = _with_string_leaf_types(df.schema["Document"].dataType)
    return df.withColumn("Document", col("Document").cast(string_schema))


def _with_string_leaf_types(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaf_types(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaf_types(data_type.elementType))
    return StringType()


def _document_fields() -> Fields:
    """Return all fields in order, with None for lists and fields the devices do not report."""
    return {
        "PowerSourceList": None,
        "ROTemperature": "device_temperature",
        "VAxleList": None,
        "VBrakeEnergy": None,
        "VMotion": parts.in_motion(),
        "EBSCanConnection": parts.can_connected(),
        "ThresholdMotionStart": "threshold_motion",
        "ThresholdMotionEnd": "threshold_unmotion",
        "ThresholdHdop": "threshold_hdop",
        "ScheduledPeriod": "scheduled_period",
        "CanLoadTermination": "can_load",
        "TPMSList": None,
        "TPMSRcuList": None,
        "EBSDist": None,
        "EBSDistMsgCounter": None,
        "VROPSystemState": None,
        "VTransportMode": "vehicle_motion",
        "VYCSystemState": None,
        "TPMSPairing": first_payload("tpm", "system_pairing"),
        "TPMSNominalPressure": first_payload("tpm", "nominal_pressure"),
        "TPMSLowPressureWarningThreshold": first_payload(
            "tpm", "low_pressure_warning_thr"
        ),
        "TPMSLowPressureAlertThreshold": first_payload("tpm", "low_pressure_alert_thr"),
        "TPMSHighTemperatureThreshold": first_payload("tpm", "high_temperature_thr"),
        "WSNVIDList": None,
        "WSNTesList": None,
        "WSNDosList": None,
        "VRoadTrainList": None,
        "ReservedLDL": None,
        "CANDataMonitoringCounter": None,
        "CANFrameMonitoringList": None,
        **_brake_fields(),
        "EBSSegPneumaticSupplyPressureMin": None,
        "EBSSegPneumaticSupplyPressureMax": None,
        "RGE21MsgCounter": None,
        "LiftAxle1Position": None,
        "LiftAxle2Position": None,
        "ReeferBrandModel": first_payload("reefer", "reefer_type"),
        "ReeferUnitRunMode": first_payload("reefer", "unit_run_mode"),
        "ReeferUnitPowerType": first_payload("reefer", "unit_power_mode"),
        "ReeferUnitCityMode": first_payload("reefer", "unit_city_mode"),
        "ReeferCompartmentList": None,
        "ReeferDigitalInputsList": None,
        "ReeferFuelGaugeState": first_payload("reefer", "fuel_state"),
        "ReeferFuelLevel": first_payload("reefer", "fuel_level"),
        "ReeferEngineUpTime": first_payload("reefer", "time_engine"),
        "ReeferStandbyTime": first_payload("reefer", "time_standby"),
        "ReeferElectricUpTime": first_payload("reefer", "time_electric"),
        "ReeferGroupUpTime": first_payload("reefer", "time_switch_on"),
        "ReeferToNextMaintenanceList": None,
        "ReeferBatteryState": first_payload("reefer", "reefer_battery_state"),
        "ReeferBatteryVoltage": first_payload("reefer", "reefer_battery_voltage"),
        "ReeferAlarmCode": first_payload("reefer", "reefer_alarm_number"),
        "VEmptyLoad": None,
        "VLoadedState": None,
    }


def _brake_fields() -> Fields:
    """Build the brake fields, deriving names from the source: abs_off_road -> EBSAbsOffRoad."""

    def extract_fields(*names: str) -> Fields:
        return {name: first_payload("ebs", name) for name in names}

    def extract_stats(measure: str) -> Fields:
        return extract_fields(f"{measure}_min", f"{measure}_max", f"{measure}_mean")

    transitions = {
        name: expr(first_payload("ebs", f"{name}_counter")) for name in EBS_STATES
    }
    fields: Fields = {}
    for message_id, names in EBS_MESSAGES.items():
        fields |= extract_fields(f"{message_id}_msg_counter")
        for name in names:
            if name in EBS_MEASURES and name not in WHEEL_MEASURES:
                fields |= extract_stats(name)
            else:
                fields[f"{name}_counter"] = finished_activations(transitions[name])
    for name in WHEEL_MEASURES:
        fields |= {**extract_stats(name), f"{name}_position": None}
    for name, counter in transitions.items():
        fields[f"{name}_state"] = signal_state(counter)
    return {
        "EBS" + name.title().replace("_", ""): value for name, value in fields.items()
    }


def _list_fields() -> dict[str, Column]:
    power_sources = project_fields(
        parts.power_sources(),
        PowerSource="source",
        PowerState="state",
        PowerStateChange=None,
        PowerVoltage="voltage",
        PowerChargeLevel="charge_percent",
        PowerChargeState="charge_state",
        PowerChargerFault=None,
        PowerBatteryTemp="temperature",
    )
    tires = project_fields(
        parts.tires(),
        TireLocation="tire_position",
        WusId="sensor",
        TirePressure="pressure",
        TireTemperature="temperature",
        WusComState="com",
        WusConfigError="config_error",
        WusLowBattery="low_battery",
        TireAlertPressure="pressure_alert",
        TireAlertTemperature="temperature_alert",
        WusLocation=None,
        WusRotation=None,
        WusRotationState=None,
        WusMode="mode",
    )
    receiver = parts.receiver()
    receivers = when(receiver.isNotNull(), array(make_struct(RcuId=receiver)))
    probes = project_fields(
        parts.probes(),
        WSNTesId="slot",
        WSNTesRank="slot",
        WSNTesTemperature="temperature",
        WSNTesBatteryStatus="battery_status",
    )
    doors = project_fields(
        parts.doors(),
        WSNDosId="slot",
        WSNDosRank="slot",
        WSNDosStatus="status",
        WSNDosCounter="counter",
        WSNDosBatteryStatus="battery_status",
    )
    compartments = project_fields(
        parts.compartments(),
        Rank="rank",
        CurState="state",
        SetMode="mode",
        Setpoint="setpoint",
        TempProbeState="probe_state",
        Temperature="probe_value",
        SupplyAirState="supply_air_state",
        SupplyAirTemperature="supply_air_value",
        ReturnAirState="return_air_state",
        ReturnAirTemperature="return_air_value",
    )
    digital_inputs = project_fields(parts.digital_inputs(), Rank="rank", Value="state")
    maintenance = project_fields(parts.maintenance(), Rank="rank", Time="time")
    return {
        "PowerSourceList": make_struct(PowerSourceElement=power_sources),
        "VAxleList": lit(None).cast(_AXLE_LIST_SCHEMA),
        "TPMSList": make_struct(TPMSElement=tires),
        "TPMSRcuList": make_struct(TPMSRCUElement=receivers),
        "WSNVIDList": asset_list(parts.assets()),
        "WSNTesList": make_struct(WSNTesElement=probes),
        "WSNDosList": make_struct(WSNDosElement=doors),
        "ReeferCompartmentList": make_struct(ReeferCompartmentElement=compartments),
        "ReeferDigitalInputsList": make_struct(
            ReeferDigitalInputsElement=digital_inputs
        ),
        "ReeferToNextMaintenanceList": make_struct(
            ReeferToNextMaintenanceElement=maintenance
        ),
    }


def asset_list(assets: Column) -> Column:
    """Map assets to the partner schema shared by this document and the position index."""
    elements = project_fields(
        sanitize_xml_fields(assets, "tag"),
        WSNVIDPosition="slot",
        WSNVIDId="id",
        WSNVIDTag="tag",
        WSNVIDBatteryStatus="battery_status",
    )
    return make_struct(WSNVIDElement=elements)
