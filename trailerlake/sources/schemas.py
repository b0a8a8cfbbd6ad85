"""Spark DDL schemas for the unit transmissions and the source tables."""

from __future__ import annotations

from collections.abc import Mapping

# Brake system transition counters, in report order.
TRANSITION_COUNTERS = (
    "abs_active_towing",
    "abs_active_towed",
    "abs_off_road",
    "vdc_active_towing",
    "vdc_active_towed",
    "rop_system",
    "yc_system",
    "service_brake",
    "brake_light",
    "brake_lining",
    "brake_temperature_status",
    "amber_warning_signal",
    "red_warning_signal",
    "loading_ramp",
    "supply_line_braking",
    "veh_pneumatic_supply",
    "veh_electrical_supply",
    "auto_towed_veh_brake",
)

# Brake measurements reported as minimum, maximum and mean.
EBS_MEASURES = {
    "axle_load_sum": "int",
    "lateral_acc": "double",
    "wheel_based_speed_towing": "double",
    "wheel_based_speed_towed": "double",
    "service_brake_demand": "int",
    "brake_lining": "int",
    "brake_temperature": "int",
}

DIAG_CONTENT = {
    "vehicle_motion": "int",
    "power_source": "boolean",
    "can_activity": "int",
    "can_load": "int",
    "scheduled_period": "int",
    "battery_charge_level": "int",
    "battery_charge_state": "int",
    "battery_temperature": "int",
    "battery_voltage": "double",
    "vehicle_voltage": "double",
    "device_temperature": "int",
    "threshold_motion": "int",
    "threshold_unmotion": "int",
    "threshold_hdop": "int",
    "gnss_speed": "int",
    "gnss_heading": "int",
    "gnss_altitude": "int",
    "gnss_distance": "bigint",
    "gnss_hdop": "double",
    "gnss_vdop": "double",
}

EBS_CONTENT = {
    **{
        f"{measure}_{statistic}": data_type
        for measure, data_type in EBS_MEASURES.items()
        for statistic in ("min", "max", "mean")
    },
    **{f"{message}_msg_counter": "int" for message in (11, 12, 21, 22, 23)},
    **{f"{name}_counter": "int" for name in TRANSITION_COUNTERS},
    "vhdr_vehicle_distance": "int",
}


def _to_ddl_fields(field_types: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in field_types.items())


def _payloads(content_ddl: str) -> str:
    header_ddl = "session_number bigint, owner_id bigint, payload_type int"
    return f"array<struct<header struct<{header_ddl}>, content struct<{content_ddl}>>>"


_DIAG = f"""struct<
    header struct<
        session_number bigint, owner_id bigint, payload_type int, payload_cause int,
        message_arrival_date struct<date_time string, epoch bigint>>,
    content struct<{_to_ddl_fields(DIAG_CONTENT)}>>"""

_TPM = """
    device_serial bigint, device_position int, nominal_pressure bigint,
    low_pressure_alert_thr int, low_pressure_warning_thr int, high_temperature_thr int,
    system_pairing int,
    sensors array<struct<
        index int, identifier bigint, status string, com int, conf int, mode int,
        pressure bigint, temperature int, alert_pressure int, alert_temp boolean,
        alert_battery boolean>>"""

_WSN = """
    vid array<struct<index int, id bigint, tag string, status string, battery_status int>>,
    tes array<struct<index int, battery_status int, temperature int>>,
    dos array<struct<index int, status int, counter int, battery_status int>>"""

_REEFER = """
    reefer_type int, unit_run_mode int, unit_power_mode int, unit_city_mode int,
    fuel_state int, fuel_level int, time_engine int, time_standby int, time_electric int,
    time_switch_on int, reefer_battery_state int, reefer_battery_voltage double,
    reefer_alarm_number int,
    compartment array<struct<
        index int, state int, mode int, setpoint double, supply_air_state int,
        supply_air_value double, return_air_state int, return_air_value double>>,
    temperature array<struct<state int, value double>>,
    digital_input array<struct<index int, state int>>,
    maintenance array<struct<index int, time int>>"""

# Tires, brakes, wireless sensors (assets, cargo probes, doors) and the refrigeration unit.
PAYLOAD_LISTS = {
    "payload_tpm": _payloads(_TPM),
    "payload_ebs": _payloads(_to_ddl_fields(EBS_CONTENT)),
    "payload_wsn": _payloads(_WSN),
    "payload_reefer": _payloads(_REEFER),
}

_BASIC_FIELDS = f"""
    veiculo bigint, cliente bigint, protocolo int, data_posicao bigint,
    latitude double, longitude double, velocidade int, odometro bigint, horimetro bigint,
    ignicao string, gps_valido string, pos_memoria string,
    bateriaext int, bateriaint int, blockvehicle int, classeeq int,
    id_motorista string, software_version string, protocol_version string,
    pyaload_diag {_DIAG}"""

# JSON keys that units send in mixed case; the table columns are lowercase.
_MIXED_CASE_KEYS = (
    "bateriaExt",
    "bateriaInt",
    "blockVehicle",
    "classeEq",
    "auto_towed_VEH_brake_counter",
)


def transmission_schema(*payloads: str) -> str:
    """Return the DDL schema of a unit transmission with the given payload arrays."""
    return ", ".join(
        [_BASIC_FIELDS, *(f"{name} {PAYLOAD_LISTS[name]}" for name in payloads)]
    )


def message_schema(*payloads: str) -> str:
    """Return the DDL schema of a transmission's JSON message, with the source key casing."""
    fields = transmission_schema(*payloads)
    for key in _MIXED_CASE_KEYS:
        fields = fields.replace(key.lower(), key)
    return f"summaryDevice struct<jsonData struct<{fields}>>"


_TOPIC = "message_id bigint, received_at timestamp, body string"

SOURCE_TABLES = {
    "positions": f"ingest_id bigint, data_insert timestamp, {transmission_schema(*PAYLOAD_LISTS)}",
    "position_messages": _TOPIC,
    "partner_messages": _TOPIC,
    "brake_frames": """
        frame_id bigint, software_version string, unit_identifier string, session_key string,
        payload string, protocol_version string, reception_date_time string""",
    "brake_score_history": """
        score_id bigint, vehicle_id bigint, score_time timestamp, first_time timestamp,
        load_t double, retarder_share double, slope double, mean_load_t double,
        rolling_retarder double, performance double, confidence_range double, flagged boolean""",
    "vehicles": """
        vehicle_id bigint, customer_id bigint, partner_id bigint, group_id bigint,
        subgroup_id bigint, plate string, fleet_number string, timezone string,
        gmt_bucket string, max_load_kg int, low_load int, deleted_at timestamp,
        services array<string>, external_ids array<struct<name string, id string>>,
        products array<struct<
            product_code string, classification string, status_tag string, placement string,
            serial string, model_name string>>""",
    "vehicle_versions": """
        vehicle_id bigint, version_no int, max_load_kg int, low_load int, date_from timestamp""",
    "fleet_customers": """
        customer_id bigint, parent_id bigint, external_id string, customer_name string""",
    "usage_policies": """
        policy_id bigint, restriction_type int, limit_value int, policy_deleted_at timestamp,
        group_id bigint, subgroup_id bigint, group_deleted_at timestamp""",
    "interventions": """
        intervention_id bigint, vehicle_id bigint, intervention_type int, provider_id bigint,
        provider_name string, provider_external_id string, mileage_value int,
        mileage_unit string, status_history array<struct<status int, updated_at timestamp>>,
        work_items array<struct<category int, action int, item_status int>>,
        remarks array<string>""",
    "raised_alerts": "alert_id bigint, partner_id bigint, raised_at timestamp, alert_json string",
    "report_requests": """
        request_id bigint, partner_id bigint, report_type string, status string,
        date_from timestamp, date_to timestamp, full_request string""",
    "process_runs": """
        process_name string, parameters string, filter_start timestamp, filter_end timestamp,
        started_at timestamp, finished_at timestamp""",
}
