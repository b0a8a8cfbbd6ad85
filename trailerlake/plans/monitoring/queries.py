"""Queries for the per-position monitoring document and its individual sections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, transform

from trailerlake.functions.ebs import finished_activations, signal_state
from trailerlake.functions.lists import first_payload, project_fields
from trailerlake.operators.repeats import deduplicate_wide_rows
from trailerlake.plans.monitoring import parts
from trailerlake.plans.monitoring.document import with_text_document
from trailerlake.sources.dataset import Dataset


def _select_per_position(positions: DataFrame, **columns: Column) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return deduplicate_wide_rows(positions, "ingest_id").select(
        "ingest_id", "vehicle_id", *aliased_columns
    )


def monitoring_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's full nested document, with partner field names and string values.

    The document has 117 fields covering power, tires, brakes, wireless sensors and the reefer
    unit. Missing values are null.
    """
    positions = deduplicate_wide_rows(Dataset(spark, data_dir).positions, "ingest_id")
    documents = with_text_document(positions)
    return documents.select("ingest_id", "vehicle_id", "position_time", "Document")


def monitoring_power_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one main supply row and one battery row for each position with diagnostics."""
    power_sources = _select_per_position(
        Dataset(spark, data_dir).positions, sources=parts.power_sources()
    )
    return power_sources.select(
        "ingest_id", "vehicle_id", inline("sources")
    ).selectExpr("ingest_id", "source", "* EXCEPT (ingest_id, source)")


def monitoring_sensor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document's tire, asset, probe and door arrays for each position.

    An array is null if the position has no payload of that type.
    """
    return _select_per_position(
        Dataset(spark, data_dir).positions,
        receiver=parts.receiver(),
        tires=transform(parts.tires(), lambda tire: tire.dropFields("com", "mode")),
        assets=parts.assets(),
        probes=parts.probes(),
        doors=parts.doors(),
    )


def monitoring_ebs_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each position's 18 brake system transition counters into activations and states.

    A counter increments on every state change, so half its value is the activation count and an
    odd value means the signal is on.
    """
    return _select_per_position(
        Dataset(spark, data_dir).positions,
        counts=transform(parts.transition_counters(), finished_activations),
        states=transform(parts.transition_counters(), signal_state),
        can_connected=parts.can_connected(),
        in_motion=parts.in_motion(),
    )


def monitoring_reefer_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reefer unit's readings for each position with a reefer payload.

    Each compartment is paired with the temperature probe at the same array index.
    """
    passthrough_fields = (
        "fuel_level",
        "time_engine",
        "reefer_battery_voltage",
        "reefer_alarm_number",
    )
    return _select_per_position(
        Dataset(spark, data_dir).positions.filter(
            "size(payload_reefer.content.fuel_level) > 0"
        ),
        **{name: expr(first_payload("reefer", name)) for name in passthrough_fields},
        compartments=project_fields(
            parts.compartments(),
            "rank",
            "state",
            "mode",
            "setpoint",
            "probe_state",
            "probe_value",
            "supply_air_value",
            "return_air_value",
        ),
        inputs=parts.digital_inputs(),
        maintenance=parts.maintenance(),
    )
