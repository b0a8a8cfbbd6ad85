"""Enrich brake events with vehicle and load data, and flag those that predate a load change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lead, lit, row_number, zeroifnull

from trailerlake.functions.ebs import towing_diff_pct
from trailerlake.functions.lists import first_payload, alias_columns
from trailerlake.operators.ranking import top_n_per_key
from trailerlake.plans.brakes.frames import POSITION_KEY
from trailerlake.plans.register.vehicles import BRAKE_SERVICE, has_service, of_vehicles

# Columns added to a brake event from its matching position, with their SQL types.
ENRICHMENT_COLUMNS = {
    "vehicle_id": "bigint",
    "customer_id": "bigint",
    "load_kg": "int",
    "abs_towing": "int",
    "abs_towed": "int",
    "towing_diff_pct": "double",
}


def filter_eligible_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the vehicles to score: those with the brake service and a positive maximum load."""
    subscribed = vehicles.filter(has_service(BRAKE_SERVICE)).filter("max_load_kg > 0")
    return subscribed.select("vehicle_id", "max_load_kg", "low_load")


def build_enrichment_candidates(positions: DataFrame) -> DataFrame:
    """Select each position's join key, ingestion metadata and enrichment columns."""
    towing_speed, towed_speed = (
        expr(first_payload("ebs", f"wheel_based_speed_{side}_mean"))
        for side in ("towing", "towed")
    )
    column_exprs = {
        "unit_id": "owner_id",
        "message_time": "position_time",
        "load_kg": first_payload("ebs", "axle_load_sum_mean"),
        "abs_towing": first_payload("ebs", "abs_active_towing_counter"),
        "abs_towed": first_payload("ebs", "abs_active_towed_counter"),
        "towing_diff_pct": towing_diff_pct(towing_speed, towed_speed),
    }
    return positions.filter("owner_id IS NOT NULL").select(
        "vehicle_id",
        "customer_id",
        "session_number",
        "data_insert",
        "ingest_id",
        *alias_columns(column_exprs),
    )


def latest_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate candidates by unit, session and time, keeping the most recently ingested."""
    return top_n_per_key(
        candidates, POSITION_KEY, [desc("data_insert"), desc("ingest_id")]
    )


def enrich_from_candidates(events: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add `ENRICHMENT_COLUMNS` from the latest candidates; all null unless the load is positive."""
    valid_candidates = candidates.filter("load_kg > 0").select(
        *POSITION_KEY, *ENRICHMENT_COLUMNS
    )
    return events.join(valid_candidates, POSITION_KEY, "left")


def enrich(
    events: DataFrame, positions: DataFrame, eligible_vehicles: DataFrame
) -> DataFrame:
    """Enrich brake events from the positions of eligible vehicles."""
    return enrich_from_candidates(
        events,
        latest_candidates(
            of_vehicles(build_enrichment_candidates(positions), eligible_vehicles)
        ),
    )


def detect_load_changes(versions: DataFrame) -> DataFrame:
    """Return the `change_time` of each vehicle whose latest version changed its load settings."""
    version_window = Window.partitionBy("vehicle_id").orderBy(desc("version_no"))
    load_changed = (col("max_load_kg") != lead("max_load_kg").over(version_window)) | (
        zeroifnull("low_load") != zeroifnull(lead("low_load").over(version_window))
    )
    return (
        top_n_per_key(versions, ["vehicle_id"], [desc("version_no")], count=2)
        .withColumn(
            "is_change", (row_number().over(version_window) == 1) & load_changed
        )
        .filter("is_change")
        .selectExpr("vehicle_id", "date_from AS change_time")
    )


def flag_outdated(
    df: DataFrame, versions: DataFrame, time_column: str = "message_time"
) -> DataFrame:
    """Set `change_time` and flag brake events or scores at or before it as `outdated`.

    Existing flags are preserved, even if the latest version has no load change.
    """
    already_outdated = col("outdated") if "outdated" in df.columns else lit(False)
    return (
        df.drop("change_time")
        .join(detect_load_changes(versions), "vehicle_id", "left")
        .withColumn(
            "outdated",
            already_outdated | expr(f"({time_column} <= change_time) IS TRUE"),
        )
    )
