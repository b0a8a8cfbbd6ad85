"""Queries for each stage of brake scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, to_date

from trailerlake.execution import materialize
from trailerlake.periods import SNAPSHOT_TIME, split_backfill_and_recent
from trailerlake.plans.brakes import jobs, scoring
from trailerlake.plans.brakes.enrichment import ENRICHMENT_COLUMNS
from trailerlake.plans.brakes.kinematics import kinematics_from_frames
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.tables import Store


def _read_inputs(data: Dataset) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return (
        data.table("brake_frames"),
        data.positions,
        data.vehicles,
        data.table("vehicle_versions"),
    )


def _build_enriched_store(data: Dataset) -> Store:
    store = Store.scratch(data.spark)
    jobs.store_events(store, data.table("brake_frames"))
    jobs.enrich_stored_events(store, data.positions, data.vehicles)
    return store


def brake_frame_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames rejected by the decoder, each with its first failed validation check.

    The reasons are OTHER_TYPE, OTHER_FIRMWARE, BAD_HEX, BAD_TEXT and BAD_ID.
    """
    store = Store.scratch(spark)
    jobs.quarantine_frames(store, Dataset(spark, data_dir).table("brake_frames"))
    rejected = jobs.quarantine_table(store).read()
    return rejected.selectExpr(
        "frame_id", "reason", "length(payload) AS payload_length"
    )


def brake_event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brake event with its matching position's vehicle, load and wheel-speed values.

    These columns are null unless the position is from an eligible vehicle and has a positive load.
    """
    store = _build_enriched_store(Dataset(spark, data_dir))
    return (
        jobs.event_table(store)
        .read()
        .select("frame_id", "message_time", *ENRICHMENT_COLUMNS)
    )


def brake_load_change_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched brake event, flagged if its vehicle's load settings have since changed.

    Outdated events reflect a previous trailer configuration and are excluded from scoring.
    """
    data = Dataset(spark, data_dir)
    store = _build_enriched_store(data)
    jobs.flag_stored_events(store, data.table("vehicle_versions"))
    events = jobs.event_table(store).read().filter("vehicle_id IS NOT NULL")
    return events.select(
        "frame_id", "vehicle_id", "message_time", "change_time", "outdated"
    )


def brake_event_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable brake events with their slope-corrected deceleration.

    Events with a long duration, low speed, ABS active or a nearly empty trailer are excluded.
    """
    return kinematics_from_frames(*_read_inputs(Dataset(spark, data_dir)))


def brake_rolling_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's sliding windows of 200 brake events, used to fit the model.

    One row per window with its mean load, its retarder share and its last event's adjusted
    pressure.
    """
    return scoring.build_rolling_windows(
        scoring.number_events(brake_event_kinematics(spark, data_dir))
    )


def brake_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust regression of deceleration on pressure and load for each vehicle and window.

    A window in which pressure and load are collinear is `singular` and has no coefficients.
    """
    fits = scoring.fit_windows(
        scoring.number_events(brake_event_kinematics(spark, data_dir))
    )
    return fits.selectExpr(
        "vehicle_id",
        "window_no",
        "singular",
        "theta_1 AS theta_pressure",
        "theta_2 AS theta_load",
        "scale",
    )


def brake_performance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trailer's predicted deceleration at full pressure and maximum load, over time.

    Scores are computed from the raw frames and include a confidence interval of two standard
    errors.
    """
    store = Store.scratch(spark)
    jobs.score_frames(store, *_read_inputs(Dataset(spark, data_dir)))
    scores = jobs.score_table(store).read()
    return scores.drop(*scoring.LAST_EVENT_COLUMNS, *jobs.FLAG_COLUMNS, "score_day")


def brake_incremental_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each eligible trailer's latest score and the number of events needed for the next.

    Reflects the state after a backfill and an incremental run that fits only the new windows.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    events = materialize(
        kinematics_from_frames(*_read_inputs(data)).select(scoring.MODEL_INPUTS)
    )
    dated_events = events.withColumn("message_day", to_date("message_time"))
    for days in split_backfill_and_recent(SNAPSHOT_TIME):
        jobs.score_new_events(
            store, dated_events.filter(days.holds("message_day")), data.vehicles
        )
    return jobs.read_scoring_progress(store, data.vehicles)


def brake_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly brake health per trailer: minimum and mean performance, trend and latest score.

    Frames are scored in two batches in arrival order, so the second batch has to recompute the
    scores affected by its late-arriving events.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    frames, *scoring_inputs = _read_inputs(data)
    (median_id,) = frames.select(percentile_approx("frame_id", 0.5)).first()
    for batch_filter in (col("frame_id") <= median_id, col("frame_id") > median_id):
        jobs.store_events(store, frames.filter(batch_filter))
        jobs.score_stored_events(store, *scoring_inputs)
    return scoring.summarize_weekly_health(jobs.score_table(store).read())


def brake_score_load_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored brake score, flagged if a change in load settings has made it outdated.

    Flags from earlier runs are preserved; `newly_flagged` marks those set by this run.
    """
    data = Dataset(spark, data_dir)
    table = jobs.import_score_history(
        Store.scratch(spark), data.table("brake_score_history")
    )
    jobs.flag_stored_scores(table, data.vehicles, data.table("vehicle_versions"))
    return table.read().selectExpr(
        "score_id",
        "vehicle_id",
        "score_time",
        "performance",
        *jobs.FLAG_COLUMNS,
        "outdated AND NOT flagged AS newly_flagged",
    )
