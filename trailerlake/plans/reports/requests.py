"""Validate partner report requests, resolve their time ranges and join rows to them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, to_date, when

from trailerlake.operators.intervals import join_ranges
from trailerlake.periods import VALID_DATE_RANGE

# Request statuses and report types.
REQUESTED = "REQUESTED"
IN_PROCESS = "IN_PROCESS"
DONE = "DONE"
FAILED = "ERRO"
REPORT_TYPES = ("INDEX", "MONITORING", "STATUS", "INTERVENTION", "ALERT")
INVALID_TYPE_MESSAGE = "Invalid Report Type"

# How long to wait for late-arriving positions and trips before processing a range.
POSITION_LATE_DATA_DELAY = timedelta(hours=6)
TRIP_LATE_DATA_DELAY = timedelta(hours=150)
# Default range lengths for requests without an end time.
MONITORING_SPAN = timedelta(hours=2)
DEFAULT_SPAN = timedelta(hours=6)


def resolve_requests(requests: DataFrame, now: datetime) -> DataFrame:
    """Validate each request's type and resolve its end time. Too-recent ranges become empty."""
    start, end = col("date_from"), col("date_to")
    report_type = col("report_type")
    is_open_ended_monitoring = (report_type == "MONITORING") & end.isNull()
    resolved_to = (
        when(is_open_ended_monitoring & (start > now - POSITION_LATE_DATA_DELAY), start)
        .when(is_open_ended_monitoring, start + lit(MONITORING_SPAN))
        .when((report_type == "STATUS") & (start > now - TRIP_LATE_DATA_DELAY), start)
        .when(
            end.isNull() & (start < now - POSITION_LATE_DATA_DELAY),
            start + lit(DEFAULT_SPAN),
        )
        .otherwise(end)
    )
    is_valid_type = report_type.isin(*REPORT_TYPES)
    return requests.select(
        "request_id",
        "report_type",
        "date_from",
        resolved_to.alias("resolved_to"),
        when(is_valid_type, IN_PROCESS).otherwise(FAILED).alias("new_status"),
        when(is_valid_type, None)
        .otherwise(INVALID_TYPE_MESSAGE)
        .alias("failure_message"),
    )


def get_request_ranges(requests: DataFrame, now: datetime) -> DataFrame:
    """Select the request columns that reports use, defaulting a null `date_to` to `now`."""
    date_to = coalesce("date_to", lit(now)).alias("date_to")
    return requests.select(
        "request_id", "report_type", "partner_id", "date_from", date_to, "full_request"
    )


def get_partner_days(requests: DataFrame) -> DataFrame:
    """Return one row per partner and requested calendar `day`; only these days are read."""
    first_day, last_day = (
        VALID_DATE_RANGE.clamp(to_date(bound)) for bound in ("date_from", "date_to")
    )
    days = explode(sequence(first_day, last_day)).alias("day")
    return requests.filter("date_from < date_to").select("partner_id", days).distinct()


def join_to_requests(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Range-join each row to its partner's requests whose range contains its `reported_time`."""
    return join_ranges(
        df, requests, ["partner_id"], "reported_time", "date_from", "date_to"
    )
