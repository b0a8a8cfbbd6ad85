"""Segment each vehicle's timeline into trips.

A motion message starts a trip if none is active, and the first row matching an end rule ends it.
Trips are split at midnight, but a day's first row counts as a motion message if the previous row
belonged to a trip and is recent enough. This is called a carry-over.

Sequential processing would put a vehicle's entire history in one task, so the work is split into
three steps:

1. A trip's end depends only on its start, so window functions over each vehicle-day find the end
   of every candidate trip.
2. Non-overlapping trips are selected from the candidates, both with and without a carry-over.
3. Only these summaries, one row per vehicle-day, are windowed across days to determine which case
   applies.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from trailerlake.operators.intervals import tag_with_interval
from trailerlake.sources.positions import VEHICLE_DAY, timeline

TRIP = [*VEHICLE_DAY, "begin_time"]

# Transmission cause codes.
MOTION, UNMOTION, SAFETY = 4, 5, 11

STANDSTILL_SECONDS = 5 * 60
POWERED_SILENCE_SECONDS = 45 * 60
BATTERY_SILENCE_SECONDS = 15 * 60

# Input columns for the trip rules. A null power or CAN bus status is treated as off.
POWERED = "power_source IS TRUE AS powered"
BUS_LIVE = "can_activity <=> 2 AS bus_live"
RULE_INPUTS = ("cause", "vehicle_motion", "gnss_distance", POWERED, BUS_LIVE)


class EndRule(NamedTuple):
    """Ends a trip at the first row matching `on_row`, if its start row matches `if_start`."""

    end_cause: str
    on_row: str
    if_start: str = "true"


_COUPLED = "powered AND bus_live"
_UNCOUPLED = "NOT powered AND NOT bus_live"

# Listed in priority order: if a row matches several rules, the first sets the end cause.
END_RULES = (
    EndRule("UNMOTION", "settled_unmotion > last_motion"),
    EndRule("GNSS DISTANCE TO ZERO", "gnss_distance > 0 AND next_gnss < gnss_distance"),
    EndRule("LOSS OF MESSAGES", "silence IS NULL"),
    EndRule("LACK OF MESSAGES", f"silence >= {POWERED_SILENCE_SECONDS}", "powered"),
    EndRule("LACK OF MESSAGES", f"silence >= {BATTERY_SILENCE_SECONDS}", "NOT powered"),
    EndRule("TRANSPORT MODE CHANGE", "vehicle_motion = 4", "vehicle_motion IN (3, 5)"),
    EndRule("SAFETY MESSAGE", f"cause = {SAFETY} AND NOT may_start"),
    EndRule("EBS(CAN_ACTIVITY)/POWERSOURCE", _UNCOUPLED, _COUPLED),
    EndRule("EBS(CAN_ACTIVITY)/POWERSOURCE", _COUPLED, _UNCOUPLED),
)

_INTRADAY_WINDOW = "PARTITION BY vehicle_id, day ORDER BY second"
_CROSS_DAY_WINDOW = "PARTITION BY vehicle_id ORDER BY day"


def find_trips(positions: DataFrame) -> DataFrame:
    """Return one row per trip with its `day`, start and end time, end cause and position count."""
    return explode_trips(build_trip_days(timeline(positions, *RULE_INPUTS)))


def build_trip_days(
    rows: DataFrame, last_positions: DataFrame | None = None
) -> DataFrame:
    """Build one row per vehicle-day with its trips, `last_time`, `carried_in` and `ends_in_trip`.

    `rows` is a timeline that includes `RULE_INPUTS`. `last_positions` is the state saved by the
    run preceding the timeline's first day.
    """
    return with_carry_overs(plan_days(rows), last_positions)


def explode_trips(days: DataFrame) -> DataFrame:
    """Explode the output of `build_trip_days` into one row per trip."""
    return days.selectExpr(*VEHICLE_DAY, "inline(IF(carried_in, if_carried, if_fresh))")


def tag_with_trips(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the matching trip's columns to each timeline row, or nulls for rows outside a trip."""
    return tag_with_interval(
        rows, trips, VEHICLE_DAY, "position_time", "begin_time", "end_time"
    )


def tagged_timeline(positions: DataFrame, *inputs: str) -> DataFrame:
    """Build a timeline with the given `inputs` and tag each row with its trip."""
    return tag_with_trips(timeline(positions, *inputs), find_trips(positions))


def filter_trip_rows(tagged_df: DataFrame) -> DataFrame:
    """Filter a tagged timeline to rows that belong to a trip."""
    return tagged_df.filter("begin_time IS NOT NULL")


def plan_days(rows: DataFrame) -> DataFrame:
    """Compute each vehicle-day's trips without (`if_fresh`) and with (`if_carried`) a carry-over.

    `rows` is a timeline that includes `RULE_INPUTS`. A carry-over applies if the previous day
    ended in a trip and its last position is later than this day's `carry_after`.
    """
    preceding_window = (
        f"{_INTRADAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    # Cluster overlapping candidates; the selection within one cluster doesn't affect later ones.
    clusters = (
        _find_candidate_trips(rows)
        .selectExpr(
            "*",
            f"trip.begin_time > max(trip.end_time) OVER ({preceding_window}) AS clear",
        )
        .selectExpr("*", f"count_if(clear) OVER ({_INTRADAY_WINDOW}) AS cluster")
        .groupBy(*VEHICLE_DAY, "cluster")
        .agg(
            expr(
                _select_non_overlapping_trips(f"IF(cause = {MOTION}, trip, NULL)")
            ).alias("if_fresh"),
            expr(_select_non_overlapping_trips("trip")).alias("if_carried"),
            expr("max(carry_after) AS carry_after"),
            expr("max(last_time) AS last_time"),
        )
    )
    return clusters.groupBy(VEHICLE_DAY).agg(
        expr("flatten(collect_list(if_fresh)) AS if_fresh"),
        expr("flatten(collect_list(if_carried)) AS if_carried"),
        expr("max(carry_after) AS carry_after"),
        expr("max(last_time) AS last_time"),
    )


def with_carry_overs(
    daily_candidates: DataFrame, last_positions: DataFrame | None = None
) -> DataFrame:
    """Add the `carried_in` and `ends_in_trip` flags to the output of `plan_days`.

    A day starts a new dependency chain if its end state is the same with or without a carry-over,
    or if the gap since the previous day is too long for one. Any other day either propagates the
    previous day's `ends_in_trip` (if it ends outside a trip without a carry-over) or inverts it.
    The flag is therefore the parity of a running count within the chain.
    """
    vehicle_days = daily_candidates.selectExpr(
        "*",
        "array_contains(if_fresh.end_time, last_time) AS fresh_ends_in_trip",
        "array_contains(if_carried.end_time, last_time) AS carried_ends_in_trip",
    )
    if last_positions is not None:
        previous_state = last_positions.selectExpr(
            "vehicle_id",
            "state_day AS day",
            "last_time",
            "stop_move = 1 AS fresh_ends_in_trip",
        )
        vehicle_days = vehicle_days.unionByName(
            previous_state, allowMissingColumns=True
        )

    starts_chain = (
        "(in_reach AND fresh_ends_in_trip != carried_ends_in_trip) IS NOT TRUE"
    )
    chain_window = "PARTITION BY vehicle_id, chain ORDER BY day"
    parity = f"count_if(fresh_ends_in_trip) OVER ({chain_window}) % 2"
    return (
        vehicle_days.selectExpr(
            "*", f"lag(last_time) OVER ({_CROSS_DAY_WINDOW}) > carry_after AS in_reach"
        )
        .selectExpr(
            "*", f"count_if({starts_chain}) OVER ({_CROSS_DAY_WINDOW}) AS chain"
        )
        .selectExpr("*", f"{parity} = 1 AS ends_in_trip")
        .selectExpr(
            "*", f"lag(ends_in_trip) OVER ({_CROSS_DAY_WINDOW}) AS follows_trip"
        )
        .filter("if_fresh IS NOT NULL")
        .selectExpr(
            *daily_candidates.columns,
            "(in_reach AND follows_trip) IS TRUE AS carried_in",
            "ends_in_trip",
        )
    )


def closing_state(days: DataFrame) -> DataFrame:
    """Return each vehicle's latest end-of-day state, used as `last_positions` for later days."""
    return days.groupBy("vehicle_id").agg(
        expr("max(day) AS state_day"),
        expr("max(last_time) AS last_time"),
        expr("int(max_by(ends_in_trip, day)) AS stop_move"),
    )


def _find_candidate_trips(rows: DataFrame) -> DataFrame:
    """Compute the candidate `trip` starting at each motion message and each day's first row."""
    # With a descending sort, an expanding frame covers the current row and the rest of the day.
    lookahead_window = f"{_INTRADAY_WINDOW} DESC ROWS UNBOUNDED PRECEDING"

    def build_end_expr(priority: int, rule: EndRule) -> str:
        match_expr = f"IF({rule.on_row}, struct(row_no, {priority} AS priority, position_time), NULL)"
        return f"IF({rule.if_start}, last({match_expr}) IGNORE NULLS OVER ({lookahead_window}), NULL)"

    end_exprs = ", ".join(
        build_end_expr(priority, rule) for priority, rule in enumerate(END_RULES)
    )
    end_causes = ", ".join(f"'{rule.end_cause}'" for rule in END_RULES)
    trip_expr = f"""struct(
        position_time AS begin_time,
        ending.position_time AS end_time,
        get(array({end_causes}), ending.priority) AS end_cause,
        bigint(ending.row_no - row_no + 1) AS position_count)"""
    timeout_seconds = (
        f"IF(powered, {POWERED_SILENCE_SECONDS}, {BATTERY_SILENCE_SECONDS})"
    )
    return (
        _with_end_rule_context(rows)
        .selectExpr(
            "*",
            f"least({end_exprs}) AS ending",
            f"first(position_time) OVER ({lookahead_window}) AS last_time",
        )
        .filter("may_start")
        .selectExpr(
            *VEHICLE_DAY,
            "second",
            "cause",
            "last_time",
            f"IF(row_no = 1, timestamp_seconds(second - {timeout_seconds}), NULL) AS carry_after",
            f"{trip_expr} AS trip",
        )
    )


def _with_end_rule_context(rows: DataFrame) -> DataFrame:
    """Add the window-derived columns that the end rules depend on."""
    standstill_window = f"{_INTRADAY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND {STANDSTILL_SECONDS} PRECEDING"
    context_df = rows.selectExpr(
        "*", "unix_seconds(position_time) AS second"
    ).selectExpr(
        "*",
        f"row_number() OVER ({_INTRADAY_WINDOW}) AS row_no",
        f"lead(second) OVER ({_INTRADAY_WINDOW}) - second AS silence",
        f"lead(gnss_distance) OVER ({_INTRADAY_WINDOW}) AS next_gnss",
        f"min(second) OVER ({_INTRADAY_WINDOW}) AS first_second",
        f"max(IF(cause = {MOTION}, second, NULL)) OVER ({_INTRADAY_WINDOW}) AS sent_motion",
        f"max(IF(cause = {UNMOTION}, second, NULL)) OVER ({standstill_window}) AS settled_unmotion",
    )
    # It is always safe to treat the first row as a motion message: if it isn't one, the rows before
    # the first actual motion message are outside any trip, so no end rule applies to them.
    return context_df.selectExpr(
        "*",
        f"row_no = 1 OR cause = {MOTION} AS may_start",
        "coalesce(sent_motion, first_second) AS last_motion",
    )


def _select_non_overlapping_trips(candidate_expr: str) -> str:
    """Build a SQL aggregate that greedily selects non-overlapping trips in start time order."""
    sorted_candidates = f"sort_array(collect_list({candidate_expr}))"
    empty_array = f"slice({sorted_candidates}, 1, 0)"
    overlaps_previous = "try_element_at(picked, -1).end_time >= next.begin_time"
    merge_lambda = f"(picked, next) -> IF({overlaps_previous}, picked, concat(picked, array(next)))"
    return f"aggregate({sorted_candidates}, {empty_array}, {merge_lambda})"
