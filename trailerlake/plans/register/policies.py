"""Resolve usage policies to the vehicles they apply to."""

from __future__ import annotations

from pyspark.sql import DataFrame

SPEED_RESTRICTION = 1


def resolve_speed_limits(policies: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's distinct speed limits.

    Policies are matched on `group_id`, or on `subgroup_id` if the policy has no group.
    """
    speed_limits = (
        policies.filter(f"restriction_type = {SPEED_RESTRICTION}")
        .filter("policy_deleted_at IS NULL AND group_deleted_at IS NULL")
        .selectExpr(
            "IF(group_id IS NULL, 'subgroup_id', 'group_id') AS level",
            "coalesce(group_id, subgroup_id) AS member_of",
            "limit_value AS speed_limit",
        )
        .distinct()
    )
    memberships = vehicles.unpivot(
        "vehicle_id", ["group_id", "subgroup_id"], "level", "member_of"
    )
    vehicle_limits = memberships.join(speed_limits, ["level", "member_of"])
    return vehicle_limits.select("vehicle_id", "speed_limit").distinct()
