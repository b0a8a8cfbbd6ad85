"""Ordered first/last aggregates that support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def first_non_null(value: str, order_by: str) -> Column:
    """Return the non-null `value` with the smallest `order_by`."""
    return expr(f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))")


def last_non_null(value: str, order_by: str) -> Column:
    """Return the non-null `value` with the largest `order_by`."""
    return expr(f"max_by({value}, IF({value} IS NULL, NULL, {order_by}))")
