"""Exact integer rounding and hexadecimal conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    conv,
    lit,
    lower,
    lpad,
    substring,
    when,
)


def divide_half_up(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding half away from zero. `divisor` must be positive."""
    divisor = lit(divisor)
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def hex_text(number: Column) -> Column:
    """Format a number as lowercase hex with at least two digits; return null if negative."""
    digits = lower(F.hex(number))
    return when(number > 15, digits).when(number >= 0, lpad(digits, 2, "0"))


def from_hex(digits: Column) -> Column:
    """Parse a big-endian hex string as an unsigned integer."""
    return conv(digits, 16, 10).cast("bigint")


def from_little_endian_hex(digits: Column, num_bytes: int) -> Column:
    """Parse `num_bytes` bytes of a little-endian hex string as an unsigned integer."""
    hex_bytes = [substring(digits, 2 * i + 1, 2) for i in reversed(range(num_bytes))]
    return from_hex(concat(*hex_bytes))
