"""Helpers for the nested arrays in a transmission. Null arrays are treated as empty."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    expr,
    lit,
    size,
    struct,
    when,
)

# A Column, a SQL expression, or None for a null string literal.
Value = Column | str | None


def first_payload(payload_type: str, field: str) -> str:
    """Build SQL for a field of the first `tpm`, `ebs`, `wsn` or `reefer` payload (null if absent).

    Selecting the field before indexing the array enables nested column pruning in Parquet.
    """
    return f"get(payload_{payload_type}.content.`{field}`, 0)"


def first_payload_array(payload_type: str, field: str) -> Column:
    """Return a possibly empty array field of the first payload, or null if there is no payload."""
    has_payload = f"size(payload_{payload_type}.content.`{field}`) > 0"
    return expr(
        f"IF({has_payload}, coalesce({first_payload(payload_type, field)}, array()), NULL)"
    )


def null_if_empty(array: Column) -> Column:
    """Replace an empty array with null."""
    return when(size(array) > 0, array)


def empty_if_null(array: Column) -> Column:
    """Replace null with an empty array."""
    return coalesce(array, F.array())


def length(array: Column | str) -> Column:
    """Return the array size, or 0 for null."""
    return coalesce(array_size(array), lit(0))


def alias_columns(values: Mapping[str, Value]) -> list[Column]:
    """Convert each value to a column aliased to its key."""
    return [
        (
            value.alias(name)
            if isinstance(value, Column)
            else expr(f"{value or 'string(NULL)'} AS {name}")
        )
        for name, value in values.items()
    ]


def make_struct(**fields: Value) -> Column:
    """Build a struct with the given field names."""
    return struct(*alias_columns(fields))


def project_fields(
    array: Column | str, *field_names: str, **aliases: str | None
) -> Column:
    """Project each struct in an array to `field_names`, followed by the `new=old` aliases.

    `new=None` adds a string field that is always null.
    """
    field_mapping = {**{name: name for name in field_names}, **aliases}
    fields = ", ".join(
        f"entry.{old} AS {new}" if old else f"string(NULL) AS {new}"
        for new, old in field_mapping.items()
    )
    return call_function("transform", array, expr(f"entry -> struct({fields})"))


def nulls_last_key(*values: Column) -> Column:
    """Build a composite sort key that orders by each value in turn, with nulls last."""
    parts = [part for value in values for part in (value.isNull(), value)]
    return struct(*(part.alias(f"key_{index}") for index, part in enumerate(parts)))
