"""Decoding of the JSON messages sent by trailer units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from trailerlake.operators.parsing import parse_json_column
from trailerlake.sources.positions import IS_VALID_POSITION
from trailerlake.sources.schemas import message_schema, transmission_schema


def decode_transmissions(messages: DataFrame, *payloads: str) -> DataFrame:
    """Parse the transmission in `body` into columns and add a `readable` flag.

    Only the named payload arrays are decoded; the parser skips the others. A body is
    readable if it is a complete JSON object with a vehicle ID and a valid timestamp.
    """
    parsed = parse_json_column(messages, "body", message_schema(*payloads), "message")
    lowercase_schema = f"struct<{transmission_schema(*payloads)}>"
    fields = col("message.summaryDevice.jsonData").cast(lowercase_schema)
    return (
        parsed.withColumn("message", fields)
        .select(*messages.columns, "message.*")
        .selectExpr("*", f"({IS_VALID_POSITION}) IS TRUE AS readable")
    )
