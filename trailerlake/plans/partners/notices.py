"""Parse delivery notices and track the latest delivered position time per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from trailerlake.functions.text import parse_iso_seconds
from trailerlake.operators.parsing import parse_json_column

NOTICE_SCHEMA = "ROName string, EvtDateTime string"
VALID_NOTICE_CONDITION = "device_name IS NOT NULL AND position_time IS NOT NULL"


def decode_notices(messages: DataFrame) -> DataFrame:
    """Parse the device name and timestamp from each message `body`; unparseable fields are null."""
    return parse_json_column(messages, "body", NOTICE_SCHEMA, "notice").select(
        "message_id",
        col("notice.ROName").alias("device_name"),
        parse_iso_seconds(col("notice.EvtDateTime")).alias("position_time"),
        col("received_at").alias("insert_time"),
        to_date("received_at").alias("insert_date"),
        "body",
    )


def notices(messages: DataFrame) -> DataFrame:
    """Return the parsed messages that have a device name and a valid timestamp."""
    return decode_notices(messages).filter(VALID_NOTICE_CONDITION).drop("body")


def last_delivered(
    new_notices: DataFrame, existing_times: DataFrame | None = None
) -> DataFrame:
    """Return each device's latest delivered position time from the notices and `existing_times`."""
    delivered_times = new_notices.selectExpr(
        "device_name", "position_time AS last_time"
    )
    if existing_times is not None:
        delivered_times = delivered_times.unionByName(existing_times)
    return delivered_times.groupBy("device_name").agg(
        F.max("last_time").alias("last_time")
    )
