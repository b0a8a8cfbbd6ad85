"""Kafka sources and sinks. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json

from trailerlake.operators.parsing import parse_json_column

MAX_TOPIC_PARTITIONS = 10_000

# Maps column names to keys in a binary frame's JSON envelope.
FRAME_KEYS = {
    "software_version": "SoftwareVersion",
    "unit_identifier": "UnitIdentifier",
    "session_key": "SessionKey",
    "payload": "Payload",
    "protocol_version": "ProtocolVersion",
    "reception_date_time": "ReceptionDateTime",
}


class Kafka:
    """A Kafka client. `options`, such as security settings, are passed to Spark's connector."""

    def __init__(
        self, spark: SparkSession, bootstrap_servers: str, **options: str
    ) -> None:
        self._spark = spark
        self._options = {"kafka.bootstrap.servers": bootstrap_servers, **options}

    def messages(self, topic: str, start: str = "latest") -> DataFrame:
        """Stream a topic's messages. `start` sets the starting offsets if no checkpoint exists."""
        reader = self._spark.readStream.format("kafka").options(**self._options)
        return as_messages(reader.load(subscribe=topic, startingOffsets=start))

    def frames(self, topic: str) -> DataFrame:
        """Stream binary frames from the earliest offset, since scoring needs history."""
        return as_frames(self.messages(topic, start="earliest"))

    def publish(self, df: DataFrame, topic: str, key: str) -> None:
        """Publish each row as a JSON message, at least once: task retries may send duplicates."""
        as_records(df, key).write.format("kafka").options(**self._options).save(
            topic=topic
        )


def as_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to `message_id`, `received_at` and `body` columns.

    The ID preserves order within a partition, and so per vehicle if the topic is keyed by vehicle.
    """
    error_expr = (
        f"raise_error('Message ids allow for {MAX_TOPIC_PARTITIONS} topic partitions.')"
    )
    partition_expr = (
        f"IF(`partition` < {MAX_TOPIC_PARTITIONS}, `partition`, {error_expr})"
    )
    return records.selectExpr(
        f"`offset` * {MAX_TOPIC_PARTITIONS} + {partition_expr} AS message_id",
        "`timestamp` AS received_at",
        "make_valid_utf8(string(value)) AS body",
    )


def as_frames(messages: DataFrame) -> DataFrame:
    """Parse JSON envelopes into frame columns. A malformed envelope yields null fields."""
    schema = ", ".join(f"{key} string" for key in FRAME_KEYS.values())
    return parse_json_column(messages, "body", schema, "envelope").selectExpr(
        "message_id AS frame_id",
        *(f"envelope.{key} AS {name}" for name, key in FRAME_KEYS.items()),
    )


def as_records(df: DataFrame, key: str) -> DataFrame:
    """Serialize rows as Kafka records with a string `key` and a JSON `value`."""
    return df.select(
        col(key).cast("string").alias("key"), to_json(struct("*")).alias("value")
    )
