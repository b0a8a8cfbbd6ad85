"""Store live tire readings and their daily extremes, and publish messages for alerting."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, sort_array, to_date, transform

from trailerlake.execution import cached
from trailerlake.functions.lists import nulls_last_key, make_struct
from trailerlake.functions.tires import is_valid_slot, tire_position
from trailerlake.plans.tires.readings import readings, explode_tire_payloads
from trailerlake.sources.merges import upsert_earliest
from trailerlake.sources.tables import PartitionedTable, Store, VersionedTable
from trailerlake.streaming.routing import TRAILER, get_routed_positions

READING_KEY = ["vehicle_id", "position_time", "sensor_id"]
MESSAGE_KEY = ["message_id", "payload_no"]


def detail_table(store: Store) -> VersionedTable:
    """Return the table of each sensor's first reading per vehicle and second."""
    return store.versioned("live_tire_details", "day")


def daily_extreme_table(store: Store) -> VersionedTable:
    """Return the table of minimum pressure and maximum temperature per vehicle and UTC day."""
    return store.versioned(
        "live_tire_days", "reading_day", fold=_aggregate_daily_extremes
    )


def message_folder(store: Store) -> PartitionedTable:
    """Return the JSON Lines table of published tire messages, with one partition per batch."""
    return store.partitioned("tire_messages", "first_message_id", "json")


def store_tire_details(store: Store, routed: DataFrame) -> None:
    """Insert a batch's new readings. A resent message adds only sensors that were missing."""
    details = readings(get_routed_positions(routed, TRAILER)).select(
        *READING_KEY,
        "message_id",
        "customer_id",
        "tire_position",
        "sensor_index",
        "pressure",
        "temperature",
        "alert_battery",
        "conf",
        "payload_no",
        "slot_no",
        "day",
    )
    upsert_earliest(
        detail_table(store), details, READING_KEY, "message_id", "payload_no", "slot_no"
    )


def store_daily_extremes(store: Store, routed: DataFrame) -> None:
    """Merge a batch's readings into the daily extremes by event date, with no late-data cutoff."""
    values = readings(get_routed_positions(routed, TRAILER)).selectExpr(
        "vehicle_id",
        "day AS reading_day",
        "customer_id",
        "pressure AS min_pressure",
        "temperature AS max_temperature",
        "message_id AS first_message_id",
    )
    daily_extreme_table(store).append(_aggregate_daily_extremes(values))


def _aggregate_daily_extremes(values: DataFrame) -> DataFrame:
    return values.groupBy("vehicle_id", "reading_day").agg(
        min_by("customer_id", "first_message_id").alias("customer_id"),
        F.min("min_pressure").alias("min_pressure"),
        F.max("max_temperature").alias("max_temperature"),
        F.min("first_message_id").alias("first_message_id"),
    )


def tire_messages(positions: DataFrame) -> DataFrame:
    """Build a message per tire payload with its valid sensors (hottest first) and their extremes."""

    def to_sortable_struct(slot: Column, array_index: Column) -> Column:
        sensor = make_struct(
            sensor_id=slot["identifier"],
            tire_position=tire_position(col("device_position"), slot["index"]),
            pressure=slot["pressure"],
            temperature=slot["temperature"],
            alert_battery=slot["alert_battery"],
        )
        temperature_sort_key = nulls_last_key(-slot["temperature"].cast("bigint"))
        return make_struct(heat=temperature_sort_key, place=array_index, sensor=sensor)

    sorted_sensors = sort_array(
        transform(F.filter("sensors", is_valid_slot), to_sortable_struct)
    )["sensor"]
    return (
        explode_tire_payloads(positions)
        .filter("device_serial > 0 AND size(sensors) > 0")
        .withColumn("sensors", sorted_sensors)
        .selectExpr(
            *MESSAGE_KEY,
            "vehicle_id",
            "customer_id",
            "position_time",
            "latitude",
            "longitude",
            "array_min(sensors.pressure) AS min_pressure",
            "array_max(sensors.temperature) AS max_temperature",
            "sensors",
        )
    )


def publish_tire_messages(
    store: Store, routed: DataFrame, send: Callable[[DataFrame], None] | None = None
) -> None:
    """Publish new tire messages through `send` if provided, otherwise to `message_folder`.

    Message keys are recorded after publishing. If the job stops in between, the batch is replayed:
    the folder write overwrites the same partition, while `send` receives the messages twice
    (at-least-once delivery).
    """
    published_table = store.versioned("published_tire_messages", "day")
    messages = tire_messages(get_routed_positions(routed, TRAILER))
    day = to_date("position_time").alias("day")
    if published_table.partitions():
        published_keys = published_table.read(
            published_table.partitions_of(messages.select(day))
        )
        messages = messages.join(published_keys, MESSAGE_KEY, "left_anti")
    with cached(messages):
        if send:
            send(messages)
        else:
            (first_message_id,) = messages.agg(F.min("message_id")).first()
            batch = messages.withColumn(
                "first_message_id", lit(first_message_id).cast("bigint")
            )
            message_folder(store).write_partitions(batch, arranged=True)
        published_table.append(messages.select(*MESSAGE_KEY, day))
