"""Tire, cargo probe and coupled asset readings during trips.

The functions take a trip-tagged timeline that contains the `SENSOR_INPUTS`.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode_outer,
    expr,
    get,
    isnotnull,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from trailerlake.execution import snapshot
from trailerlake.functions.aggregates import first_non_null, last_non_null
from trailerlake.functions.lists import first_payload, nulls_last_key
from trailerlake.functions.numbers import hex_text
from trailerlake.functions.tires import tire_position
from trailerlake.operators.ranking import top_n_per_key
from trailerlake.plans.tires.readings import valid_slots
from trailerlake.plans.trips.episodes import with_episodes
from trailerlake.plans.trips.segments import TRIP, filter_trip_rows
from trailerlake.plans.trips.summaries import (
    BRAKE_COUNTS,
    COUNTER_INPUTS,
    aggregate_by_trip,
)

TIRE_SETTINGS = (
    "nominal_pressure",
    "low_pressure_warning_thr",
    "low_pressure_alert_thr",
    "high_temperature_thr",
)

PROBE_INPUT = "payload_wsn.content.tes AS probe_lists"
SENSOR_INPUTS = ("payload_tpm", PROBE_INPUT, "payload_wsn.content.vid AS asset_lists")

_AXLE_LOADS = {
    "axle_load": "axle_load_sum_mean",
    "axle_load_min": "axle_load_sum_min",
    "axle_load_max": "axle_load_sum_max",
}
_POWER_VALUES = (
    "power_source",
    "can_activity",
    "battery_voltage",
    "battery_charge_level",
)
DETAIL_INPUTS = (
    *SENSOR_INPUTS,
    *COUNTER_INPUTS,
    *(
        f"zeroifnull({first_payload('ebs', source)}) AS {name}"
        for name, source in _AXLE_LOADS.items()
    ),
    *_POWER_VALUES,
    "gnss_altitude",
)

# Approximate maximum number of trip positions that one task explodes into detail rows.
DETAIL_POSITIONS_PER_TASK = 100_000
_DETAIL_ORDER = ("day", "vehicle_id", "position_time")

# Pack time of day, payload index and slot index into one number to keep aggregations hash-based.
_READ_ORDER = (
    "shiftleft(unix_seconds(position_time) % 86400, 44) + shiftleft(bigint(payload_no), 22)"
    " + slot_no AS read_order"
)


def with_detail_inputs(
    tagged_timeline: DataFrame, positions: DataFrame, trip_position_count: int = 0
) -> DataFrame:
    """Join the trip rows of any tagged timeline to the `DETAIL_INPUTS` of their source positions.

    Sensor arrays make up most of a position's size. Joining them late shuffles them only once,
    rather than at every step that builds and tags the timeline. Tasks are sized from
    `trip_position_count`, and a hash join drops non-trip positions before the only sort so that
    it fits in memory.
    """
    join_keys = [*_DETAIL_ORDER, "_task"]
    trip_rows = filter_trip_rows(tagged_timeline).select(
        *TRIP, "end_time", "position_time"
    )
    detail_inputs = positions.selectExpr(*_DETAIL_ORDER, "ingest_id", *DETAIL_INPUTS)
    repartition = _build_detail_partitioner(trip_rows, trip_position_count)
    joined = repartition(detail_inputs).join(
        repartition(trip_rows).hint("shuffle_hash"), join_keys
    )
    return top_n_per_key(joined, join_keys, ["ingest_id"]).drop("ingest_id", "_task")


def build_sensor_details(
    tagged_timeline: DataFrame,
    trip_position_count: int,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Return every combination of tire slot, cargo probe and asset slot for each trip position.

    The `DETAIL_INPUTS` come from `positions` if given; otherwise `tagged_timeline` must have them.
    Each position explodes into about 144 rows. The explode runs last, after the input is evenly
    partitioned and sorted for writing, so the exploded rows are never shuffled.
    """
    if positions is None:
        repartition = _build_detail_partitioner(
            filter_trip_rows(tagged_timeline), trip_position_count
        )
        trip_rows = repartition(filter_trip_rows(tagged_timeline))
    else:
        trip_rows = with_detail_inputs(tagged_timeline, positions, trip_position_count)
    return (
        trip_rows.sortWithinPartitions(*_DETAIL_ORDER)
        .withColumn("tpm", explode_outer("payload_tpm.content"))
        .withColumn("slot", explode_outer("tpm.sensors"))
        .withColumn("wsn", explode_outer(arrays_zip("probe_lists", "asset_lists")))
        .withColumn("probe", explode_outer("wsn.probe_lists"))
        .withColumn("asset", explode_outer("wsn.asset_lists"))
        .selectExpr(
            *TRIP,
            "end_time",
            "position_time",
            "tpm.device_serial",
            "tpm.device_position",
            *(f"tpm.{name}" for name in TIRE_SETTINGS),
            "slot.index AS sensor_index",
            "slot.identifier AS sensor_id",
            "slot.status AS sensor_status",
            "slot.pressure",
            "slot.temperature",
            "slot.alert_battery",
            "slot.com",
            "slot.conf",
            "probe.index AS probe_index",
            "probe.temperature AS probe_temperature",
            "probe.battery_status AS probe_battery",
            "asset.index AS asset_index",
            "asset.id AS asset_id",
            "asset.tag AS asset_tag",
            "asset.battery_status AS asset_battery",
            *_AXLE_LOADS,
            *BRAKE_COUNTS.values(),
            *_POWER_VALUES,
            "gnss_altitude AS altitude",
        )
    )


def extract_cargo_temperatures(tagged_timeline: DataFrame) -> DataFrame:
    """Return the distinct probe readings per trip position, or a null reading if it has none."""
    return (
        filter_trip_rows(with_episodes(tagged_timeline))
        .withColumn("probes", explode_outer("probe_lists"))
        .withColumn("probe", explode_outer("probes"))
        .selectExpr(
            "vehicle_id",
            "position_time",
            "day AS trip_day",
            "episode",
            "probe.index AS probe_index",
            "probe.temperature",
            "probe.battery_status",
        )
        .distinct()
    )


def summarize_tires(tagged_timeline: DataFrame) -> DataFrame:
    """Compute the first, last, min and max readings per trip, tire slot and sensor."""
    slots = valid_slots(
        filter_trip_rows(tagged_timeline).select(*TRIP, "position_time", "payload_tpm")
    )
    aggregates = {}
    for measure in ("pressure", "temperature"):
        aggregates[f"first_{measure}"] = first_non_null(measure, "read_order")
        aggregates[f"last_{measure}"] = last_non_null(measure, "read_order")
        aggregates[f"min_{measure}"] = F.min(measure)
        aggregates[f"max_{measure}"] = F.max(measure)
    last_value_cols = (*TIRE_SETTINGS, "alert_battery", "conf")
    return aggregate_by_trip(
        slots.filter("device_serial IS NOT NULL").selectExpr("*", _READ_ORDER),
        "device_serial",
        "device_position",
        "sensor_id",
        "sensor_index",
        tire_position=tire_position(col("device_position"), col("sensor_index")),
        **aggregates,
        **{name: last_non_null(name, "read_order") for name in last_value_cols},
    )


def summarize_probes(tagged_timeline: DataFrame, min_temperature: int = 0) -> DataFrame:
    """Compute the first, min and max reading above `min_temperature` per trip and cargo probe."""
    probes = _explode_wireless_entries(
        tagged_timeline, "probe_lists"
    ).withColumnRenamed("index", "probe_index")
    return aggregate_by_trip(
        probes.filter(col("temperature") > min_temperature),
        "probe_index",
        first_temperature=min_by("temperature", "read_order"),
        min_temperature=F.min("temperature"),
        max_temperature=F.max("temperature"),
    )


def summarize_assets(tagged_timeline: DataFrame) -> DataFrame:
    """Return the last tag and battery status of each truck or asset per trip and slot."""
    assets = _explode_wireless_entries(tagged_timeline, "asset_lists").filter("id > 0")
    return aggregate_by_trip(
        assets.withColumnsRenamed({"index": "asset_index", "id": "asset_id"}),
        "asset_index",
        "asset_id",
        tag=last_non_null("tag", "read_order"),
        battery_status=last_non_null("battery_status", "read_order"),
    )


def with_sensor_lists(trips: DataFrame, tagged_timeline: DataFrame) -> DataFrame:
    """Add `tires`, `receivers`, `probes` and `assets` arrays to each trip, each null if empty.

    A sensor or asset seen in several slots is deduplicated, keeping the first in sort order.
    """
    tires = summarize_tires(tagged_timeline).withColumns(
        {
            "sensor": hex_text(col("sensor_id")),
            "receiver": hex_text(col("device_serial")),
        }
    )
    probes = summarize_probes(tagged_timeline)
    assets = summarize_assets(tagged_timeline).withColumns(
        {"slot": col("asset_index") + 1, "asset": hex_text(col("asset_id"))}
    )
    receiver = when(isnotnull("receiver"), struct("receiver", "high_temperature_thr"))
    tire_order = ("sensor_id", "device_serial", "device_position", "sensor_index")
    sensor_list_dfs = (
        _collect_distinct_entries(
            tires,
            tires=_sortable_entry(_non_key_struct(tires), *tire_order),
            receivers=_sortable_entry(
                receiver, "device_serial", "-bigint(high_temperature_thr)"
            ),
        ),
        _collect_distinct_entries(
            probes, probes=_sortable_entry(_non_key_struct(probes), "probe_index")
        ),
        _collect_distinct_entries(
            assets,
            assets=_sortable_entry(_non_key_struct(assets), "asset_id", "asset_index"),
        ),
    )
    for sensor_list_df in sensor_list_dfs:
        trips = trips.join(sensor_list_df, TRIP, "left")
    return trips


def _build_detail_partitioner(
    trip_rows: DataFrame, trip_position_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that repartitions rows by a `_task` ID derived from vehicle and second.

    Spark would size tasks by the small pre-explode input, so the task count is derived from
    `trip_position_count` and rounded up to a multiple of the core count to keep all cores busy.
    Each day gets a contiguous range of offsets, one per trip row, and the total range is split
    evenly, so each task writes to only a few days. Unlike sampled range partitioning, this gives
    both sides of a join the same boundaries.
    """
    num_cores = trip_rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = num_cores * max(
        math.ceil(trip_position_count / (num_cores * DETAIL_POSITIONS_PER_TASK)), 1
    )
    # Small enough to broadcast: one row per day, and unit clocks span fewer than 50,000 days.
    day_offsets = trip_rows.groupBy("day").agg(
        expr("count(*) AS _places"),
        expr("sum(count(*)) OVER (ORDER BY day) - count(*) AS _first_place"),
        expr("sum(count(*)) OVER () AS _all_places"),
    )
    broadcast_offsets = broadcast(snapshot(day_offsets))
    # A vehicle's offset advances every second, which spreads even the busiest vehicle evenly.
    offset_expr = (
        "_first_place + pmod(hash(vehicle_id) + unix_seconds(position_time), _places)"
    )
    task_expr = f"int(({offset_expr}) * {num_tasks} DIV _all_places) AS _task"

    def repartition(df: DataFrame) -> DataFrame:
        with_task_id = df.join(broadcast_offsets, "day").selectExpr(
            *df.columns, task_expr
        )
        return with_task_id.repartitionById(num_tasks, "_task")

    return repartition


def _explode_wireless_entries(tagged_timeline: DataFrame, array_col: str) -> DataFrame:
    return (
        filter_trip_rows(tagged_timeline)
        .selectExpr("*", f"posexplode({array_col}) AS (payload_no, entries)")
        .selectExpr("*", "posexplode(entries) AS (slot_no, entry)")
        .selectExpr(*TRIP, _READ_ORDER, "entry.*")
    )


def _non_key_struct(summary: DataFrame) -> Column:
    return struct(*(name for name in summary.columns if name not in TRIP))


def _sortable_entry(element: Column, id_col: str, *tiebreakers: str) -> Column:
    """Wrap an array element in a struct that sorts by `id_col`, then by `tiebreakers`."""
    sort_key = nulls_last_key(*map(expr, (id_col, *tiebreakers)))
    wrapped = struct(
        sort_key.alias("order"), col(id_col).alias("id"), element.alias("element")
    )
    return when(element.isNotNull(), wrapped)


def _collect_distinct_entries(summary: DataFrame, **entries: Column) -> DataFrame:
    """Collect each `_sortable_entry` column into a sorted array per trip, deduplicated by ID."""

    def deduplicate_by_id(sorted_entries: Column) -> Column:
        def is_first_for_id(entry: Column, index: Column) -> Column:
            return (index == 0) | ~entry["id"].eqNullSafe(
                get(sorted_entries, index - 1)["id"]
            )

        return when(
            size(sorted_entries) > 0,
            F.filter(sorted_entries, is_first_for_id)["element"],
        )

    collected = {
        name: sort_array(collect_list(entry)) for name, entry in entries.items()
    }
    return aggregate_by_trip(summary, **collected).withColumns(
        {name: deduplicate_by_id(col(name)) for name in entries}
    )
