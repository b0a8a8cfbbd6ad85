"""The report definition and the input data shared by reports and BI extracts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from trailerlake.execution import materialize, snapshot
from trailerlake.functions.lists import Value
from trailerlake.periods import DayRange, DaySet
from trailerlake.plans.partners.notices import last_delivered, notices
from trailerlake.plans.positions.facts import get_latest_firmware
from trailerlake.plans.register.vehicles import build_device_list, of_vehicles
from trailerlake.plans.reports.requests import get_partner_days
from trailerlake.plans.trips.jobs import ChainResults
from trailerlake.plans.trips.segments import tag_with_trips
from trailerlake.sources.dataset import Dataset
from trailerlake.sources.positions import VEHICLE_DAY, filter_by_event_days, timeline


@dataclass(frozen=True)
class Report:
    """Definition of a report type.

    Attributes:
        report_type: The type identifier used in requests.
        build: Builds the rows for all given requests, each with `request_id` and `reported_time`.
        overview: The columns used to display and count the report rows.
        layout: Returns the field mapping for one record of the output file.
        file_options: The output file format and write options.
        overview_repeats: Whether the overview can contain duplicates and must be deduplicated.
        empty_mark: The range bound used as the high-water mark when a request has no rows.
        rejects: Returns the input rows that cannot be reported, so they can be quarantined.
    """

    report_type: str
    build: Callable[[DataFrame, ReportData], DataFrame]
    overview: Sequence[str]
    layout: Callable[[], Mapping[str, Value]]
    file_options: Mapping[str, str]
    overview_repeats: bool = False
    empty_mark: str = "date_from"
    rejects: Callable[[DataFrame, ReportData], DataFrame] | None = None


def xml_write_options(root_tag: str, row_tag: str) -> dict[str, str]:
    """Return the write options for gzipped XML files, each a complete document."""
    return {
        "file_format": "xml",
        "rootTag": root_tag,
        "rowTag": row_tag,
        "indent": "",
        # Tag names are fixed by the layouts, so validating them for every row is redundant.
        "validateName": "false",
        "compression": "gzip",
    }


class ReportData:
    """Source tables and upstream job results used by reports.

    If the upstream jobs run on a schedule, pass their stored results so that a report reads only
    the days it covers. Any omitted input is derived from the source tables.
    """

    def __init__(
        self,
        source: Dataset,
        positions: DataFrame | None = None,
        delivered: DataFrame | None = None,
        firmware: DataFrame | None = None,
        chain: ChainResults | None = None,
    ) -> None:
        self.source = source
        self.positions = source.positions if positions is None else positions
        self._delivered = delivered
        self._firmware = self.positions if firmware is None else firmware
        self._chain = chain or ChainResults()
        self._devices: DataFrame | None = None
        self._making_devices = Lock()

    @property
    def devices(self) -> DataFrame:
        """The device list, with each device's delivery high-water mark in `delivered_until`.

        Computed once on first access and shared between reports.
        """
        with self._making_devices:
            if self._devices is None:
                delivered = self._delivered
                if delivered is None:
                    delivered = last_delivered(
                        notices(self.source.table("partner_messages"))
                    )
                high_water_marks = delivered.withColumnRenamed(
                    "last_time", "delivered_until"
                )
                devices = build_device_list(self.source.vehicles).join(
                    high_water_marks, "device_name", "left"
                )
                self._devices = snapshot(devices)
            return self._devices

    def total_metres(self, vehicles: DataFrame) -> DataFrame:
        """Return the current odometer totals of the given vehicles; others may be included."""
        odometer_state = self._chain.odometer(of_vehicles(self.positions, vehicles))
        return odometer_state.selectExpr(
            "vehicle_id", "total_odometer * 100 AS total_metres"
        )

    def releases(self, vehicles: DataFrame) -> DataFrame:
        """Return the latest firmware `release` for each given vehicle that has sent a position."""
        latest_firmware = get_latest_firmware(of_vehicles(self._firmware, vehicles))
        return latest_firmware.select("vehicle_id", "release")

    def tagged_timeline(
        self, scope: DataFrame, days: DayRange, *input_columns: str
    ) -> DataFrame:
        """Return the trip-tagged timeline for `days`, materialized for reuse across summaries.

        `scope` lists the vehicles or vehicle-days to include.
        """
        trips = _filter_to_scope(
            self._chain.trips(of_vehicles(self.positions, scope), days), scope
        )
        timeline_rows = timeline(
            _filter_to_scope(filter_by_event_days(self.positions, days), scope),
            *input_columns,
        )
        return materialize(tag_with_trips(timeline_rows, trips))

    def requested_vehicles(self, requests: DataFrame) -> DataFrame:
        """Return the vehicles of the requesting partners."""
        return self.source.vehicles.join(
            requests.select("partner_id"), "partner_id", "left_semi"
        )

    def requested_scope(self, requests: DataFrame) -> tuple[DataFrame, DayRange]:
        """Return the vehicle-days covered by the requests, and their distinct days."""
        partner_vehicles = self.source.vehicles.select("partner_id", "vehicle_id")
        scope = snapshot(
            partner_vehicles.join(get_partner_days(requests), "partner_id").select(
                VEHICLE_DAY
            )
        )
        return scope, DaySet.of(scope, "day")

    def requested_positions(self, requests: DataFrame) -> DataFrame:
        """Return the positions for the vehicle-days covered by the requests."""
        scope, days = self.requested_scope(requests)
        return _filter_to_scope(filter_by_event_days(self.positions, days), scope)

    def positions_spanning(self, df: DataFrame) -> DataFrame:
        """Return positions between the min and max `position_time` of each vehicle-day in `df`."""
        by_vehicle_day = df.groupBy("vehicle_id", to_date("position_time").alias("day"))
        time_ranges = snapshot(
            by_vehicle_day.agg(
                F.min("position_time").alias("since"),
                F.max("position_time").alias("until"),
            )
        )
        candidates = filter_by_event_days(
            self.positions, DaySet.of(time_ranges, "day")
        ).join(time_ranges, VEHICLE_DAY)
        return candidates.filter("position_time BETWEEN since AND until").drop(
            "since", "until"
        )


def _filter_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    join_keys = [name for name in VEHICLE_DAY if name in scope.columns]
    return df.join(scope.select(join_keys), join_keys, "left_semi")


def filter_undelivered(
    df: DataFrame, devices: DataFrame, time_column: str
) -> DataFrame:
    """Join rows to their vehicle's devices, dropping those at or before `delivered_until`."""
    return (
        df.join(devices.drop("customer_id"), "vehicle_id")
        .filter(f"({time_column} <= delivered_until) IS NOT TRUE")
        .selectExpr("*", f"{time_column} AS reported_time")
    )
