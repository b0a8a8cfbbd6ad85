"""Tests for loading, staging, backing up and restoring the position table."""

from __future__ import annotations

import json
import uuid
from datetime import date

import pytest

from tests.builders import at, to_message_body, payloads, position, tires, make_vehicle
from tests.comparison import assert_same_rows, collect_rows, values
from tests.faults import stopped_before_commit
from tests.traffic import traffic_of
from trailerlake.periods import DayRange
from trailerlake.plans.positions import backup, jobs
from trailerlake.sources.tables import Store


def load(store, data):
    return jobs.load_landed_positions(store, data.table("positions"), data.vehicles)


def test_overlapping_loads_do_not_duplicate_rows(store, awkward):
    landed_df = awkward.table("positions")
    jobs.load_landed_positions(
        store, landed_df.filter("ingest_id < 300"), awkward.vehicles
    )
    table = load(store, awkward)
    stored_df = table.read()
    rejected_df = jobs.rejected_position_table(store).read()
    assert values(
        stored_df.unionByName(rejected_df, allowMissingColumns=True), "ingest_id"
    ) == values(landed_df.select("ingest_id").distinct(), "ingest_id")
    assert stored_df.filter(
        "size(payload_tpm) = 0 OR payload_diag.header.session_number < 1"
    ).isEmpty()


def test_incremental_load_reads_only_affected_and_adjacent_day_partitions(
    store, dataset
):
    daily_positions = [position(f"{day:02} 23:30:00") for day in range(1, 29)]
    load(store, dataset(positions=daily_positions))
    # In the vehicle's new time zone, the row stored under March 5 would fall on March 6.
    updated_vehicles = [make_vehicle(timezone="Europe/Paris")]
    with traffic_of(store) as io_stats:
        table = load(
            store,
            dataset(
                positions=[daily_positions[4], position("20 10:00:00")],
                vehicles=updated_vehicles,
            ),
        )
    scanned_days = {
        file.parent.parent.name[-2:]
        for file in io_stats.opened
        if "positions" in file.parts
    }
    assert scanned_days == {"04", "05", "06", "19", "20", "21"}
    assert table.read().count() == 29


def test_ingest_ids_are_unique_across_file_lines_and_landed_rows(
    store, dataset, tmp_path
):
    data = dataset(
        positions=[
            position("05 10:00:00", ingest_id=ingest_id) for ingest_id in range(3)
        ]
    )
    (input_dir := tmp_path / "inbox").mkdir()
    for file_stems in ("abc", "d"):
        for stem in file_stems:
            (input_dir / f"{stem}.json").write_text(
                f"{to_message_body(position('05 11:00:00'))}\n" * 3
            )
        jobs.load_position_files(store, str(input_dir), data.vehicles)
        ingest_ids = values(load(store, data).read(), "ingest_id")
    assert len(set(ingest_ids)) == len(ingest_ids) == 15
    assert ingest_ids[-3:] == [0, 1, 2]


def test_reading_day_range_prunes_partitions(store, dataset):
    positions = [
        position("10 04:59:59"),
        position("10 05:00:00"),
        position("11 04:00:00"),
    ]
    vehicles = [make_vehicle(timezone="America/New_York")]
    table = load(store, dataset(positions=positions, vehicles=vehicles))
    day_df = jobs.read_positions(table, DayRange.parse("2024-03-10"))
    assert values(day_df, "local_time") == ["2024-03-10 00:00:00"]
    (file,) = day_df.inputFiles()
    assert "/local_day=2024-03-10/zone_slug=America-New_York/" in file


def test_files_are_loaded_exactly_once_after_failed_commit(store, dataset, tmp_path):
    input_dir = tmp_path / "inbox"
    vehicles_df = dataset().vehicles
    input_dir.mkdir()
    line = to_message_body(position("05 01:00:00", payload_tpm=tires(800_000)))
    # The last line is deliberately truncated.
    (input_dir / "first.json").write_text(f"{line}\n{line}\n{line[:-1]}\n")
    with stopped_before_commit("positions"):
        jobs.load_position_files(store, str(input_dir), vehicles_df)
    jobs.load_position_files(store, str(input_dir), vehicles_df)

    new_lines = [
        to_message_body(position("05 02:00:00", veiculo=vehicle_id))
        for vehicle_id in (0, 2)
    ]
    (input_dir / "second.json").write_text("\r\n".join(new_lines).replace(", ", ",\r"))
    table = jobs.load_position_files(
        store,
        str(input_dir),
        vehicles_df,
        default_zone="America/Sao_Paulo",
        drop_unassigned=True,
    )
    stored_rows = values(
        table.read(), "ingest_id", "vehicle_id", "local_day", "zone_slug"
    )
    assert len({row[0] for row in stored_rows}) == 3
    assert [row[1:] for row in stored_rows] == [
        (1, date(2024, 3, 5), "without-gmt"),
        (1, date(2024, 3, 5), "without-gmt"),
        (2, date(2024, 3, 4), "America-Sao_Paulo"),
    ]
    assert (
        table.read()
        .filter("payload_tpm[0].content.sensors[0].pressure = 800000")
        .count()
        == 2
    )
    assert values(jobs.rejected_line_table(store).read(), "body") == [line[:-1]]


def test_staging_overwrites_only_requested_buckets(store, dataset):
    data = dataset(
        positions=[
            position(f"0{day} 10:00:00", veiculo=v) for day in (5, 6) for v in (1, 2)
        ],
        vehicles=[
            make_vehicle(1, gmt_bucket="EAST"),
            make_vehicle(2, gmt_bucket="WEST"),
        ],
    )

    def stage_buckets(buckets, day):
        days = DayRange.parse(day)
        return jobs.stage_zones(
            store, data.local_positions, data.vehicles, buckets, days
        )

    stage_buckets(["EAST", "WEST"], "2024-03-05")
    staged_df = stage_buckets(["EAST"], "2024-03-06").read()
    assert values(staged_df, "gmt_bucket", "local_day") == [
        ("EAST", date(2024, 3, 6)),
        ("WEST", date(2024, 3, 5)),
    ]
    for invalid_buckets in ([], [None], None):
        with pytest.raises(ValueError, match="bucket"):
            stage_buckets(invalid_buckets, "2024-03-06")


def test_restore_fully_overwrites_only_requested_day(store, dataset, tmp_path):
    positions = [
        position(f"0{day} 10:00:00", payload_tpm=tires(1, 2)) for day in (5, 5, 6)
    ]
    source_table = load(store, dataset(positions=positions))
    stale_data = dataset(
        positions=[position("05 09:00:00"), position("06 09:00:00")],
        vehicles=[make_vehicle(timezone="Europe/Paris")],
    )
    target_table = load(Store(store.spark, str(tmp_path / "copy")), stale_data)
    other_day_rows = collect_rows(target_table.read(["2024-03-06"]))

    for _ in range(2):
        backup.export_days(source_table, str(tmp_path / "backup"))
        backup_table = backup.open_backup(store.spark, str(tmp_path / "backup"))
        counts_df = backup.restore_days(backup_table, target_table, ["2024-03-05"])
        assert values(counts_df, "position_count", "reading_count") == [(2, 4)]
    assert_same_rows(
        target_table.read(),
        collect_rows(source_table.read(["2024-03-05"])) + other_day_rows,
    )
    with pytest.raises(FileNotFoundError, match="2024-03-07"):
        backup.restore_days(backup_table, target_table, ["2024-03-07"])
