"""Builders for small source tables. All ids, names and values are synthetic."""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta, timezone
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailerlake.sources.schemas import SOURCE_TABLES

_arrival_counter = itertools.count(1)


def at(text: str) -> datetime:
    """Parse a day and time such as `05 17:04:09` into a UTC timestamp in March 2024."""
    return datetime.fromisoformat(f"2024-03-{text}").replace(tzinfo=timezone.utc)


def naive_timestamp(text: str) -> datetime:
    """Return `at(text)` as a naive datetime, for comparison with collected results."""
    return at(text).replace(tzinfo=None)


@cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SOURCE_TABLES[table]))


def append_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, arrow_schema(table)), table_dir / file_name
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table in SOURCE_TABLES:
        append_file(folder, table, tables.get(table, []))
    return str(folder)


def position(
    time: str | datetime, cause: int | None = 1, diag: dict | None = None, **overrides
) -> dict:
    """Build a raw position row, by default for vehicle 1 and ingested one second after `time`."""
    time = at(time) if isinstance(time, str) else time
    ingested_at = overrides.get("data_insert", time + timedelta(seconds=1))
    header = {
        "session_number": 7,
        "owner_id": 9,
        "payload_cause": cause,
        "message_arrival_date": {"epoch": int(ingested_at.timestamp())},
    }
    return {
        "ingest_id": next(_arrival_counter),
        "data_insert": ingested_at,
        "veiculo": 1,
        "cliente": 10,
        "protocolo": 83,
        "data_posicao": int(time.timestamp()),
        "pyaload_diag": {"header": header, "content": diag or {}},
        **overrides,
    }


def payloads(*contents: dict) -> list[dict]:
    return [{"content": content} for content in contents]


def tires(*pressures: int, **overrides) -> list[dict]:
    """Build a single tire payload with one valid sensor per pressure."""
    sensor_fields = {"status": "activated", "com": 2, "temperature": 20, **overrides}
    sensors = [
        {
            "index": index,
            "identifier": 100 + index,
            "pressure": pressure,
            **sensor_fields,
        }
        for index, pressure in enumerate(pressures)
    ]
    return payloads({"device_serial": 26, "device_position": 1, "sensors": sensors})


def make_vehicle(vehicle_id: int = 1, **overrides) -> dict:
    """Build a vehicle row that has one installed device and reports to partner 5."""
    device = {
        "product_code": "MS3680SW",
        "classification": "EQ",
        "status_tag": "RT_ENT_EQUIP_STATUS_INSTALLED",
        "placement": "IN_VEHICLE",
        "serial": f"S{vehicle_id}",
    }
    return {
        "vehicle_id": vehicle_id,
        "customer_id": 10,
        "partner_id": 5,
        "gmt_bucket": "ZERO",
        "products": [device],
        **overrides,
    }


def make_request(
    request_id: int, report_type: str | None, start: str, end: str | None, **overrides
):
    return {
        "request_id": request_id,
        "partner_id": 5,
        "report_type": report_type,
        "status": "REQUESTED",
        "date_from": at(start),
        "date_to": at(end) if end else None,
        **overrides,
    }


def to_message_body(row: dict) -> str:
    """Serialize a raw position row as its source JSON message."""
    fields = {
        name: row[name] for name in row if name not in ("ingest_id", "data_insert")
    }
    body = json.dumps({"summaryDevice": {"jsonData": fields}})
    for key in (
        "bateriaExt",
        "bateriaInt",
        "blockVehicle",
        "classeEq",
        "auto_towed_VEH_brake",
    ):
        body = body.replace(key.lower(), key)
    return body


def frame(
    position_row: dict,
    started_before: int = 30,
    retarder: int = 0,
    duration_ms: int = 5000,
    speeds: tuple[int, int, int] = (60, 50, 40),
    climb: int = 0,
    centibar: int = 150,
    **overrides,
) -> dict:
    """Build the brake frame sent with `position_row`. `speeds` is (start, average, end)."""
    epoch = position_row["data_posicao"]
    header = position_row["pyaload_diag"]["header"]
    start_speed, avg_speed, end_speed = speeds
    text = (
        f"{retarder:02X}/{epoch - started_before:08X}-{duration_ms:04X}/{avg_speed:02X}"
        f"/{climb:+03X}/{start_speed:02X}-{end_speed:02X}/{centibar:04X}"
    )
    raw = (
        bytes([1, 0xFD, 10, 3, 4])
        + epoch.to_bytes(4, "little")
        + b"BRAKE="
        + text.encode()
    )
    return {
        "frame_id": next(_arrival_counter),
        "software_version": "41603828",
        "unit_identifier": f"{header['owner_id']:08X}",
        "session_key": f"{header['session_number']:08x}",
        "payload": raw.hex().upper() + "0000",
        **overrides,
    }


def scored_vehicle(vehicle_id: int) -> dict:
    return make_vehicle(vehicle_id, services=["WEB_OPC_BPSPRC"], max_load_kg=20_000)


def brakings(
    rng: random.Random,
    vehicle_id: int,
    count: int,
    first_id: int,
    start: str = "15 18:00:00",
) -> tuple[list[dict], list[dict]]:
    """Build positions with axle loads, five minutes apart, and `count` valid frames, two each."""
    positions, frames = [], []
    for i in range(count):
        if i % 2 == 0:
            axle_load = rng.randrange(9000, 21_000)
            ebs = {"axle_load_sum_mean": axle_load, "abs_active_towing_counter": 0}
            event_time = at(start) + timedelta(minutes=5) * len(positions)
            position_row = position(
                event_time, veiculo=vehicle_id, payload_ebs=payloads(ebs)
            )
            position_row["pyaload_diag"]["header"]["owner_id"] = 1000 + vehicle_id
            positions.append(position_row | {"ingest_id": first_id + i})
        centibar = rng.randrange(75, 280)
        speed_drop = centibar // 10 + rng.choice([-2, -1, 0, 0, 1, 2, 25])
        brake_frame = frame(
            positions[-1],
            started_before=60 - 30 * (i % 2),
            retarder=rng.choice([0, 0, 45]),
            speeds=(80, 80 - speed_drop // 2, 80 - speed_drop),
            climb=rng.choice([-1, 0, 0, 1]),
            centibar=centibar,
        )
        frames.append(brake_frame | {"frame_id": first_id + i})
    return positions, frames
