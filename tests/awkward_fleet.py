"""Random synthetic fleet data covering the edge cases that the schemas allow.

The data includes nulls at any nesting level, duplicate and resent rows, deliberately truncated
strings, and numbers and timestamps on both sides of every threshold used by the jobs.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from itertools import product

import pyarrow as pa

from tests.builders import (
    arrow_schema,
    at,
    to_message_body,
    brakings,
    frame,
    make_request,
    scored_vehicle,
)

NULL_FRACTION = 0.05
VEHICLES = range(1, 13)
# This vehicle has enough braking events to fill several scoring windows.
SKEWED_VEHICLE_ID = 13

TIMES = [
    at(text)
    for text in (
        "01 00:00:00",
        "09 23:00:00",
        "10 00:00:00",
        "10 00:00:00.999",
        "10 00:00:01",
        "12 00:00:00",
        "25 18:00:00",
        "25 18:00:01",
        "27 00:00:00",
        "31 18:00:00",
        "31 23:00:00",
    )
]
# Driving segments start shortly before midnight, DST transitions and BI window boundaries.
SEGMENT_START_TIMES = [
    "09 23:20:00",
    "10 06:40:00",
    "11 23:40:00",
    "15 23:30:00",
    "26 05:30:00",
]
GAPS = [0, 1, 1, 60, 60, 60, 120, 120, 299, 300, 300, 899, 900, 2699, 2700]
DAYS_LATE = [0, 0, 0, 0, 0, 1, 2, 5, 6, -1, -2, -3]

VALUES_BY_TYPE = {
    "bool": [True, True, False],
    "int32": [-3, 0, 0, 1, 1, 2, 2, 3, 5, 6],
    "int64": [-1, 0, 9, 17, 255, 4660],
    "double": [0.0, -1.5, 24.75, 80.125],
    "string": ["", "0", "1", "a", "A ", 'é<&>"', "bell\x07", "two\nlines"],
    "timestamp[us, tz=UTC]": TIMES,
}

# Keyed by field name, or by "<list name>.<field name>".
VALUES_BY_COLUMN = {
    "cliente": [10, 10, 10, 11, 12],
    "customer_id": [10, 11, 13, 19, 21, 99],
    "partner_id": [5, 5, 6],
    "protocolo": [83, 83, 131, 131, 131, 81, 82, 99],
    "session_number": [7] * 9 + [0],
    "owner_id": [9, 4_000_000_000],
    "payload_cause": [4, 4, 4, 5, 5, 5, 10, 10, 10, 10, 10, 10, 11, 0, 9, 14],
    "vehicle_motion": [1, 2, 2, 2, 3, 3, 4, 5, 7],
    "can_activity": [0, 2, 2],
    "gnss_distance": [0] * 12 + [1005, 20_004],
    "epoch": [int(time.timestamp()) for time in TIMES],
    "velocidade": [0, 80, 81, 95],
    "software_version": ["0", "00", "9", "4660", "0255", "n/a", " 7", "7\n", "9" * 19],
    "device_serial": [26, 26, 26, 300, 0, -4],
    "device_position": [1, 2, 3, 4, 0],
    "index": [0, 0, 1, 1, 2, 5, 11, 12, -1],
    "identifier": [1, 15, 16, 4294967292, 4294967293, 0],
    "sensors.status": ["activated"] * 8 + ["Activated"],
    "com": [2] * 8 + [1],
    "pressure": [0, 804_499, 804_500, 900_000, -1500],
    "nominal_pressure": [0, 900_000],
    "low_pressure_warning_thr": [0, 90, 100],
    "temperature": [-50, -49, -3, 0, 1, 20, 20, 85],
    "battery_temperature": [-50, -49, 0],
    "vid.status": ["active", "active", "ACTIVE", "inactive"],
    "axle_load_sum_mean": [0, -7, 9999, 10_000, 39_999, 40_000, 50_000, 50_001, 65_535],
    "abs_active_towing_counter": [0, 0, 0, 0, 1, -3],
    "timezone": ["America/New_York", "America/Argentina/Buenos_Aires", "Asia/Kolkata"],
    "gmt_bucket": ["MENOS_5", "MENOS_5", "+05:30", ""],
    "group_id": [1, 2, None],
    "subgroup_id": [1, 2],
    "max_load_kg": [20_000, 20_000, 20_000, 20_001, 0],
    "deleted_at": [None] * 5 + TIMES[:1],
    "policy_deleted_at": [None] * 5 + TIMES[:1],
    "group_deleted_at": [None] * 5 + TIMES[:1],
    "limit_value": [80, 80, 90],
    "services": ["WEB_SEG_TPMS", "WEB_CCA_PLUS", "WEB_OPC_BPSPRC"] * 3
    + ["WEB_OPC_FTRUCK", "web_seg_tpms", "WEBXCCA"],
    "external_ids.name": ["EMC2", "TYC", "emc2"],
    "product_code": ["MS3680SW", "OTHER"],
    "classification": ["EQ", "EQ", "EQ", "SV"],
    "status_tag": ["RT_ENT_EQUIP_STATUS_INSTALLED"] * 3 + ["REMOVED"],
    "placement": ["IN_VEHICLE", "IN_VEHICLE", "STOCK"],
    "serial": ["1", "2", "3", "4", ""],
    "model_name": ["unit", "Mini-tCu"],
    "report_type": ["INDEX", "MONITORING", "STATUS", "INTERVENTION", "ALERT", "index"],
    "full_request": [
        "{}",
        '{"scopeParams":[{"TRIP_TYPE":"POWERED"}]}',
        '{"scopeParams":[{"TRIP_TYPE":"POWERED"}]',
        '{"scopeParams":[{"TRIP_TYPE":"BATTERY"}]} and more',
        '{"scopeParams":[{"TRIP_TYPE":3}]}',
        '{"scopeParams":[4,{"TRIP_TYPE":"BATTERY"}]}',
        '{"scopeParams":[{"TRIP_TYPE":"UNDEFINED"},4]}',
    ],
}
LIST_LENGTHS = {
    "services": [0, 4, 5, 6],
    "products": [0, 2, 3, 4],
    "work_items": [0, 1, 9],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    return _FleetGenerator(random.Random(seed)).tables()


class _FleetGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.dice = rng

    def tables(self) -> dict[str, list[dict]]:
        choice = self.dice.choice
        positions = self.transmissions()
        skewed_positions, skewed_frames = brakings(
            self.dice, SKEWED_VEHICLE_ID, 230, first_id=10**6
        )
        # The hierarchy has a ten-level chain leading into a cycle, a self-reference and an orphan.
        parents = {
            **{c: c + 1 for c in range(10, 19)},
            19: 20,
            20: 21,
            21: 19,
            22: 22,
            23: 77,
        }
        return {
            "positions": self.with_copies(positions + skewed_positions),
            "position_messages": self.topic(self.transmissions()),
            "brake_frames": self.with_copies(self.frames(positions) + skewed_frames),
            "partner_messages": self.notices(),
            "vehicles": [
                *(
                    self.row("vehicles", vehicle_id=vehicle_id)
                    for vehicle_id in VEHICLES[:-1]
                ),
                scored_vehicle(SKEWED_VEHICLE_ID),
            ],
            "vehicle_versions": [
                self.row(
                    "vehicle_versions",
                    vehicle_id=v,
                    version_no=n,
                    date_from=choice(TIMES[:6]),
                )
                for v in VEHICLES
                for n in range(v % 4)
            ],
            "fleet_customers": [
                self.row(
                    "fleet_customers", customer_id=customer_id, parent_id=parent_id
                )
                for customer_id, parent_id in parents.items()
            ],
            "usage_policies": [
                self.row(
                    "usage_policies", policy_id=n, restriction_type=choice([1, 1, 1, 2])
                )
                for n in range(14)
            ],
            "interventions": [
                self.row(
                    "interventions",
                    intervention_id=n,
                    intervention_type=1,
                    vehicle_id=n % 13,
                )
                for n in range(40)
            ],
            "raised_alerts": [
                self.row(
                    "raised_alerts", alert_id=n, alert_json=self.damaged(self.alert())
                )
                for n in range(60)
            ],
            "report_requests": [
                self.row(
                    "report_requests",
                    request_id=n,
                    partner_id=choice([5, 5, 6, 7]),
                    status=choice(["REQUESTED"] * 5 + ["DONE"]),
                    date_from=choice(TIMES[:4] + TIMES),
                    date_to=choice([*TIMES, None, None, None]),
                )
                for n in range(70)
            ]
            + [
                make_request(
                    100 + n, report_type, "09 23:00:00", None, partner_id=partner_id
                )
                for n, (report_type, partner_id) in enumerate(
                    product(VALUES_BY_COLUMN["report_type"], [5, 6])
                )
            ],
            "process_runs": [
                self.row(
                    "process_runs",
                    process_name=choice("ab"),
                    parameters=choice([None, "", "x"]),
                )
                for _ in range(300)
            ],
            "brake_score_history": [
                self.row(
                    "brake_score_history",
                    score_id=n,
                    vehicle_id=choice([*VEHICLES, None]),
                    flagged=n % 7 == 0,
                )
                for n in range(400)
            ],
        }

    def row(self, table: str, **overrides) -> dict:
        return {
            field.name: self.value(field) for field in arrow_schema(table)
        } | overrides

    def value(self, field: pa.Field, parent: str = "", nullable: bool = True):
        if nullable and self.dice.random() < NULL_FRACTION:
            return None
        if pa.types.is_struct(field.type):
            return {child.name: self.value(child, field.name) for child in field.type}
        if pa.types.is_list(field.type):
            length = self.dice.choice(LIST_LENGTHS.get(field.name, [0, 1, 1, 2, 2, 4]))
            element = field.with_type(field.type.value_type)
            return [self.value(element, nullable=False) for _ in range(length)]
        candidates = VALUES_BY_COLUMN.get(
            f"{parent}.{field.name}"
        ) or VALUES_BY_COLUMN.get(field.name)
        return self.dice.choice(candidates or VALUES_BY_TYPE[str(field.type)])

    def transmissions(self) -> list[dict]:
        rows = []
        for vehicle_id in VEHICLES:
            for event_time in map(at, self.dice.sample(SEGMENT_START_TIMES, 3)):
                for _ in range(16):
                    event_time += timedelta(seconds=self.dice.choice(GAPS))
                    rows.append(self.transmission(vehicle_id, event_time))
        self.dice.shuffle(rows)
        return [row | {"ingest_id": ingest_id} for ingest_id, row in enumerate(rows)]

    def transmission(self, vehicle_id: int, event_time: datetime) -> dict:
        choice = self.dice.choice
        epoch = int(event_time.timestamp())
        ingested_at = event_time + timedelta(
            days=choice(DAYS_LATE), seconds=choice([1.5, 1.5, -300, -301])
        )
        return self.row(
            "positions",
            veiculo=choice([vehicle_id] * 40 + [0, None]),
            data_posicao=choice(
                [epoch] * 80 + [None, -1, 0, 2**32 - 1, 2**32, epoch * 1000]
            ),
            data_insert=choice([ingested_at] * 9 + [at(f"{event_time:%d} 00:00:00")]),
        )

    def topic(self, transmissions: list[dict]) -> list[dict]:
        messages = [
            {
                "message_id": row["ingest_id"],
                "received_at": row["data_insert"],
                "body": self.damaged(to_message_body(row)),
            }
            for row in transmissions
        ]
        return self.with_copies(messages)

    def frames(self, positions: list[dict]) -> list[dict]:
        choice, frames = self.dice.choice, []
        for row in positions * 2:
            header = (row["pyaload_diag"] or {}).get("header") or {}
            has_valid_time = 100 < (row["data_posicao"] or 0) < 2**32
            if (
                has_valid_time
                and header.get("owner_id")
                and header.get("session_number")
            ):
                valid_frame = frame(
                    row,
                    started_before=choice([30, 31, 32]),
                    retarder=choice([0, 25]),
                    duration_ms=choice([0, 5000, 24_999, 25_000]),
                    speeds=(
                        choice([10, 11, 90]),
                        choice([0, 50, 50]),
                        choice([11, 40]),
                    ),
                    climb=choice([-28, 0, 1]),
                    frame_id=len(frames),
                )
                frames.append(
                    valid_frame
                    | choice([{}] * 30 + self.frame_faults(valid_frame["payload"]))
                )
        return frames

    @staticmethod
    def frame_faults(payload: str) -> list[dict]:
        payloads = [
            None,
            payload.lower(),
            "01FD" + payload[4:].lower(),
            payload[:98],
            payload[:96],
            payload + "0",
            payload + "é",
            payload + "0\n",
            payload[:34] + "FF" + payload[36:],
        ]
        metadata_faults = [
            {"software_version": None},
            {"session_key": "7"},
            {"unit_identifier": None},
        ]
        return [{"payload": text} for text in payloads] + metadata_faults

    def notices(self) -> list[dict]:
        choice = self.dice.choice
        names = ["LDL_CRCU1_1", "LDL_CRCU2_2", "LDL_CRCU1_3 ", "ldl_crcu1_4", None]
        timestamps = [
            "2024-03-10T00:00:00.999Z",
            "2024-03-11T23:41:00.000Z",
            "2024-03-30T10:00:00Z",
            "2024-03-30T10:00:00.000Z\n",
            "2024-04-31T10:00:00.000Z",
            "2024-03-30T25:00:00.000Z",
        ]
        payloads = (
            {"ROName": choice(names), "EvtDateTime": choice(timestamps)}
            for _ in range(80)
        )
        messages = [
            {
                "message_id": message_id,
                "received_at": choice(TIMES),
                "body": self.damaged(body),
            }
            for message_id, body in enumerate(map(json.dumps, payloads))
        ]
        return self.with_copies(messages)

    def alert(self) -> str:
        text = self.dice.choice(VALUES_BY_TYPE["string"])
        fields = {
            "ROName": text,
            "AlertUserLabel": text,
            "AlertLevel": 2,
            "GPSLatitude": 47,
            "ThresholdValue": 1.5e3,
            "vehicleExternalIdList": [],
            "NotificationList": [
                {"Channel": text},
                {"Recipient": text, "unknown": [1]},
            ],
            "RaisedValueList": [{"Label": text, "Value": -2}],
            "WSNVIDList": [{"WSNVIDId": "17", "WSNVIDTag": text}],
        }
        return json.dumps(dict(self.dice.sample(list(fields.items()), 7)))

    def damaged(self, text: str) -> str | None:
        """Return the JSON unchanged or, occasionally, a padded, malformed or null variant."""
        truncated = text[: self.dice.randrange(len(text))]
        malformed = [
            None,
            "",
            truncated,
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
            "retry",
        ]
        return self.dice.choice([text] * 40 + [f" {text} "] + malformed)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.dice.choices(rows, k=len(rows) // 10)
        self.dice.shuffle(rows)
        return rows
