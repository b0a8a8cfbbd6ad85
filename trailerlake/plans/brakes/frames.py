"""Validate and decode the binary frames in which units report individual brake events.

A frame is a hex string. Zero-based byte layout: 0-4 version, type, cause, generation and number;
5-8 message time; 9-14 marker; 15-48 brake text; then padding and a checksum.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    octet_length,
    substring,
    timestamp_seconds,
    unhex,
    when,
)

from trailerlake.functions.lists import alias_columns
from trailerlake.functions.numbers import from_hex, from_little_endian_hex
from trailerlake.operators.ranking import deduplicate_by_key, top_n_per_key

# Join key between a brake event and the position it was sent with.
POSITION_KEY = ["unit_id", "session_number", "message_time"]
EVENT_KEY = [*POSITION_KEY, "brake_time"]

BRAKE_FRAME_PREFIX = "01FD"
# The firmware versions whose frames have this layout.
SUPPORTED_FIRMWARE = ("41603828", "41314328", "41603833", "41314333", "41603844")

# The brake text is ASCII; each uppercase letter is one hex digit and s is a sign. R: retarder
# time in 0.1 s, T: start time, D: duration in ms, S: average speed, A: altitude change in m,
# B and E: start and end speed in km/h, P: mean pressure in 0.01 bar.
TEXT_LAYOUT = "RR/TTTTTTTT-DDDD/SS/sAA/BB-EE/PPPP"
TEXT_OFFSET = 15
TIME_OFFSET = 5
HEADER_BYTES = (
    "payload_version",
    "payload_type",
    "payload_cause",
    "generation_number",
    "payload_number",
)

KMH_PER_METRE_PER_SECOND = 3.6

_HEX = "[0-9a-fA-F]"
_TEXT_PATTERN = r"\A" + re.sub("[A-Z]", _HEX, TEXT_LAYOUT).replace("s", "[+-]") + r"\z"
_ID_PATTERN = rf"\A{_HEX}{{8}}\z"


def validate_frames(frames: DataFrame) -> DataFrame:
    """Add `brake_text` and a rejection `reason`, which is null for valid frames."""
    payload = col("payload")
    text_hex = substring(payload, 2 * TEXT_OFFSET + 1, 2 * len(TEXT_LAYOUT))
    checks = {
        "OTHER_TYPE": payload.startswith(BRAKE_FRAME_PREFIX),
        "OTHER_FIRMWARE": col("software_version").isin(*SUPPORTED_FIRMWARE),
        "BAD_HEX": (octet_length(payload) % 2 == 0) & unhex(payload).isNotNull(),
        "BAD_TEXT": col("brake_text").rlike(_TEXT_PATTERN),
        "BAD_ID": (
            col("unit_identifier").rlike(_ID_PATTERN)
            & col("session_key").rlike(_ID_PATTERN)
        ),
    }
    failures = (
        when(passed, None).otherwise(reason) for reason, passed in checks.items()
    )
    with_text = frames.withColumn("brake_text", decode(unhex(text_hex), "ISO-8859-1"))
    return with_text.withColumn("reason", coalesce(*failures))


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Return the raw invalid frames, deduplicated by `frame_id`, with their first failed check."""
    rejected = validate_frames(frames).filter("reason IS NOT NULL").drop("brake_text")
    return deduplicate_by_key(rejected, "frame_id")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode valid frames into typed columns."""

    def slice_payload(offset: int, num_bytes: int = 1) -> Column:
        return substring("payload", 2 * offset + 1, 2 * num_bytes)

    def extract_field(letter: str) -> Column:
        return substring(
            "brake_text", TEXT_LAYOUT.index(letter) + 1, TEXT_LAYOUT.count(letter)
        )

    def parse_field(letter: str) -> Column:
        return from_hex(extract_field(letter))

    sign = when(extract_field("s") == "-", -1).otherwise(1)
    column_exprs = {
        "frame_id": "frame_id",
        "unit_id": from_hex(col("unit_identifier")),
        "session_number": from_hex(col("session_key")),
        "message_time": timestamp_seconds(
            from_little_endian_hex(slice_payload(TIME_OFFSET, 4), 4)
        ),
        "brake_time": timestamp_seconds(parse_field("T")),
        "software_version": "software_version",
        **{
            name: from_hex(slice_payload(i)).cast("int")
            for i, name in enumerate(HEADER_BYTES)
        },
        "retarder_s": parse_field("R") / 10,
        "duration_s": parse_field("D") / 1000,
        "speed_average": parse_field("S").cast("int"),
        "altitude_change": (sign * parse_field("A")).cast("int"),
        "speed_begin": parse_field("B").cast("int"),
        "speed_end": parse_field("E").cast("int"),
        "pressure_bar": parse_field("P") / 100,
        "speed_variation": (parse_field("E") - parse_field("B"))
        / KMH_PER_METRE_PER_SECOND,
    }
    return (
        validate_frames(frames)
        .filter("reason IS NULL")
        .select(alias_columns(column_exprs))
    )


def brake_events(frames: DataFrame) -> DataFrame:
    """Decode and deduplicate brake events, keeping the lowest `frame_id` for each."""
    return top_n_per_key(decode_frames(frames), EVENT_KEY, ["frame_id"])
