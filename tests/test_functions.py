"""Tests for column expressions, checked against hand-computed values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, lit

from tests.builders import naive_timestamp
from tests.comparison import collect_rows
from trailerlake.functions import ebs, labels, numbers, text
from trailerlake.functions.tires import tire_position
from trailerlake.plans.brakes.scoring import adjusted_pressure


def release(version):
    return labels.format_release_label(labels.parse_firmware_number(version))


def warehouse_battery(level):
    return labels.battery_percent(level, above_full=None)


def live_battery(level):
    return labels.battery_percent(level, above_full=100)


def four_bytes(digits):
    return numbers.from_little_endian_hex(digits, 4)


EXAMPLES = {
    tire_position: {
        (1, 0): "0x00",
        (1, 11): "0x23",
        (3, 8): "0xA0",
        (4, 8): None,
        (1, 12): None,
    },
    numbers.hex_text: {0: "00", 15: "0f", 4660: "1234", -1: None},
    numbers.divide_half_up: {
        (14, 10): 1,
        (15, 10): 2,
        (-15, 10): -2,
        (2**60 + 1, 2): 2**59 + 1,
    },
    four_bytes: {"01020304": 0x04030201, "ffFFffFF": 2**32 - 1},
    release: {
        "4660": "12/3.4",
        "9": "/0.9",
        "0": None,
        "": None,
        "9\n": None,
        "9" * 19: None,
    },
    warehouse_battery: {0: -1, 1: 0, 5: 100, 6: None},
    live_battery: {3: 50, 6: 100},
    labels.motion_label: {2: "2-TRIP", 0: "INDEFINIDO"},
    labels.cause_label: {0: "0-NOT DEFINED", 13: "13-N/A", 14: "INDEFINIDO"},
    labels.trigger_type: {10: "TIMER", 7: None},
    labels.transport_mode: {4: "COMBINED", 7: None},
    labels.trip_mode: {3: "BATTERY", 5: "UNDEFINED"},
    ebs.finished_activations: {4: 2, 5: 2, -3: -1},
    ebs.started_activations: {4: 2, 5: 3, -3: -2, 2**31 - 1: 2**30},
    ebs.signal_state: {4: 0, 5: 1, -3: 1},
    ebs.towing_diff_pct: {(100.0, 80.0): 25.0, (0.0, 80.0): 0.0, (80.0, 0.0): 0.0},
    adjusted_pressure: {(1.15, 0.0): pytest.approx(0.9545), (1.15, 0.3): 1.15},
    text.parse_iso_seconds: {
        "2024-03-05T17:04:09.999Z": naive_timestamp("05 17:04:09"),
        "2024-02-30T17:04:09.000Z": None,
        "2024-03-05T24:00:00.000Z": None,
        "2024-03-05 17:04:09": None,
    },
    text.xml_safe: {"a<b\t\x07": "a<b\t\N{REPLACEMENT CHARACTER}"},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_expression_returns_expected_values(spark, function):
    arg_tuples = [
        args if isinstance(args, tuple) else (args,) for args in EXAMPLES[function]
    ]
    results_col = array(*(function(*map(lit, args)) for args in arg_tuples))
    (row,) = collect_rows(spark.range(1).select(results_col.alias("results")))
    assert dict(zip(EXAMPLES[function], row["results"])) == EXAMPLES[function]
