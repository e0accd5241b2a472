"""Extend the sample tables with synthetic edge-case rows that still conform to their schemas.

Each column is sampled independently, so rows mix columns from different event types, share
timestamps that fall exactly on report window boundaries, and contain deliberately corrupted text.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import ABSENT, NOON, NOW, TICK, envelope

NUM_ROWS = 600

TIMES = [
    start + timedelta(minutes=minutes) + offset
    for start in (NOW, NOON)
    for minutes in (720, 5, 0, -1, -2, -3, -5, -30, -60, -120, -360, -720, -1440)
    for offset in (-TICK, timedelta(0), timedelta(0), TICK)
] + [NOW.replace(year=1969)]
EVENT_TYPES = ["iot_reading", "app_log", "transaction"] * 4 + [
    "App_log",
    "heartbeat",
    "",
]
NAMES = ["a", "a", "a", "A", "a ", "", "unknown", "é>", "\N{FIRE}", "￮", None]
MEASUREMENTS = [
    None,
    0.0,
    -10.0,
    20.005,
    20.01,
    21.0,
    50.0,
    57.5,
    -0.005,
    1000.125,
    123456789.015,
]
COUNTS = [None, 0, 1, 1, 2, 20, 40, 100, 101, -3, 10**7]
LEVELS = ["ERROR", "ERROR", "INFO", "WARN", "FATAL", "error", "", None]
STATUSES = ["approved", "declined", "declined", "Declined", "pending", None]
MESSAGES = [
    None,
    "",
    " ",
    "Lock  7\tlost\r\n at 3",
    "ÉCHEC n°4",
    "\N{FIRE}" * 130,
    'a "b" \\ c',
]

VALUE_POOLS = {
    "event_type": EVENT_TYPES,
    "log_level": LEVELS,
    "status": STATUSES,
    "message": MESSAGES,
    "description": MESSAGES,
    "severity": ["LOW", "HIGH", "HIGH", "CRITICAL", "high", "CRITICAL "],
    "errors": [
        "[]",
        '["a", "a", ""]',
        '["a", 1]',
        '["a"] x',
        '"a"',
        '{"a": "b"}',
        "[null]",
        None,
    ],
}
REQUIRED_STRING_COLUMNS = {"anomalies": {"entity_id", "anomaly_type"}}

INVALID_VALUES = [ABSENT, None, "", "12", 0, 7.5, True, False, [], [1], {}, {"a": 1}]
TIMESTAMP_STRINGS = [time.isoformat() for time in TIMES] + [
    "2024-01-31 17:29:59.1234567+05:30",
    "2024",
]
EVENT_FIELDS = {
    "event_type": EVENT_TYPES,
    "timestamp": [*TIMESTAMP_STRINGS, "2024-01-31 11:59:00", "2024-02-30T00:00:00Z"],
    **dict.fromkeys(
        ["device_id", "service", "transaction_id", "region", "new.key"], NAMES
    ),
}
PAYLOAD_FIELDS = {
    **dict.fromkeys(
        ["temperature_c", "humidity_pct", "pressure_hpa"], [20, 55, 57.5, 96.0, -50]
    ),
    **dict.fromkeys(["battery_pct", "latency_ms"], [1, 64.0, 10**7, 2**64]),
    **dict.fromkeys(
        ["request_id", "user_id", "currency", "payment_method", "region"], NAMES
    ),
    "amount_usd": [0, 0.005, -1, 2000, 2000.01, 10000.5],
    "merchant": ["Unknown", "unknown", "Shop"],
    "level": LEVELS,
    "message": MESSAGES,
    "status": STATUSES,
}


def write_with_edge_case_rows(data_dir, output_dir):
    """Copy the tables to ``output_dir`` with edge-case rows appended, and return its path."""
    rng = random.Random(10)
    for table_name in (
        "bus_messages",
        "envelope_lines",
        "scheduler_ticks",
        "raw_events",
        "processed_events",
        "anomalies",
        "hourly_aggregates",
    ):
        sample_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
        rows = [
            _make_edge_case_row(rng, table_name, sample_table.schema, i)
            for i in range(NUM_ROWS)
        ]
        if table_name != "envelope_lines":
            rows += rows[::10]
        edge_case_table = pa.Table.from_pylist(rows, sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def _make_edge_case_row(rng, table_name, schema, row_index):
    choice = rng.choice
    if table_name == "bus_messages":
        return _make_edge_case_envelope(rng)
    if table_name == "envelope_lines":
        keys = ["publishTime", "attributes", "data", "messageId"]
        line = json.dumps(
            _corrupt_fields(
                rng, dict(zip(keys, _make_edge_case_envelope(rng).values()))
            )
        )
        text = choice([line] * 12 + [line[:-1], f"{line} x", f"[{line}]", " \t"])
        return {
            "file_name": choice(["odd.jsonl", "_o d+d"]),
            "line_no": row_index,
            "line_text": text,
        }

    pools_by_type = {pa.string(): NAMES, pa.float64(): MEASUREMENTS, pa.int64(): COUNTS}
    pools_by_type[pa.bool_()] = [True, True, False, None]
    pools = {field.name: pools_by_type.get(field.type, TIMES) for field in schema}
    row = {name: choice(VALUE_POOLS.get(name, pool)) for name, pool in pools.items()}
    row |= {
        name: row[name] or "" for name in REQUIRED_STRING_COLUMNS.get(table_name, ())
    }
    if table_name == "raw_events":
        row["raw_json"] = _make_edge_case_json(rng)
    return row


def _make_edge_case_envelope(rng):
    return envelope(
        _make_edge_case_json(rng),
        publish_time=rng.choice([*TIMESTAMP_STRINGS, None, ""]),
        attributes=rng.choice(
            [None, {}, {"source": None}, {"source": ""}, {"Source": "x"}]
        ),
        message_id=rng.choice([None, "", *map(str, range(300))]),
    )


def _make_edge_case_json(rng):
    def sample_fields(pools):
        return {key: rng.choice(pool) for key, pool in pools.items()}

    event = sample_fields(EVENT_FIELDS) | {
        "payload": _corrupt_fields(rng, sample_fields(PAYLOAD_FIELDS))
    }
    text = json.dumps(_corrupt_fields(rng, event), ensure_ascii=rng.random() < 0.5)
    return rng.choice([text] * 20 + [f"\n {text} ", text[:-1], "[]", ""])


def _corrupt_fields(rng, fields):
    corrupted = {
        key: rng.choice(INVALID_VALUES) if rng.random() < 0.1 else value
        for key, value in fields.items()
    }
    return {key: value for key, value in corrupted.items() if value is not ABSENT}
