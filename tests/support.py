"""Test data builders and assertion helpers."""

import base64
import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidemill.schemas import (
    ANOMALIES,
    ENVELOPE_SCHEMA,
    FACTS,
    LOG,
    PAYMENT,
    ROLLUPS,
    SENSOR,
)

NOW = datetime(2024, 1, 31, 12, 0, 30, tzinfo=UTC)
NOON = NOW.replace(second=0)
TICK = timedelta(microseconds=1)

# Sentinel for a key that is omitted from an event, as opposed to set to null.
ABSENT = object()


def noon_plus(**offset):
    """Return ``NOON`` shifted by the given ``timedelta`` arguments."""
    return NOON + timedelta(**offset)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null even if declared non-nullable."""
    fields = [field.with_nullable(True) for field in to_arrow_schema(schema)]
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), pa.schema(fields)))


def collect_dicts(df: DataFrame):
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *column_names):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*column_names))),
        key=_row_sort_key,
    )
    return [row[0] for row in rows] if len(column_names) == 1 else rows


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of dicts match in any row order, with a float tolerance of 1e-9."""
    actual, expected = (
        collect_dicts(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    column_names = list(actual[0]) if actual else []

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: _row_sort_key([row[name] for name in column_names])
        )

    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        if left.keys() != right.keys() or not all(
            _is_close(left[name], right[name]) for name in column_names
        ):
            assert left == right


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def physical_plan(df: DataFrame):
    return df._jdf.queryExecution().executedPlan().toString()


def is_cache_materialized(df: DataFrame):
    """Return whether all partitions of a cached DataFrame have been materialized."""
    entry = (
        df._jdf.sparkSession().sharedState().cacheManager().lookupCachedData(df._jdf)
    )
    return (
        entry.get().cachedRepresentation().cacheBuilder().isCachedColumnBuffersLoaded()
    )


def list_data_files(table, day="*"):
    return sorted(Path(table.location.path).glob(f"dt={day}/**/*.parquet"))


@contextmanager
def unreadable(files):
    """Temporarily corrupt files so that reading or overwriting any of them fails the test."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.read_bytes() == bytes(len(content))
        file.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopped_at(owner, method, call=1):
    """Inject a crash on the given call to ``method`` (default: the first) and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def call_or_crash(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, method, call_or_crash)
        yield


def sensor_event(overrides=None, **payload):
    defaults = {
        "temperature_c": 21.5,
        "humidity_pct": 50.0,
        "pressure_hpa": 1010,
        "battery_pct": 80,
    }
    return _make_event(
        SENSOR, {"device_id": "d1", "region": "north"}, overrides, defaults | payload
    )


def log_event(overrides=None, **payload):
    defaults = {
        "level": "INFO",
        "message": "ok",
        "request_id": "r",
        "user_id": "u",
        "latency_ms": 4,
    }
    return _make_event(LOG, {"service": "web"}, overrides, defaults | payload)


def payment_event(overrides=None, **payload):
    defaults = {
        "user_id": "u1",
        "amount_usd": 42.5,
        "currency": "USD",
        "merchant": "Shop",
        "payment_method": "card",
        "status": "approved",
        "region": "south",
    }
    return _make_event(PAYMENT, {"transaction_id": "t1"}, overrides, defaults | payload)


def envelope(body, **fields):
    """Wrap an event in a message envelope. JSON text and bytes are base64-encoded as is."""
    text = json.dumps(body) if isinstance(body, dict) else body
    data = base64.b64encode(text.encode() if isinstance(text, str) else text).decode()
    defaults = {"publish_time": "2024-01-31T12:00:01Z", "attributes": {"source": "hub"}}
    return defaults | {"data": data} | fields


def feed(spark, items):
    """Create a feed DataFrame from events or envelopes. Message IDs default to the item's index."""
    envelopes = [item if "data" in item else envelope(item) for item in items]
    rows = [{"message_id": f"{i:03d}"} | item for i, item in enumerate(envelopes)]
    return make_df(spark, ENVELOPE_SCHEMA, rows)


def reading(time, device="d1", **columns):
    return _make_fact(SENSOR, time, {"device_id": device} | columns)


def log_fact(time, service="web", level="INFO", **columns):
    return _make_fact(LOG, time, {"service": service, "log_level": level} | columns)


def payment_fact(time, **columns):
    return _make_fact(
        PAYMENT, time, {"payment_method": "card", "status": "approved"} | columns
    )


def anomaly(time, entity="d1", severity="HIGH", **columns):
    key = {"event_type": SENSOR, "entity_id": entity, "timestamp": time}
    return (
        key
        | {"anomaly_type": "threshold:temperature_c", "severity": severity}
        | columns
    )


def rollup(minute, entity="d1", **columns):
    key = {
        "event_type": SENSOR,
        "window_start": minute,
        "region": "north",
        "entity_id": entity,
    }
    return key | {"event_count": 1, "computed_at": minute} | columns


def make_facts_df(spark, rows):
    return make_df(spark, FACTS.schema, rows)


def make_anomalies_df(spark, rows):
    return make_df(spark, ANOMALIES.schema, rows)


def make_rollups_df(spark, rows):
    return make_df(spark, ROLLUPS.schema, rows)


def _make_event(event_type, entity_fields, overrides, payload):
    def drop_absent(fields):
        return {key: value for key, value in fields.items() if value is not ABSENT}

    header = {"event_type": event_type, "timestamp": "2024-01-31T12:00:00.250000+00:00"}
    return drop_absent(
        header | entity_fields | {"payload": drop_absent(payload)} | (overrides or {})
    )


def _make_fact(event_type, time, columns):
    defaults = {
        "event_type": event_type,
        "event_time": time,
        "ingested_at": time,
        "region": "north",
    }
    return defaults | columns


def _row_sort_key(row):
    def nulls_first_key(value):
        if value is None:
            return (0, 0)
        return (1, round(value, 6) if isinstance(value, float) else value)

    return [nulls_first_key(value) for value in row]


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
