"""Tests for ingesting envelopes into audit and fact tables. All invalid messages are synthetic."""

import json
from datetime import timedelta

import pytest

from tests.support import (
    ABSENT,
    NOW,
    assert_same_rows,
    noon_plus,
    envelope,
    feed,
    make_df,
    is_cache_materialized,
    log_event,
    payment_event,
    collect_dicts,
    sensor_event,
    values,
)
from tidemill.jobs.chain import process_feed
from tidemill.jobs.concurrency import run_together
from tidemill.jobs.ingest import ingest, merge_backlog, store_all
from tidemill.jobs.migration import rebuild_facts
from tidemill.operators.triage import triage
from tidemill.operators.validate import revalidate
from tidemill.rules import NumberBetween, checks_from_config
from tidemill.schemas import AUDIT, SENSOR

STORED = {"outcome": "stored_facts"}
UNDECODABLE = {"outcome": "undecodable"}
VALID_DATA = envelope(json.dumps(sensor_event()) + " ")["data"]


def invalid_outcome(*errors):
    return {"outcome": "invalid", "errors": json.dumps(errors), "is_valid": False}


def schema_rejected_outcome(bad_columns):
    return {"outcome": "schema_rejected", "is_valid": True, "bad_columns": bad_columns}


CASES = {
    "no data": ({"data": None}, UNDECODABLE),
    "bad base64": ({"data": "%%" + VALID_DATA}, UNDECODABLE),
    "bad utf-8": (envelope(b'{"event_type": "\xff"}'), UNDECODABLE),
    "cut-off json": (envelope('{"event_type": "iot_'), UNDECODABLE),
    "a list": (envelope(json.dumps([sensor_event()])), UNDECODABLE),
    "a null": (envelope("null"), UNDECODABLE),
    "wrapped base64": ({"data": f" {VALID_DATA[:20]}\r\n{VALID_DATA[20:]}\n"}, STORED),
    "type in capitals": (
        sensor_event({"event_type": "IOT_READING"}),
        {"outcome": "unknown_type"},
    ),
    "type before timestamp": ({"payload": {}}, {"outcome": "unknown_type"}),
    "no timestamp": (
        sensor_event({"timestamp": ABSENT}),
        {"outcome": "missing_timestamp"},
    ),
    "zero timestamp": (
        sensor_event({"timestamp": 0}),
        {"outcome": "missing_timestamp"},
    ),
    "blank timestamp": (
        sensor_event({"timestamp": " "}),
        schema_rejected_outcome("event_time"),
    ),
    "numeric timestamp": (
        sensor_event({"timestamp": 1706702400}),
        schema_rejected_outcome("event_time"),
    ),
    "lower limits": (sensor_event(temperature_c=-50, humidity_pct=0), STORED),
    "upper limits": (sensor_event(temperature_c=80, humidity_pct=100), STORED),
    "past both limits": (
        sensor_event(temperature_c=80.01, humidity_pct=-0.01),
        invalid_outcome("temperature_c out of range", "humidity_pct out of range"),
    ),
    "absent temperature": (
        sensor_event(temperature_c=ABSENT),
        STORED | {"temperature_c": None},
    ),
    "null temperature": (
        sensor_event(temperature_c=None),
        invalid_outcome("temperature_c out of range"),
    ),
    "quoted temperature": (
        sensor_event(temperature_c="20"),
        invalid_outcome("temperature_c out of range"),
    ),
    "boolean humidity": (
        sensor_event(humidity_pct=True),
        invalid_outcome("humidity_pct out of range"),
    ),
    "list as payload": (
        sensor_event({"payload": [1]}),
        invalid_outcome("humidity_pct out of range"),
    ),
    "whole battery": (sensor_event(battery_pct=64.0), STORED | {"battery_pct": 64}),
    "several misfits": (
        sensor_event(
            {"region": 1, "device_id": 7}, pressure_hpa="high", battery_pct=64.5
        ),
        schema_rejected_outcome("region,device_id,pressure_hpa,battery_pct")
        | {"event_id": ""},
    ),
    "another family's fields": (
        sensor_event({"service": "web"}, amount_usd="junk"),
        STORED | {"service": None, "amount_usd": None, "event_id": "d1"},
    ),
    "bad log": (
        log_event(level="error", message=""),
        invalid_outcome("invalid log level", "missing message"),
    ),
    "blank message": (log_event(message=" "), STORED | {"message": " ", "region": ""}),
    "long message": (
        log_event(message="ü\n" * 50_000),
        STORED | {"message": "ü\n" * 50_000},
    ),
    "numeric message": (log_event(message=5), schema_rejected_outcome("message")),
    "null service": (log_event({"service": None}), STORED | {"event_id": None}),
    "free payment": (
        payment_event(amount_usd=0),
        STORED | {"region": "south", "event_id": "t1"},
    ),
    "bad payment": (
        payment_event(amount_usd=ABSENT, user_id=""),
        invalid_outcome("negative amount", "missing user_id"),
    ),
    "null region on top": (payment_event({"region": None}), STORED | {"region": None}),
    "transport time": (
        sensor_event(),
        {"ingested_at": noon_plus(seconds=1), "source": "hub"},
    ),
    "bare envelope": (
        {"data": VALID_DATA},
        {
            "ingested_at": NOW,
            "source": "unknown",
            "publish_time": "",
            "pipeline_ver": "1.0",
        },
    ),
}


@pytest.fixture(scope="module")
def messages(spark):
    return feed(spark, [message for message, _ in CASES.values()])


@pytest.fixture(scope="module")
def fates(messages):
    return dict(
        zip(
            CASES,
            collect_dicts(triage(messages, NOW).orderBy("message_id")),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_message_triage_outcome(fates, case):
    _, expected = CASES[case]
    assert {name: fates[case][name] for name in expected} == expected


def test_reprocessing_a_batch_is_idempotent(messages, fates, warehouse):
    def count_outcomes(*outcomes):
        return sum(row["outcome"] in outcomes for row in fates.values())

    first_run_rows = collect_dicts(process_feed(messages, warehouse, "batch", NOW))
    assert_same_rows(process_feed(messages, warehouse, "batch", NOW), first_run_rows)

    assert warehouse.facts.read().count() == count_outcomes("stored_facts")
    assert sum(row["event_count"] for row in first_run_rows) == count_outcomes(
        "stored_facts"
    )
    assert warehouse.audit.read().count() == count_outcomes(
        "stored_facts", "invalid", "schema_rejected"
    )
    quarantined_df = warehouse.quarantine.read().filter(
        "target_table = 'processed_events'"
    )
    assert quarantined_df.count() == count_outcomes("schema_rejected")
    dead_letters = collect_dicts(warehouse.dead_letters.read().orderBy("message_id"))
    assert len(dead_letters) == count_outcomes(
        "undecodable", "unknown_type", "missing_timestamp"
    )
    assert (dead_letters[0]["publish_time"], dead_letters[2]["attributes"]) == (
        None,
        [("source", "hub")],
    )


def test_later_batch_updates_existing_rollups(spark, warehouse):
    process_feed(feed(spark, [sensor_event(temperature_c=10)]), warehouse, "first", NOW)
    process_feed(
        feed(spark, [sensor_event(temperature_c=20)]), warehouse, "second", NOW
    )
    assert values(warehouse.rollups.read(), "event_count", "avg_temperature_c") == [
        (2, 15.0)
    ]


def test_backlog_merge_deduplicates_by_id_and_keeps_messages_without_id(
    spark, warehouse
):
    def make_envelope(message_id, second):
        publish_time = f"2024-01-31T12:00:{second:02d}Z"
        return envelope(log_event(), message_id=message_id, publish_time=publish_time)

    existing_message = envelope(
        log_event(), message_id="known", publish_time="2023-12-01T00:00:00Z"
    )
    merge_backlog(feed(spark, [existing_message]), warehouse, "history", NOW)
    message_ids = ["known", "new", "new", "", None]
    backlog_df = feed(
        spark,
        [make_envelope(message_id, 9 - i) for i, message_id in enumerate(message_ids)],
    )

    inserted_df = merge_backlog(backlog_df, warehouse, "first", NOW)
    assert values(inserted_df, "message_id", "ingested_at") == [
        ("", noon_plus(seconds=5)),
        ("", noon_plus(seconds=6)),
        ("new", noon_plus(seconds=7)),
    ]
    assert values(
        merge_backlog(backlog_df, warehouse, "second", NOW), "message_id"
    ) == ["", ""]
    assert warehouse.audit.read().count() == 6


def test_batch_cache_is_materialized_before_concurrent_writes(
    spark, warehouse, monkeypatch
):
    triaged_df = triage(feed(spark, [sensor_event()]), NOW)
    cache_states = []

    def record_cache_state_and_run(session, writes):
        cache_states.append(is_cache_materialized(triaged_df))
        run_together(session, writes)

    monkeypatch.setattr("tidemill.jobs.ingest.run_together", record_cache_state_and_run)
    store_all(triaged_df, warehouse, "batch")
    assert cache_states and all(cache_states)


def test_routes_duplicate_null_and_empty_batches_to_expected_outputs(spark, warehouse):
    events = [
        sensor_event(),
        sensor_event(humidity_pct=101),
        sensor_event(battery_pct=64.5),
    ]
    batches = {
        "empty": [],
        "unaudited": [
            {"message_id": None, "data": None},
            {"message_id": "", "data": ""},
        ]
        * 2,
        "repeated": [envelope(event, message_id="same") for event in events] * 2,
    }
    for batch_id, envelopes in batches.items():
        ingest(feed(spark, envelopes), warehouse, batch_id, NOW)
    outputs = (
        warehouse.audit,
        warehouse.facts,
        warehouse.quarantine,
        warehouse.dead_letters,
    )
    assert [output.read().count() for output in outputs] == [6, 2, 2, 4]


def test_facts_rebuilt_from_audit_log_match_ingested_facts(messages, warehouse):
    ingest(messages, warehouse, "batch", NOW)
    ingested_rows = collect_dicts(warehouse.facts.read())
    for _ in range(2):
        assert_same_rows(
            rebuild_facts(warehouse.audit.read(), warehouse).facts.read(), ingested_rows
        )


def test_revalidates_audit_rows_with_custom_checks(spark):
    check_config = {"field": "battery_pct", "error": 'battery "low"', "low": 90}
    checks = checks_from_config({SENSOR: [{"kind": "number_between"} | check_config]})
    assert checks == {SENSOR: (NumberBetween(**check_config),)}

    raw_events = [
        (SENSOR, json.dumps(sensor_event())),
        ("other", "{}"),
        ("other", "[]"),
    ]
    raw_events += [
        ("other", "{} junk"),
        ("other", "{}{}"),
        ("other", "{}, 1]"),
        ("other", " {}\n"),
    ]
    rows = [
        {
            "event_type": event_type,
            "raw_json": raw_json,
            "ingested_at": NOW + timedelta(seconds=i),
        }
        for i, (event_type, raw_json) in enumerate(raw_events)
    ]
    results = collect_dicts(
        revalidate(make_df(spark, AUDIT.schema, rows), checks).orderBy("ingested_at")
    )
    errors = [json.loads(row["errors"]) for row in results]
    assert errors == [['battery "low"'], [], *[["unreadable event"]] * 4, []]
