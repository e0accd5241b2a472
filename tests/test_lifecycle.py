"""Warehouse lifecycle tests: rebuilds, schema evolution, user erasure and ingestion timestamps."""

import json
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructField, StructType

from tests.support import (
    NOON,
    NOW,
    assert_same_rows,
    noon_plus,
    list_data_files,
    make_facts_df,
    feed,
    make_df,
    log_fact,
    log_event,
    payment_fact,
    reading,
    sensor_event,
    stopped_at,
    values,
)
from tidemill.jobs import ingest, maintenance, migration
from tidemill.jobs.erasure import erase_users
from tidemill.operators.decode import Clock
from tidemill.operators.flatten import FactField
from tidemill.operators.reports import ingestion_lag
from tidemill.schemas import AUDIT, BIGINT, FACTS, LOG, SENSOR, STRING
from tidemill.sources.locations import Location
from tidemill.sources.warehouse import Warehouse

SIGNAL_FIELD = FactField("signal", SENSOR, ["payload", "signal"], BIGINT)


def make_audit_df(spark, raw_events, ingested_at=NOON):
    common_fields = {"event_type": LOG, "ingested_at": ingested_at, "is_valid": True}
    return make_df(
        spark,
        AUDIT.schema,
        [common_fields | {"raw_json": raw_json} for raw_json in raw_events],
    )


def test_rebuild_replaces_previous_rebuild_without_modifying_live_table(
    spark, warehouse
):
    def rebuild_from_events(*events):
        migration.rebuild_facts(
            make_audit_df(spark, map(json.dumps, events)), warehouse
        )

    def get_rebuild_state():
        rebuild = migration.get_latest_rebuild(warehouse)
        return (
            values(rebuild.facts.read(), "message"),
            rebuild.quarantine.read().count(),
        )

    warehouse.facts.append(
        make_facts_df(spark, [log_fact(NOON, message="loaded")]), "history"
    )
    rebuild_from_events(
        log_event({"timestamp": "2024-01-01T00:00:00Z"}, message="a"),
        log_event(latency_ms="?"),
    )
    with stopped_at(Warehouse, "set_aside"):
        rebuild_from_events(log_event(message="unfinished"))
    assert get_rebuild_state() == (["a"], 1)
    rebuild_from_events()
    assert get_rebuild_state() == ([], 0)
    rebuild_from_events(log_event(message="b"))
    assert get_rebuild_state() == (["b"], 0)
    assert values(warehouse.facts.read(), "message") == ["loaded"]

    backup_path = migration.promote_rebuild(warehouse)
    assert values(warehouse.facts.read(), "message") == ["b"]
    assert values(spark.read.parquet(backup_path), "message") == ["loaded"]


def test_added_column_is_populated_for_new_rows_and_preserved_by_compaction(
    spark, warehouse
):
    warehouse.facts.append(
        make_facts_df(spark, [reading(NOON, pipeline_ver="1.0")]), "history"
    )
    original_contents = {
        file: file.read_bytes() for file in list_data_files(warehouse.facts)
    }
    for _ in range(2):
        migration.add_fact_columns(warehouse, [SIGNAL_FIELD], "1.1")

    reopened = Warehouse(spark, warehouse.location.path)
    events = [sensor_event(signal=value) for value in (-64.0, -64.5, "-64", None)]
    ingest.ingest(feed(spark, [*events, log_event(signal=1)]), reopened, "newer", NOW)
    assert all(
        file.read_bytes() == content for file, content in original_contents.items()
    )

    reopened.facts.append(
        make_facts_df(spark, [reading(NOON, pipeline_ver="1.0")]), "older-writer"
    )
    assert maintenance.compact(reopened.stored_tables()[FACTS.name])
    actual = values(warehouse.facts.read(), "pipeline_ver", "signal")
    assert actual == [("1.0", None)] * 2 + [("1.1", None)] * 4 + [("1.1", -64)]


def test_schema_evolution_rejects_incompatible_changes(warehouse):
    migration.add_fact_columns(warehouse, [SIGNAL_FIELD], "1.1")
    for name in ("signal", "battery_pct", "Region", "outcome"):
        with pytest.raises(ValueError):
            migration.add_fact_columns(
                warehouse, [FactField(name, SENSOR, ["x"], STRING)], "2"
            )
    required_field = StructField("needed", STRING, nullable=False)
    for schema in (
        FACTS.schema,
        StructType([*warehouse.facts.spec.schema, required_field]),
    ):
        with pytest.raises(ValueError):
            warehouse.facts.evolve(schema)
    assert warehouse.facts.spec.columns == [*FACTS.columns, "signal"]


def test_erasure_deletes_only_target_user_rows_after_interruption(spark, warehouse):
    target_events = [
        '{"payload": {"user_id": "u1"}}',
        r'{"payload": {"user_id": "u\u0031"}}',
    ]
    other_events = [
        '{"user_id": "u1"}',
        '{"payload": {"user_id": 7}}',
        target_events[0][:-1],
        target_events[0] + "x",
    ]
    warehouse.audit.append(
        make_audit_df(spark, target_events + other_events), "history"
    )
    retained_rows = [
        log_fact(NOON, user_id="u1 ", message="u1"),
        log_fact(NOON),
        payment_fact(noon_plus(days=-1), user_id="U1"),
    ]
    erased_rows = [log_fact(NOON, user_id="u1")] * 2 + [
        payment_fact(noon_plus(days=-2), user_id="7")
    ]
    warehouse.facts.append(make_facts_df(spark, retained_rows + erased_rows), "history")
    unaffected_files = list_data_files(warehouse.facts, "2024-01-30")

    with stopped_at(Location, "move_to", 2):
        erase_users(warehouse, ["u1", "7"])
    assert sum(values(erase_users(warehouse, ["u1", "7"]), "rows_erased")) == len(
        erased_rows
    )
    assert values(warehouse.audit.read(), "raw_json") == sorted(other_events)
    assert_same_rows(warehouse.facts.read(), make_facts_df(spark, retained_rows))
    assert list_data_files(warehouse.facts, "2024-01-30") == unaffected_files
    assert maintenance.find_orphaned_folders(warehouse.facts) == []

    files_before_rerun = list_data_files(warehouse.facts)
    assert sum(values(erase_users(warehouse, ["u1", "7"]), "rows_erased")) == 0
    assert list_data_files(warehouse.facts) == files_before_rerun


def test_ingestion_lag_reflects_consumer_delay(spark, warehouse):
    processing_time = noon_plus(hours=1, seconds=1)
    ingest.ingest(
        feed(spark, [log_event()]), warehouse, "batch", NOW, clock=processing_time
    )
    assert values(
        ingestion_lag(warehouse.audit.read(), processing_time), "max_lag_seconds"
    ) == [3600]


def test_retried_batch_preserves_original_processing_time(spark, warehouse):
    messages_df = feed(spark, [log_event()])
    start_time = datetime.now(UTC)
    with stopped_at(ingest, "store_facts"):
        ingest.ingest(messages_df, warehouse, "batch", NOW, clock=Clock.PROCESSING)
    ingest.ingest(messages_df, warehouse, "batch", NOW, clock=Clock.PROCESSING)
    [ingested_at] = values(warehouse.audit.read(), "ingested_at")
    assert ingested_at >= start_time and values(
        warehouse.facts.read(), "ingested_at"
    ) == [ingested_at]
