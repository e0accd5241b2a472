"""Streaming tests for late, out-of-order and duplicate input, and for crash recovery."""

import json
import os
import random
from datetime import UTC, datetime, timedelta
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.streams import StreamHarness
from tests.support import (
    NOON,
    NOW,
    TICK,
    anomaly,
    assert_matches_sql,
    noon_plus,
    list_data_files,
    envelope,
    is_cache_materialized,
    log_fact,
    log_event,
    payment_fact,
    reading,
    collect_dicts,
    rollup,
    make_rollups_df,
    sensor_event,
    unreadable,
    values,
)
from tidemill.jobs.concurrency import meanwhile
from tidemill.operators.rollups import merge_partials
from tidemill.plans import inputs, streams_sql
from tidemill.schemas import ANOMALIES, ENVELOPE_SCHEMA, FACTS
from tidemill.sources.envelopes import stream_envelopes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming import anomalies, facts, feed
from tidemill.streaming.progress import StreamConfig
from tidemill.streaming.rollups import (
    ROLLUP_PARTIALS,
    start_feed_rollups,
    start_rollups,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with short time slices so that related rows span partitions."""
    return Warehouse(spark, str(tmp_path / "warehouse"), slice_minutes=3)


@pytest.fixture
def stream(warehouse, tmp_path):
    stream_ids = count()

    def make_harness(job, table_name, schema):
        return StreamHarness(
            warehouse, tmp_path / str(next(stream_ids)), job, table_name, schema
        )

    return make_harness


def random_time_near_midnight(rng, minutes):
    return noon_plus(hours=12, seconds=15 * rng.randint(-4 * minutes, 4 * minutes))


def test_ingest_recovers_from_crash_between_audit_and_fact_writes(stream, warehouse):
    harness = stream(feed.start_ingest, "bus_messages", ENVELOPE_SCHEMA)
    valid = envelope(sensor_event())
    invalid = envelope(sensor_event(humidity_pct=101))
    harness.deliver_and_die([valid, invalid, {"data": "%"}], warehouse.facts, "append")
    assert warehouse.audit.read().count() == 2

    harness.deliver([valid])
    assert values(warehouse.audit.read(), "is_valid") == [False, True, True]
    assert (warehouse.facts.read().count(), warehouse.dead_letters.read().count()) == (
        2,
        1,
    )

    stream(feed.start_ingest, "bus_messages", ENVELOPE_SCHEMA).deliver([valid])
    assert warehouse.facts.read().count() == 3


def test_restart_skips_processed_files_and_reads_new_files_of_any_age(
    spark, warehouse, tmp_path
):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, mtime in [("first.jsonl", 1_700_000_000), ("older.jsonl", 1_000_000_000)]:
        (landing / name).write_text(
            json.dumps({"data": envelope(log_event())["data"]}) + "\n{"
        )
        os.utime(landing / name, (mtime, mtime))
        messages_df = stream_envelopes(spark, str(landing))
        config = StreamConfig(str(tmp_path / "progress"))
        feed.start_ingest(messages_df, warehouse, config).awaitTermination()

    file_counts = values(
        warehouse.file_tallies.read(), "file_name", "corrupt", "audited"
    )
    assert file_counts == [("first.jsonl", 1, 1), ("older.jsonl", 1, 1)]
    assert values(warehouse.corrupt_lines.read(), "corrupt_line") == ["{", "{"]
    assert (warehouse.audit.read().count(), warehouse.dead_letters.read().count()) == (
        2,
        0,
    )


def test_detection_writes_anomalies_before_alerts_and_is_idempotent(stream, warehouse):
    harness = stream(feed.start_detection, "bus_messages", ENVELOPE_SCHEMA)
    harness.deliver_and_die(
        [envelope(log_event(level="ERROR"))] * 2, warehouse.alerts, "write"
    )
    assert (warehouse.anomalies.read().count(), warehouse.alerts.read().count()) == (
        2,
        0,
    )
    harness.resume()
    assert (warehouse.anomalies.read().count(), warehouse.alerts.read().count()) == (
        2,
        2,
    )


def test_deduplication_state_persists_across_restarts(stream, warehouse):
    rows = [
        {
            "message_id": msg_id,
            "publish_time": time,
            "data": data,
            "attributes": {"source": "hub"},
        }
        for msg_id in ("a", "", None)
        for time in ("2020-01-01T00:00:00Z", "2020-01-01T00:00:00", "", None)
        for data in ("", None)
    ]
    harness = stream(feed.start_deduplication, "bus_messages", ENVELOPE_SCHEMA)
    harness.deliver_and_die(rows[::2] * 2)
    harness.deliver(rows)

    deduplicated_df = warehouse.table(feed.UNIQUE_MESSAGES).read()
    actual_df = deduplicated_df.select("message_id", "publish_time", "data")
    assert_matches_sql(actual_df, streams_sql.UNIQUE_MESSAGES, harness.data_dir)
    assert set(values(deduplicated_df, "attributes.source")) == {"hub"}


def test_rollups_update_despite_clock_skew_without_state_operators(stream, warehouse):
    def make_reading(event_time, ingested_at, temperature=10):
        return reading(event_time, ingested_at=ingested_at, temperature_c=temperature)

    future = noon_plus(days=30)
    cutoff = noon_plus(minutes=3)
    next_day = noon_plus(days=1)
    harness = stream(partial(start_rollups, as_of=cutoff), FACTS.name, FACTS.schema)
    harness.deliver(
        [
            make_reading(NOON, NOON),
            make_reading(future, NOON),
            make_reading(NOON, future),
        ]
    )
    harness.deliver_and_die([make_reading(NOON, noon_plus(minutes=1))])
    harness.deliver(
        [make_reading(NOON, cutoff - TICK, 40), make_reading(NOON, cutoff, 99)]
    )

    harness.job = partial(start_rollups, as_of=next_day)
    harness.deliver([make_reading(next_day, next_day)])
    query = harness.deliver([make_reading(future, next_day, 20)])

    assert values(
        warehouse.rollups.read(), "window_start", "event_count", "avg_temperature_c"
    ) == [
        (NOON, 3, 20.0),
        (next_day, 1, 10.0),
        (future, 2, 15.0),
    ]
    assert query.lastProgress.stateOperators == []


def test_future_event_and_ingest_times_do_not_drop_backlog_rows(stream, warehouse):
    harness = stream(
        partial(start_rollups, as_of=noon_plus(days=1)), FACTS.name, FACTS.schema
    )
    harness.deliver([reading(NOON), reading(noon_plus(days=30))])
    partials_table = warehouse.table(ROLLUP_PARTIALS)
    harness.deliver_and_die(
        [reading(NOON), reading(noon_plus(days=-9))], partials_table, "revise"
    )
    harness.deliver([reading(NOON)])
    counts = values(warehouse.rollups.read(), "window_start", "event_count")
    assert counts == [(noon_plus(days=-9), 1), (NOON, 3), (noon_plus(days=30), 1)]


def test_merge_covers_only_existing_slices_and_is_cached_before_writes(
    stream, monkeypatch
):
    merged_dfs, snapshots = [], []

    def spy_merge_partials(*args):
        merged_dfs.append(merge_partials(*args))
        return merged_dfs[-1]

    def spy_meanwhile(session, upsert):
        snapshots.append(
            (
                is_cache_materialized(merged_dfs[-1]),
                values(merged_dfs[-1], "window_start", "events"),
            )
        )
        return meanwhile(session, upsert)

    harness = stream(partial(start_rollups, as_of=NOW), FACTS.name, FACTS.schema)
    harness.deliver([reading(NOON)])
    monkeypatch.setattr("tidemill.streaming.rollups.merge_partials", spy_merge_partials)
    monkeypatch.setattr("tidemill.streaming.rollups.meanwhile", spy_meanwhile)
    harness.deliver(
        [reading(noon_plus(minutes=minute)) for minute in (-1, 0, 2, 3, 1440)]
    )
    assert snapshots == [(True, [(NOON, 2), (noon_plus(minutes=2), 1)])]


def test_rollup_upsert_is_null_safe_and_replaces_only_matched_rows(
    spark, stream, warehouse
):
    before = noon_plus(hours=-1)
    after = noon_plus(hours=1)
    pre_epoch = noon_plus(days=-25_000)
    existing = [
        rollup(before, entity, region=None, event_count=9) for entity in (None, "other")
    ]
    warehouse.rollups.append(make_rollups_df(spark, existing * 2), "history")

    def make_null_key_readings(*times):
        return [reading(time, None, region=None) for time in times]

    harness = stream(partial(start_rollups, as_of=NOON), FACTS.name, FACTS.schema)
    harness.deliver(
        [*make_null_key_readings(NOON, NOON, pre_epoch), reading(NOON, "", region=None)]
    )
    harness.job = partial(start_rollups, as_of=NOW)
    harness.deliver([])
    harness.deliver(make_null_key_readings(pre_epoch, before, NOON, after, after))

    rollups_df = warehouse.rollups.read()
    assert values(
        rollups_df, "window_start", "entity_id", "event_count", "computed_at"
    ) == [
        (pre_epoch, None, 2, NOW),
        (before, None, 1, NOW),
        *[(before, "other", 9, before)] * 2,
        (NOON, None, 3, NOW),
        (NOON, "", 1, NOON),
        (after, None, 2, NOW),
    ]


def test_new_windows_between_many_existing_slices_are_counted_once(stream, warehouse):
    times = [noon_plus(minutes=3 * i) for i in range(80)]
    harness = stream(partial(start_rollups, as_of=NOW), FACTS.name, FACTS.schema)
    harness.deliver(map(reading, times[::2]))
    harness.deliver(map(reading, times))
    counts = values(warehouse.rollups.read(), "window_start", "event_count")
    assert counts == list(zip(times, [2, 1] * 40))


@pytest.mark.parametrize(
    ("job", "source", "name", "delivery", "sql"),
    [
        (
            start_rollups,
            inputs.facts,
            "processed_events",
            "least(2, greatest(0, (1706702400 - unix_seconds(ingested_at)) div 5000))",
            streams_sql.ON_TIME_ROLLUPS,
        ),
        (
            start_feed_rollups,
            inputs.messages,
            "bus_messages",
            "pmod(hash(data), 3)",
            streams_sql.ON_TIME_FEED_ROLLUPS,
        ),
    ],
    ids=["facts newest first", "feed in any order"],
)
def test_rollups_are_independent_of_arrival_order(
    spark, data_dir, tmp_path, job, source, name, delivery, sql
):
    source_df = source(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    harness = StreamHarness(
        warehouse, tmp_path, partial(job, as_of=NOW), name, source_df.schema
    )
    for batch_index in range(3):
        harness.deliver(source_df.filter(F.expr(delivery) == batch_index))
    assert_matches_sql(warehouse.rollups.read(), sql, data_dir)


def test_undated_and_late_messages_read_only_their_own_slices(stream, warehouse):
    def make_message(time):
        return {
            "message_id": "a",
            "publish_time": time and time.isoformat(),
            "data": "",
        }

    times = [None, *(noon_plus(hours=-hours) for hours in (0, 1, 2, 71, 72))]
    harness = stream(feed.start_deduplication, "bus_messages", ENVELOPE_SCHEMA)
    harness.deliver(map(make_message, times))
    table = warehouse.table(feed.UNIQUE_MESSAGES)
    other_files = [
        file
        for file in list_data_files(table, "2024*")
        if "slice=0720" not in str(file)
    ]
    assert len(other_files) == 3
    with unreadable(other_files):
        harness.deliver(map(make_message, [None, NOON, NOW, noon_plus(hours=-72)]))
    assert table.read().count() == len(times) + 1


def test_late_anomaly_merges_into_long_incident_without_reading_later_days(
    stream, warehouse
):
    long_incident = [
        anomaly(noon_plus(days=-9, minutes=5 * step)) for step in range(600)
    ]
    later_anomalies = [anomaly(noon_plus(days=-days, minutes=7)) for days in range(6)]
    harness = stream(anomalies.start_incidents, ANOMALIES.name, ANOMALIES.schema)
    harness.deliver(long_incident + later_anomalies)
    table = warehouse.table(anomalies.INCIDENTS)
    with unreadable(list_data_files(table)[1:]):
        harness.deliver(
            [
                anomaly(noon_plus(days=-9, minutes=-5)),
                anomaly(noon_plus(days=-8, seconds=1)),
            ]
        )
    assert values(table.read(), "anomaly_count") == [1] * 6 + [602]


def windows_with_errors(warehouse):
    return warehouse.table(facts.ERROR_WINDOWS).read().filter("errors > 0")


def matched_declines(warehouse):
    return warehouse.table(facts.DECLINES_AFTER_ERRORS).read()


@pytest.mark.parametrize(
    ("job", "result", "sql"),
    [
        (facts.start_error_windows, windows_with_errors, streams_sql.ERROR_WINDOWS),
        (facts.start_device_state, facts.read_device_state, streams_sql.DEVICE_STATE),
        (
            facts.start_decline_matching,
            matched_declines,
            streams_sql.DECLINES_AFTER_ERRORS,
        ),
    ],
    ids=["error windows", "device state", "declines after errors"],
)
def test_fact_streams_are_independent_of_arrival_order(
    stream, warehouse, job, result, sql
):
    rng = random.Random(8)
    choice = rng.choice
    rows = []
    for _ in range(70):
        log_time, payment_time, reading_time = (
            random_time_near_midnight(rng, 20) for _ in range(3)
        )
        user = {"user_id": choice(["u1", "u1", "u2", "", None])}
        measures = {
            "temperature_c": choice([1, 2, None]),
            "battery_pct": choice([5, None]),
        }
        payment = {
            "status": choice(["declined", None]),
            "transaction_id": choice(["t", None]),
        }
        rows += [
            log_fact(
                log_time,
                choice(["web", None]),
                choice(["ERROR", "ERROR", "INFO", None]),
                **user,
            ),
            payment_fact(payment_time, **payment, **user),
            reading(
                reading_time,
                choice(["d1", "", None]),
                ingested_at=noon_plus(hours=12),
                **measures,
            ),
        ]
    harness = stream(job, FACTS.name, FACTS.schema)
    harness.deliver(rows[:180])
    harness.deliver_and_die(rows[170:200])
    harness.deliver(rows[200:])
    assert_matches_sql(result(warehouse), sql, harness.data_dir)


def test_device_state_appends_small_batches_and_merges_large_batches(stream, warehouse):
    def make_device_readings(time, num_devices):
        return [reading(time, f"device-{i}", battery_pct=i) for i in range(num_devices)]

    table = warehouse.table(facts.DEVICE_STATE)
    harness = stream(facts.start_device_state, FACTS.name, FACTS.schema)
    harness.deliver(make_device_readings(NOON, 2_000))
    with unreadable(list(Path(table.location.path).glob("part=*/*.parquet"))):
        harness.deliver(make_device_readings(NOW, 1))
    assert table.read().count() == 2_001

    harness.deliver(make_device_readings(NOON, 3_000))
    assert table.read().count() == 3_000
    first_device_df = facts.read_device_state(warehouse).filter("battery_pct = 0")
    assert values(first_device_df, "readings", "last_seen") == [(3, NOW)]


def test_late_anomaly_merges_two_incidents_across_midnight(stream, warehouse):
    midnight = noon_plus(hours=12)
    gap = timedelta(minutes=5)
    table = warehouse.table(anomalies.INCIDENTS)
    harness = stream(anomalies.start_incidents, ANOMALIES.name, ANOMALIES.schema)
    isolated_time = midnight + 2 * gap + TICK
    harness.deliver(
        [anomaly(time) for time in (midnight - gap, midnight + gap, isolated_time)]
    )
    assert table.read().count() == 3

    harness.deliver_and_die([anomaly(midnight, severity="LOW")] * 2)
    harness.resume()
    assert values(
        table.read(), "started_at", "ended_at", "anomaly_count", "severe_count"
    ) == [
        (midnight - gap, midnight + gap, 4, 2),
        (isolated_time, isolated_time, 1, 1),
    ]


def test_stream_handles_min_and_max_timestamps(stream, warehouse):
    boundary_rows = [
        anomaly(time.replace(tzinfo=UTC)) for time in (datetime.min, datetime.max)
    ]
    harness = stream(anomalies.start_incidents, ANOMALIES.name, ANOMALIES.schema)
    for _ in range(2):
        harness.deliver(boundary_rows)
    assert values(warehouse.table(anomalies.INCIDENTS).read(), "anomaly_count") == [
        2,
        2,
    ]


def test_throttle_keeps_cooldown_across_batches_and_counts_late_rows(stream, warehouse):
    rng = random.Random(9)
    times = sorted(random_time_near_midnight(rng, 25) for _ in range(150))
    severities = ["HIGH"] * 8 + ["CRITICAL", "LOW"]
    rows = [anomaly(t, rng.choice("aaab"), rng.choice(severities)) for t in times]
    table = warehouse.table(anomalies.THROTTLED_ALERTS)
    harness = stream(anomalies.start_alert_throttle, ANOMALIES.name, ANOMALIES.schema)
    harness.deliver(rows[:70])
    harness.deliver_and_die(rows[69:])
    harness.resume()
    assert_matches_sql(table.read(), streams_sql.THROTTLED_ALERTS, harness.data_dir)

    count_before = sum(alert["suppressed"] + 1 for alert in collect_dicts(table.read()))
    harness.deliver([anomaly(times[0] - TICK, "a"), anomaly(times[40], "a")])
    assert (
        sum(alert["suppressed"] + 1 for alert in collect_dicts(table.read()))
        == count_before + 2
    )
    alert_times = values(table.read().filter("entity_id = 'a'"), "alerted_at")
    assert all(
        later - earlier >= timedelta(minutes=5)
        for earlier, later in pairwise(alert_times)
    )
