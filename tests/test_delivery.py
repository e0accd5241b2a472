"""Tests for exactly-once alert delivery to custom destinations, including after failures."""

from datetime import timedelta

import pytest

from tests.streams import StreamHarness
from tests.support import (
    NOON,
    NOW,
    make_anomalies_df,
    anomaly,
    noon_plus,
    feed,
    is_cache_materialized,
    log_event,
    stopped_at,
    values,
)
from tidemill.jobs import delivery
from tidemill.jobs.delivery import Destination, Dispatcher
from tidemill.jobs.detection import detect_and_alert
from tidemill.operators.alerts import parse_alerts, filter_severe_anomalies
from tidemill.schemas import ANOMALIES, PAYMENT
from tidemill.sources.batches import BatchCommitLog
from tidemill.sources.tables import Table
from tidemill.streaming.anomalies import start_alert_delivery

COOLDOWN = timedelta(minutes=5)


class RecordingSink:
    """Test sink that records alert descriptions and can simulate an outage."""

    def __init__(self, is_down=False):
        self.is_down, self.received = is_down, []

    def __call__(self, messages_df, _delivery_id):
        if self.is_down:
            raise ConnectionError("down on purpose")
        self.received += values(parse_alerts(messages_df), "description")


def make_delivery_stream(warehouse, base_dir, destinations, failures):
    def start_query(stream_df, warehouse, progress):
        dispatcher = Dispatcher(warehouse, destinations, failures.append)
        return start_alert_delivery(stream_df, dispatcher, progress)

    return StreamHarness(
        warehouse, base_dir, start_query, ANOMALIES.name, ANOMALIES.schema
    )


def test_failed_delivery_is_reported_and_retried_without_blocking_others(
    warehouse, tmp_path
):
    archive_sink = RecordingSink()
    desk_sink = RecordingSink(is_down=True)
    failures = []
    destinations = [
        Destination("all", archive_sink),
        Destination("desk", desk_sink, {"event_type": PAYMENT}),
    ]
    stream = make_delivery_stream(warehouse, tmp_path, destinations, failures)
    payment_anomaly = anomaly(NOON, event_type=PAYMENT, description="paid")
    stream.deliver(
        [
            payment_anomaly,
            payment_anomaly,
            anomaly(NOON, description="hot"),
            anomaly(NOON, severity="LOW"),
        ]
    )
    assert (archive_sink.received, desk_sink.received) == (["hot", "paid", "paid"], [])
    assert [failure.destination for failure in failures] == ["desk"]

    desk_sink.is_down = False
    for _ in range(2):
        stream.resume()
    assert (archive_sink.received, desk_sink.received) == (
        ["hot", "paid", "paid"],
        ["paid", "paid"],
    )


def test_throttled_destination_gets_most_severe_anomaly_per_alert_across_batches(
    warehouse, tmp_path
):
    pager_sink = RecordingSink()
    destinations = [Destination("pager", pager_sink, pause=COOLDOWN)]
    stream = make_delivery_stream(warehouse, tmp_path, destinations, [])
    stream.deliver(
        [
            anomaly(NOON - COOLDOWN, description="first"),
            anomaly(NOON, raw_value=9, description="tie"),
        ]
    )
    assert pager_sink.received == ["first"]

    second_batch = [
        anomaly(NOON, severity="CRITICAL", description="stronger tie"),
        anomaly(NOON, severity="CRITICAL"),
        anomaly(noon_plus(minutes=4), severity="CRITICAL", description="covered"),
        anomaly(NOON + COOLDOWN, description="last"),
    ]
    stream.deliver_and_die(second_batch, Table, "revise")
    stream.resume()
    Dispatcher(warehouse, destinations).flush()
    assert pager_sink.received == ["first", "stronger tie", "last"]


def test_batch_cache_is_materialized_before_concurrent_delivery(
    spark, warehouse, monkeypatch
):
    anomalies_df = make_anomalies_df(spark, [anomaly(NOON)])
    cache_states = []
    monkeypatch.setattr(
        delivery,
        "run_together",
        lambda *_: cache_states.append(
            is_cache_materialized(filter_severe_anomalies(anomalies_df))
        ),
    )
    Dispatcher(warehouse, [Destination("all", RecordingSink())]).dispatch(
        anomalies_df, "batch"
    )
    assert cache_states == [True]


@pytest.mark.parametrize(("pause", "count"), [(None, 4), (COOLDOWN, 3)])
def test_only_retry_reads_outbox_and_payload_matches_first_attempt(
    spark, warehouse, pause, count
):
    attempts, from_outbox = [], []

    def failing_sink(messages_df, _delivery_id):
        attempts.append(
            values(parse_alerts(messages_df), "body", "severity", "event_type")
        )
        from_outbox.append(
            any("/outbox_desk/" in file for file in messages_df.inputFiles())
        )
        raise ConnectionError("down on purpose")

    rows = [
        *[anomaly(NOON)] * 2,
        anomaly(
            noon_plus(microseconds=1),
            "",
            description="",
            raw_value=-0.0,
            threshold=float("nan"),
        ),
        anomaly(
            noon_plus(days=-400),
            severity="CRITICAL",
            description="zu heiß\n🔥",
            region="東",
        ),
        anomaly(NOON, severity=None),
    ]
    dispatcher = Dispatcher(
        warehouse, [Destination("desk", failing_sink, {}, pause, await_ties=False)]
    )
    dispatcher.dispatch(make_anomalies_df(spark, []), "empty")
    dispatcher.dispatch(make_anomalies_df(spark, rows), "odd")
    dispatcher.flush()
    assert from_outbox == [False, True]
    assert len(attempts[0]) == count and attempts[0] == attempts[1]


def test_throttled_delivery_does_not_increase_partition_count(spark, warehouse):
    partition_counts = []

    def record_partition_count(messages_df, _delivery_id):
        partition_counts.append(messages_df.rdd.getNumPartitions())

    anomalies_df = make_anomalies_df(
        spark, [anomaly(noon_plus(seconds=i), f"d{i}") for i in range(20)]
    )
    dispatcher = Dispatcher(
        warehouse, [Destination("pager", record_partition_count, pause=COOLDOWN)]
    )
    dispatcher.dispatch(anomalies_df.coalesce(1), "batch")
    assert partition_counts == [1]


def test_retried_batch_delivers_alerts_stored_by_first_attempt(spark, warehouse):
    sink = RecordingSink()
    dispatcher = Dispatcher(warehouse, [Destination("all", sink)])
    with stopped_at(BatchCommitLog, "finish"):
        dispatcher.dispatch(
            make_anomalies_df(spark, [anomaly(NOON, description="stored")]), "batch"
        )
    for _ in range(2):
        dispatcher.dispatch(
            make_anomalies_df(spark, [anomaly(NOON, description="other")]), "batch"
        )
    assert sink.received == ["stored"]


def test_detection_sends_alerts_to_custom_sink(spark, warehouse):
    sink = RecordingSink()
    detect_and_alert(
        feed(spark, [log_event(level="ERROR")]), warehouse, "batch", NOW, sink=sink
    )
    assert sink.received == ["ERROR in web: ok"]
    assert warehouse.alerts.read().isEmpty()


@pytest.mark.parametrize(
    "choice", [{"name": "../up"}, {"name": "a", "attributes": {"color": "x"}}]
)
def test_rejects_invalid_destinations(choice):
    with pytest.raises(ValueError):
        Destination(send=RecordingSink(), **choice)
