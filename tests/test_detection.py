"""Tests for anomaly detection rules and alerts."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import (
    ABSENT,
    NOW,
    make_anomalies_df,
    anomaly,
    assert_matches_sql,
    assert_same_rows,
    noon_plus,
    make_facts_df,
    feed,
    log_event,
    payment_event,
    reading,
    collect_dicts,
    sensor_event,
    values,
)
from tidemill.jobs.detection import detect_and_alert, emit_alerts
from tidemill.operators.alerts import parse_alerts
from tidemill.operators.decode import PAYLOAD, decode
from tidemill.operators.detect import (
    AnomalyRule,
    detect,
    find_breaches,
    build_finding,
    grade_readings,
)
from tidemill.plans.detection import publish_alerts
from tidemill.plans.detection_sql import FEED_ALERTS
from tidemill.rules import STANDARD_RULES, NormalRange, rules_from_config
from tidemill.schemas import ANOMALIES, LOG

# Severity thresholds below and above each metric's normal range, in order of increasing severity.
SEVERITY_THRESHOLDS = {
    "temperature_c": ([-10, -17.5, -32.5, -55], [50, 57.5, 72.5, 95]),
    "humidity_pct": ([10, -0.625, -21.875, -53.75], [95, 105.625, 126.875, 158.75]),
    "pressure_hpa": ([980, 971.25, 953.75, 927.5], [1050, 1058.75, 1076.25, 1102.5]),
}


def collect_breaches(spark, events, *column_names, rules=STANDARD_RULES):
    """Return a list of breaches per event, with each breach as a tuple of the given columns."""
    breaches = collect_dicts(find_breaches(decode(feed(spark, events), NOW), rules))
    return [
        [
            tuple(row[name] for name in column_names)
            for row in breaches
            if int(row["message_id"]) == i
        ]
        for i in range(len(events))
    ]


def test_severity_thresholds_are_exclusive(spark):
    severities = [None, "LOW", "MEDIUM", "HIGH", "CRITICAL"]
    events, expected = [], []
    for metric, thresholds_by_side in SEVERITY_THRESHOLDS.items():
        for offset, thresholds in zip((-0.001, 0.001), thresholds_by_side):
            for i, threshold in enumerate(thresholds):
                for value, severity in [
                    (threshold, severities[i]),
                    (threshold + offset, severities[i + 1]),
                ]:
                    events.append(sensor_event(**{metric: value}))
                    expected.append(
                        [(f"threshold:{metric}", severity, thresholds[0])]
                        if severity
                        else []
                    )
    assert (
        collect_breaches(spark, events, "anomaly_type", "severity", "threshold")
        == expected
    )


def test_anomaly_descriptions(spark):
    events = [
        sensor_event(temperature_c=55, humidity_pct=96.0, pressure_hpa=950.25),
        sensor_event({"device_id": ABSENT}, temperature_c=200, humidity_pct="99"),
        log_event(level="ERROR", message="\N{FIRE}" * 200),
        log_event(level="ERROR", message=None),
        log_event(level="ERROR "),
        payment_event(amount_usd=12345.6, merchant="Unknown"),
    ]
    assert [
        [text for (text,) in breaches]
        for breaches in collect_breaches(spark, events, "description")
    ] == [
        [
            "temperature_c=55 outside [-10,50] on d1",
            "humidity_pct=96.0 outside [10,95] on d1",
            "pressure_hpa=950.25 outside [980,1050] on d1",
        ],
        ["temperature_c=200 outside [-10,50] on unknown"],
        ["ERROR in web: " + "\N{FIRE}" * 120],
        ["ERROR in web: "],
        [],
        [
            "Transaction $12345.60 exceeds threshold $2000.0",
            "Transaction with flagged merchant: Unknown",
        ],
    ]


def test_payment_rules(spark):
    events = [
        payment_event(amount_usd=amount) for amount in (2000, 2000.01, 10000, 10000.01)
    ]
    events += [
        payment_event(merchant="Unknown", amount_usd=amount)
        for amount in (ABSENT, None, "9999")
    ]
    events.append(payment_event(merchant="unknown"))
    assert collect_breaches(
        spark, events, "severity", "raw_value", "threshold", "region"
    ) == [
        [],
        [("HIGH", 2000.01, 2000, "")],
        [("HIGH", 10000, 2000, "")],
        [("CRITICAL", 10000.01, 2000, "")],
        [("MEDIUM", 0, None, "")],
        [("MEDIUM", None, None, "")],
        [("MEDIUM", None, None, "")],
        [],
    ]


def test_quarantines_anomalies_missing_entity_or_timestamp(spark, warehouse):
    top_level_overrides = [
        {"timestamp": ABSENT},
        {"timestamp": None},
        {"service": 7, "timestamp": "junk"},
    ]
    messages_df = feed(
        spark,
        [log_event(overrides, level="ERROR") for overrides in top_level_overrides],
    )
    for _ in range(2):
        detect_and_alert(messages_df, warehouse, "batch", NOW)
    assert values(warehouse.anomalies.read(), "timestamp") == [noon_plus(seconds=1)]
    quarantined_df = warehouse.quarantine.read()
    assert values(quarantined_df, "bad_columns") == ["entity_id,timestamp", "timestamp"]
    assert warehouse.alerts.read().count() == 1


def test_loads_rules_from_config(spark):
    rules = rules_from_config(
        {
            "bands": {"signal_dbm": [-90, -30]},
            "log_levels": ["WARN"],
            "flagged_merchants": [],
        }
    )
    events = [
        sensor_event(signal_dbm=-95, temperature_c=70),
        log_event(level="WARN"),
        log_event(level="ERROR"),
        payment_event(merchant="Unknown"),
    ]
    breaches = collect_breaches(spark, events, "anomaly_type", rules=rules)
    assert breaches == [[("threshold:signal_dbm",)], [("error_log",)], [], []]


def test_supports_custom_detectors(spark):
    def slow_request_detector(_rules):
        def check_latency(latency):
            return build_finding(
                latency > 1000, "slow", "LOW", F.lit("Slow request"), latency, 1000
            )

        return [AnomalyRule(LOG, PAYLOAD["latency_ms"].number(), check_latency)]

    events_df = decode(feed(spark, [log_event(latency_ms=1500), log_event()]), NOW)
    assert values(
        detect(events_df, detectors=[slow_request_detector]), "entity_id", "raw_value"
    ) == [("web", 1500)]


def test_zero_width_range_yields_low_severity(spark):
    facts_df = make_facts_df(
        spark, [reading(NOW, battery_pct=level) for level in (100, 1)]
    )
    severity_df = grade_readings(facts_df, [NormalRange("battery_pct", 100, 100)])
    assert values(severity_df, "severity", "readings", "min_value") == [("LOW", 1, 1.0)]
    with pytest.raises(ValueError, match="ends before it starts"):
        NormalRange("battery_pct", 1, 0)


def test_alert_includes_all_anomaly_fields(spark, warehouse):
    severe_df = make_anomalies_df(
        spark, [anomaly(noon_plus(microseconds=123456), description='a "b"\nü\\')]
    )
    low_severity_df = make_anomalies_df(spark, [anomaly(NOW, severity="LOW")])
    emit_alerts(severe_df.union(low_severity_df), warehouse.alerts.write, "b")
    alerts_df = parse_alerts(warehouse.alerts.read())

    assert_same_rows(alerts_df.drop("body"), severe_df)
    body = json.loads(alerts_df.first().body)
    assert list(body) == ANOMALIES.columns
    assert (body["timestamp"], body["region"]) == (
        "2024-01-31T12:00:00.123456+00:00",
        None,
    )


def test_writes_no_messages_when_there_are_no_alerts(spark, warehouse, tmp_path):
    medium_severity_df = make_anomalies_df(spark, [anomaly(NOW, severity="MEDIUM")])
    emit_alerts(medium_severity_df, warehouse.alerts.write, "batch")
    assert warehouse.alerts.read().isEmpty()
    assert not list(tmp_path.rglob("part-*"))


def test_published_alerts_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        publish_alerts(spark, data_dir).drop("body"), FEED_ALERTS, data_dir
    )
