"""Tests for alert throttling against a sequential Python reference implementation."""

import random
from datetime import timedelta

import pytest

from tests.support import make_anomalies_df, anomaly, noon_plus, values
from tidemill.operators.throttle import throttle_alerts


def reference_throttle(rows, cooldown):
    alerts = []
    for row in sorted(rows, key=lambda row: (row["entity_id"], row["timestamp"])):
        entity, time, severity = row["entity_id"], row["timestamp"], row["severity"]
        if severity == "LOW":
            continue
        if not alerts or alerts[-1][0] != entity or time >= alerts[-1][1] + cooldown:
            alerts.append((entity, time, []))
        alerts[-1][2].append(severity)
    return [
        (
            entity,
            time,
            len(severities) - 1,
            "CRITICAL" if "CRITICAL" in severities else "HIGH",
        )
        for entity, time, severities in alerts
    ]


@pytest.mark.parametrize(
    ("seconds", "crowded_pack"), [(7.5, 200), (7.5, 3), (0.25, 200)]
)
def test_throttle_matches_reference_regardless_of_preaggregation(
    spark, seconds, crowded_pack
):
    rng = random.Random(11)
    severities = ["HIGH"] * 200 + ["LOW"] * 20 + ["CRITICAL"]
    bursts = [
        ("a", range(4000), 2000),
        ("a", range(5000, 7000), 900),
        ("b", range(9000), 40),
    ]
    rows = [
        anomaly(noon_plus(milliseconds=10 * step), entity, rng.choice(severities))
        for entity, steps, count in bursts
        for step in rng.choices(steps, k=count)
    ]
    cooldown = timedelta(seconds=seconds)
    alerts_df = throttle_alerts(
        make_anomalies_df(spark, rows), cooldown, crowded_pack=crowded_pack
    )
    actual = values(
        alerts_df, "entity_id", "alerted_at", "suppressed", "worst_severity"
    )
    assert actual == reference_throttle(rows, cooldown)
