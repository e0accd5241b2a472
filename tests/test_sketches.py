"""Tests that approximate statistics stay within their error bounds of the exact values."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    make_anomalies_df,
    anomaly,
    noon_plus,
    make_facts_df,
    log_fact,
    collect_dicts,
)
from tidemill.functions.times import MILLISECOND
from tidemill.operators import sketches
from tidemill.plans import inputs
from tidemill.schemas import LOG


@pytest.fixture(autouse=True)
def two_steps(monkeypatch):
    """Force the two-stage sketch merge used for large inputs."""
    monkeypatch.setattr("tidemill.operators.sketches.ONE_STEP_BYTES", 0)


@pytest.fixture(scope="module", params=["sample", "odd rows"])
def facts(request, spark, data_dir):
    if request.param == "sample":
        return inputs.facts(spark, data_dir)
    rng = random.Random(7)
    rows = [log_fact(NOON, "once", latency_ms=-5), log_fact(NOON, "never")]
    for _ in range(20_000):
        time = noon_plus(days=rng.choice([-20, -7, -6, 0]))
        rows.append(
            log_fact(
                time,
                rng.choice(["a", "a", "", None]),
                latency_ms=rng.choice([None, 7, int(rng.paretovariate(0.7))]),
                user_id=rng.choice([None, "", str(rng.randrange(30_000))]),
                ingested_at=time + timedelta(seconds=rng.gauss(1, 2)),
            )
        )
    return make_facts_df(spark, rows)


def is_within_rank_tolerance(value, sorted_values, quantile, tolerance):
    min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
    return (
        value
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + tolerance) * len(sorted_values))
        ]
    )


def test_latency_percentiles(facts):
    latencies = defaultdict(list)
    for row in collect_dicts(facts.orderBy("latency_ms")):
        if row["event_type"] == LOG and row["latency_ms"] is not None:
            latencies[row["service"]].append(row["latency_ms"])

    actual = collect_dicts(sketches.latency_percentiles(facts).orderBy("percentile"))
    assert len(actual) == 101 * len(latencies)
    for service, sorted_latencies in latencies.items():
        rows = [row for row in actual if row["service"] == service]
        percentiles = [row["latency_ms"] for row in rows]
        assert {row["samples"] for row in rows} == {len(sorted_latencies)}
        assert (percentiles[0], percentiles[100], percentiles) == (
            sorted_latencies[0],
            sorted_latencies[-1],
            sorted(percentiles),
        )
        assert all(
            is_within_rank_tolerance(v, sorted_latencies, p / 100, 0.002)
            for p, v in enumerate(percentiles)
        )


def test_lag_percentiles(facts):
    lags = defaultdict(list)
    for row in collect_dicts(facts):
        lag = int((row["ingested_at"] - row["event_time"]) / MILLISECOND)
        lags[row["ingested_at"].date(), row["event_type"]].append(lag)

    actual = collect_dicts(sketches.lag_percentiles(facts))
    assert len(actual) == len(lags)
    for row in actual:
        sorted_lags = sorted(lags[row["day"], row["event_type"]])
        assert (row["events"], row["max_lag_ms"]) == (len(sorted_lags), sorted_lags[-1])
        assert row["sub_second"] == sum(lag < 1000 for lag in sorted_lags)
        assert all(
            is_within_rank_tolerance(row[f"p{p}_lag_ms"], sorted_lags, p / 100, 0.002)
            for p in (50, 95, 99)
        )


def test_active_users(facts):
    users = defaultdict(list)
    for row in collect_dicts(facts):
        if row["user_id"]:
            users[row["event_time"].date()].append(row["user_id"])

    actual = collect_dicts(sketches.active_users(facts))
    assert sorted(row["day"] for row in actual) == sorted(users)
    for row in actual:
        weekly_users = {
            user
            for days_ago in range(7)
            for user in users[row["day"] - timedelta(days=days_ago)]
        }
        assert row["events"] == len(users[row["day"]])
        assert row["users_1d"] == pytest.approx(
            len(set(users[row["day"]])), rel=0.03, abs=1
        )
        assert row["users_7d"] == pytest.approx(len(weekly_users), rel=0.03, abs=1)


def assert_finds_heavy_hitters(anomalies):
    counts = Counter(
        tuple(row) for row in anomalies.select("event_type", "entity_id").collect()
    )
    total = counts.total()
    heavy_hitters = collect_dicts(sketches.find_heavy_hitters(anomalies))
    actual = {(row["event_type"], row["entity_id"]): row for row in heavy_hitters}
    assert actual
    assert {
        key for key, count in counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for key, row in actual.items():
        assert counts[key] >= 0.004 * total
        assert abs(row["estimated_count"] - counts[key]) <= 0.001 * total
        assert row["total_anomalies"] == total


def test_heavy_hitters_on_sample_data(spark, data_dir):
    assert_finds_heavy_hitters(inputs.anomalies(spark, data_dir))


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    entity = (
        F.when(row_id % 200 == 0, "just enough")
        .when((row_id % 200 == 1) & (row_id < 79_000), "too few")
        .when(row_id % 200 < 60, "")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(100_000).withColumns(
        {"event_type": F.lit("odd type"), "entity_id": entity}
    )
    assert_finds_heavy_hitters(df)


def test_heavy_hitters_on_empty_and_single_row_input(spark):
    assert (
        collect_dicts(sketches.find_heavy_hitters(make_anomalies_df(spark, []))) == []
    )
    assert_finds_heavy_hitters(make_anomalies_df(spark, [anomaly(NOON)]))
