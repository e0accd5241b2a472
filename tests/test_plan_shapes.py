"""Tests for the physical plan properties that keep queries fast on large data."""

import re

import pytest

from tests.support import physical_plan
from tidemill.operators import ordered, sensors, skew
from tidemill.plans import (
    dashboard,
    detection,
    ingest,
    inputs,
    quality,
    reports,
    rollups,
    services,
)
from tidemill.scratch import materialize

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def count_shuffles(plan):
    """Count shuffles, excluding the round-robin repartitioning used to parallelize small inputs."""
    return len(re.findall(r"Exchange (hash|range|Single)", plan))


@pytest.fixture
def static_planning(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.usefixtures("static_planning")
@pytest.mark.parametrize(
    "query",
    [
        ingest.audit_raw_events,
        ingest.flatten_processed_events,
        detection.custom_detection_rules,
        quality.custom_validation_rules,
    ],
)
def test_events_are_parsed_once_in_compiled_code_without_a_shuffle(
    spark, data_dir, capsys, query
):
    result = query(spark, data_dir)
    plan = physical_plan(result)
    assert (plan.count("FileScan"), plan.count("parseJson"), count_shuffles(plan)) == (
        1,
        1,
        0,
    )
    assert "Python" not in plan

    result.explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    assert sizes and all(0 < int(size) < MAX_COMPILED_METHOD_BYTES for size in sizes)


def test_rollup_all_uses_one_scan_and_one_shuffle(spark, data_dir):
    plan = physical_plan(rollups.rollup_all(spark, data_dir))
    assert (
        plan.count("FileScan"),
        plan.count("HashAggregate"),
        count_shuffles(plan),
    ) == (1, 2, 1)


def test_report_prunes_columns_and_pushes_down_time_filter(spark, data_dir, capsys):
    reports.service_error_rates(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PushedFilters: .*GreaterThan\(event_time", plan)
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert read_columns == [
        "event_type",
        "event_time",
        "service",
        "log_level",
        "latency_ms",
    ]


@pytest.mark.parametrize(
    "query", [reports.recent_anomalies, dashboard.anomaly_timeline]
)
def test_top_n_queries_avoid_full_sort(spark, data_dir, query):
    plan = physical_plan(query(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "query", [rollups.latest_rollup_per_key, services.top_error_messages]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, data_dir))
    )


def test_rule_dry_run_parses_feed_once(spark, data_dir):
    plan = physical_plan(quality.custom_rules(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("parseJson")) == (1, 1)


@pytest.fixture
def fact_scans(monkeypatch):
    """Return a function counting fact table scans in a result and its materialized inputs."""
    plans = []

    def record_plan_and_materialize(df):
        plans.append(physical_plan(df))
        return materialize(df)

    def count_scans(result):
        return len(
            re.findall("FileScan.*device_id", "".join([*plans, physical_plan(result)]))
        )

    for module in (ordered, skew):
        monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    return count_scans


def test_rolling_outliers_with_hot_key_scans_once_for_baselines_and_once_for_rows(
    spark, data_dir, fact_scans
):
    result = sensors.rolling_outliers(inputs.facts(spark, data_dir), hot_key_rows=100)
    assert "_middle_" in physical_plan(result) and fact_scans(result) == 2


def test_prior_reading_with_hot_key_scans_facts_once(spark, data_dir, fact_scans):
    tables = inputs.anomalies(spark, data_dir), inputs.facts(spark, data_dir)
    result = sensors.with_prior_reading(*tables, hot_key_rows=100)
    assert "_inherited" in physical_plan(result) and fact_scans(result) == 1
