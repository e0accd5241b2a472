"""Tests for the time bounds, sort order and publishing of reports and dashboard panels."""

import json

import pytest

from tests.support import (
    NOON,
    NOW,
    make_anomalies_df,
    anomaly,
    noon_plus,
    make_df,
    collect_dicts,
    rollup,
    make_rollups_df,
    values,
)
from tidemill.functions.times import HOUR
from tidemill.jobs.dashboard import refresh_dashboard
from tidemill.operators import panels, reports
from tidemill.operators.panels import Filters
from tidemill.plans import dashboard as dashboard_plans
from tidemill.plans import reports as report_plans
from tidemill.schemas import AUDIT, LOG, SENSOR


def make_audit_df(spark, rows):
    defaults = {"event_type": SENSOR, "raw_json": "{}", "is_valid": True}
    return make_df(spark, AUDIT.schema, [defaults | row for row in rows])


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (report_plans.ingest_health, "minute", True),
        (report_plans.anomalous_devices, "max_temp", True),
        (report_plans.service_error_rates, "error_rate_pct", True),
        (report_plans.regional_revenue, "revenue_usd", True),
        (report_plans.critical_today, "timestamp", True),
        (report_plans.recent_anomalies, "timestamp", True),
        (report_plans.anomaly_heatmap, "hour_of_day", False),
        (report_plans.fleet_temperature, "window_start", False),
        (report_plans.temperature_trend, "window_start", False),
        (dashboard_plans.iot_trend, "window_start", False),
        (dashboard_plans.log_trend, "window_start", False),
        (dashboard_plans.transaction_trend, "window_start", False),
        (dashboard_plans.anomaly_timeline, "timestamp", True),
        (dashboard_plans.anomaly_table, "timestamp", True),
        (dashboard_plans.severity_breakdown, "count", True),
    ],
)
def test_rows_are_sorted(spark, data_dir, query, column, descending):
    actual = [row[column] for row in collect_dicts(query(spark, data_dir))]
    assert len(actual) > 1
    assert actual == sorted(actual, reverse=descending)


def test_lookback_bound_is_inclusive_for_dashboard_and_exclusive_for_reports(spark):
    audit = make_audit_df(spark, [{"ingested_at": NOW - HOUR, "is_valid": None}])
    assert reports.ingest_health(audit, NOW).isEmpty()
    kpis = panels.kpi_events(
        audit, Filters(lookback_hours=1).bound(NOW.replace(microsecond=5))
    )
    assert values(kpis, "total_events", "invalid_events") == [(1, 0)]


def test_lag_truncates_toward_zero_to_whole_seconds(spark):
    timestamps = [
        "2024-01-31T12:00:00.9Z",
        "2024-01-31T12:00:02Z",
        "2024-01-31 11:59:59",
        "junk",
    ]
    rows = [
        {
            "raw_json": json.dumps({"timestamp": timestamp}),
            "ingested_at": noon_plus(seconds=1.1),
        }
        for timestamp in timestamps
    ]
    lag = reports.ingestion_lag(make_audit_df(spark, rows), NOW)
    assert values(lag, "avg_lag_seconds", "max_lag_seconds") == [(0.67, 2)]


def test_fleet_average_weights_devices_equally(spark):
    rows = [
        rollup(NOON, event_count=3, avg_temperature_c=10),
        rollup(NOON, avg_temperature_c=30),
    ]
    fleet = reports.fleet_temperature(make_rollups_df(spark, rows), NOW)
    assert values(fleet, "fleet_avg_temp", "total_readings") == [(20.0, 4)]


def test_timeline_breaks_ties_deterministically(spark):
    tied_df = make_anomalies_df(
        spark, [anomaly(NOON, f"{i:03d}") for i in reversed(range(501))]
    )
    timeline = panels.anomaly_timeline(tied_df.repartition(7), NOON)
    assert values(timeline, "entity_id") == [f"{i:03d}" for i in range(500)]
    assert values(panels.severity_breakdown(timeline), "severity", "count") == [
        ("HIGH", 500)
    ]
    assert panels.anomaly_timeline(tied_df, NOON, severities=[]).isEmpty()


def test_dashboard_refresh_overwrites_previous_output(spark, tmp_path):
    tables = (
        make_audit_df(spark, [{"ingested_at": NOON}]),
        make_anomalies_df(spark, [anomaly(NOON)]),
        make_rollups_df(spark, [rollup(NOON)]),
    )
    first = refresh_dashboard(*tables, str(tmp_path), NOW)
    assert (len(first), first["iot_trend"].count(), first["anomaly_table"].count()) == (
        10,
        1,
        1,
    )

    only_logs = Filters(event_types=[LOG], severities=["LOW"])
    second = refresh_dashboard(*tables, str(tmp_path), NOW, only_logs)
    assert "iot_trend" not in second
    assert spark.read.parquet(str(tmp_path / "iot_trend")).isEmpty()
    assert second["anomaly_table"].isEmpty()
    assert values(second["kpi_events"], "iot_events") == [1]
    assert values(second["kpi_anomalies"], "high_anomalies") == [1]

    with pytest.raises(ValueError, match="something else"):
        refresh_dashboard(*tables, str(tmp_path.parent), NOW)


@pytest.mark.parametrize(
    "choice",
    [{"lookback_hours": 25}, {"event_types": ["click"]}, {"severities": ["high"]}],
)
def test_invalid_filters_are_rejected(choice):
    with pytest.raises(ValueError):
        Filters(**choice)
