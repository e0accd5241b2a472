"""Tests that every built-in query expressible in SQL exactly matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import write_with_edge_case_rows
from tests.support import assert_matches_sql
from tidemill.plans import (
    dashboard,
    dashboard_sql,
    detection,
    detection_sql,
    ingest,
    ingest_sql,
    payments,
    payments_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    rollups,
    rollups_sql,
    sensors,
    sensors_sql,
    services,
    services_sql,
    streams,
    streams_sql,
    tables,
    tables_sql,
)

SQL_BY_PLAN = {
    ingest.source_messages: ingest_sql.DELIVERED_ENVELOPES,
    ingest.read_envelope_files: ingest_sql.ENVELOPES_IN_FILES,
    ingest.decode_messages: ingest_sql.DECODED_EVENTS,
    ingest.enrich_events: ingest_sql.INGEST_METADATA,
    ingest.gate_events: ingest_sql.INGESTIBLE_EVENTS,
    ingest.validate_iot: ingest_sql.SENSOR_VALIDATION_RESULTS,
    ingest.validate_log: ingest_sql.LOG_VALIDATION_RESULTS,
    ingest.validate_transaction: ingest_sql.PAYMENT_VALIDATION_RESULTS,
    ingest.route_by_validity: ingest_sql.EVENT_ROUTES,
    ingest.audit_raw_events: ingest_sql.AUDIT_ROWS,
    ingest.flatten_processed_events: ingest_sql.FACT_ROWS,
    ingest.conform_schema: ingest_sql.SCHEMA_CONFORMANCE_COUNTS,
    ingest.ingest_reconciliation: ingest_sql.OUTCOMES_BY_PRODUCER,
    ingest.ingest_audit_table: ingest_sql.AUDIT_ROWS,
    ingest.ingest_fact_table: ingest_sql.FACT_ROWS,
    ingest.dead_letter_messages: ingest_sql.DEAD_LETTERS,
    ingest.quarantine_schema_rejects: detection_sql.QUARANTINED_ROWS,
    ingest.merge_new_messages: ingest_sql.NEW_AUDIT_ROWS,
    ingest.replay_audit_to_facts: ingest_sql.REBUILT_FACTS,
    ingest.ingest_consumer_lag: ingest_sql.CONSUMER_LAG,
    ingest.evolve_fact_schema: ingest_sql.WIDENED_FACTS,
    detection.detect_iot_thresholds: detection_sql.SENSOR_ANOMALIES,
    detection.detect_error_logs: detection_sql.LOG_ANOMALIES,
    detection.detect_high_value_txn: detection_sql.HIGH_VALUE_ANOMALIES,
    detection.detect_flagged_merchant: detection_sql.MERCHANT_ANOMALIES,
    detection.detect_transaction_risks: detection_sql.PAYMENT_ANOMALIES,
    detection.custom_detection_rules: detection_sql.CAUTIOUS_ANOMALIES,
    detection.detect_anomalies: detection_sql.FEED_ANOMALIES,
    detection.filter_alerts: detection_sql.SEVERE_ANOMALIES,
    detection.sink_alerts: detection_sql.STORED_ANOMALY_ALERTS,
    detection.grade_severity: detection_sql.GRADED_READINGS,
    detection.anomaly_rate_by_entity: detection_sql.DAILY_ANOMALY_RATES,
    rollups.rollup_all: rollups_sql.MINUTE_ROLLUPS,
    rollups.rollup_iot: rollups_sql.SENSOR_ROLLUPS,
    rollups.rollup_logs: rollups_sql.LOG_ROLLUPS,
    rollups.rollup_transactions: rollups_sql.PAYMENT_ROLLUPS,
    rollups.latest_rollup_per_key: rollups_sql.LATEST_ROLLUPS,
    rollups.hourly_rollups: rollups_sql.HOURLY_ROLLUPS,
    rollups.rollup_drift_check: rollups_sql.ROLLUP_DRIFT,
    rollups.refresh_rollups: rollups_sql.REFRESHED_ROLLUPS,
    rollups.backfill_rollups: rollups_sql.BACKFILLED_ROLLUPS,
    rollups.sink_rollup_upsert: rollups_sql.UPSERTED_DAYS,
    rollups.scheduled_rollup_runs: rollups_sql.ROLLUPS_AFTER_ALL_RUNS,
    rollups.facts_missed_by_schedule: rollups_sql.SCHEDULE_COVERAGE,
    tables.create_and_load_tables: tables_sql.TABLE_DAYS,
    tables.sink_partitioned_append: tables_sql.STORED_ANOMALIES,
    tables.scan_lookback: tables_sql.LOOKBACK_SCANS,
    tables.apply_retention: tables_sql.RETAINED_DAYS,
    tables.erase_user_data: tables_sql.ERASED_ROW_COUNTS,
    reports.ingest_health: reports_sql.INGEST_HEALTH,
    reports.ingestion_lag: reports_sql.INGESTION_LAG,
    reports.anomalous_devices: reports_sql.OUT_OF_BAND_DEVICES,
    reports.service_error_rates: reports_sql.SERVICE_ERROR_RATES,
    reports.regional_revenue: reports_sql.REGIONAL_REVENUE,
    reports.critical_today: reports_sql.CRITICAL_TODAY,
    reports.recent_anomalies: reports_sql.RECENT_ANOMALIES,
    reports.anomaly_heatmap: reports_sql.ANOMALY_HEATMAP,
    reports.fleet_temperature: reports_sql.FLEET_TEMPERATURE,
    reports.temperature_trend: reports_sql.TEMPERATURE_TREND,
    reports.feed_to_reports: reports_sql.FEED_OVERVIEW,
    dashboard.kpi_events: dashboard_sql.EVENT_KPIS,
    dashboard.kpi_anomalies: dashboard_sql.ANOMALY_KPIS,
    dashboard.iot_trend: dashboard_sql.SENSOR_TREND,
    dashboard.active_device_count: dashboard_sql.ACTIVE_DEVICES,
    dashboard.log_trend: dashboard_sql.LOG_TREND,
    dashboard.transaction_trend: dashboard_sql.PAYMENT_TREND,
    dashboard.transactions_by_region: dashboard_sql.PAYMENTS_BY_REGION,
    dashboard.anomaly_timeline: dashboard_sql.ANOMALY_TIMELINE,
    dashboard.severity_breakdown: dashboard_sql.TIMELINE_SEVERITIES,
    dashboard.anomaly_table: dashboard_sql.ANOMALY_TABLE,
    dashboard.dashboard_refresh: dashboard_sql.PANEL_SUMMARIES,
    streams.stream_ingest: streams_sql.INGESTED_MINUTES,
    streams.stream_envelope_files: streams_sql.FILE_COUNTS,
    streams.stream_anomaly_alerts: streams_sql.ALERT_COVERAGE,
    streams.stream_dedup_messages: streams_sql.UNIQUE_MESSAGES,
    streams.stream_minute_rollups: streams_sql.ON_TIME_ROLLUPS,
    streams.stream_feed_rollups: streams_sql.ON_TIME_FEED_ROLLUPS,
    streams.stream_error_rate_windows: streams_sql.ERROR_WINDOWS,
    streams.stream_device_state: streams_sql.DEVICE_STATE,
    streams.stream_errors_before_declines: streams_sql.DECLINES_AFTER_ERRORS,
    streams.stream_alert_throttle: streams_sql.THROTTLED_ALERTS,
    streams.stream_anomaly_incidents: streams_sql.INCIDENTS,
    streams.stream_alert_delivery: streams_sql.DELIVERED_ALERTS,
    quality.custom_validation_rules: quality_sql.STRICT_VALIDATION_RESULTS,
    quality.custom_rules: quality_sql.RULE_HITS,
    quality.validation_error_breakdown: quality_sql.FAILED_CHECKS,
    quality.payload_schema_drift: quality_sql.FIELD_PROFILE,
    sensors.sensor_rolling_outliers: sensors_sql.ROLLING_OUTLIERS,
    sensors.device_silence_gaps: sensors_sql.READING_GAPS,
    sensors.anomaly_prior_reading: sensors_sql.PRIOR_READINGS,
    sensors.battery_depletion_forecast: sensors_sql.BATTERY_FORECASTS,
    sensors.clipped_sensor_bands: sensors_sql.CLIPPED_BANDS,
    sensors.sensor_joint_outliers: sensors_sql.JOINT_OUTLIERS,
    services.dense_service_series: services_sql.DENSE_SERIES,
    services.error_rate_bursts: services_sql.ERROR_BURSTS,
    services.top_error_messages: services_sql.FREQUENT_ERRORS,
    services.request_traces: services_sql.REQUEST_TRACES,
    payments.transaction_velocity: payments_sql.PAYMENT_BURSTS,
    payments.repeated_transactions: payments_sql.DUPLICATE_PAYMENTS,
    payments.revenue_subtotals: payments_sql.DAILY_STATEMENT,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Yield a comparison future per selected query. Each is small, so they run concurrently."""
    tables_dir = write_with_edge_case_rows(data_dir, tmp_path_factory.mktemp("tables"))
    tests = [item for item in request.session.items if item.module is request.module]

    def compare(query):
        assert_matches_sql(query(spark, tables_dir), SQL_BY_PLAN[query], tables_dir)

    pool = ThreadPoolExecutor(4)
    queries = [test.callspec.params["query"] for test in tests]
    yield {query: pool.submit(compare, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_PLAN, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
