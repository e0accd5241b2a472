"""DuckDB SQL equivalents of the dashboard panel queries."""

from tidemill.plans.inputs_sql import AS_OF_TIMESTAMP, IS_SEVERE
from tidemill.plans.reports_sql import NEWEST_FIRST

_BOUND = f"{AS_OF_TIMESTAMP} - INTERVAL 2 HOUR"


def _rollups_sql(event_type: str) -> str:
    return f"(FROM hourly_aggregates WHERE event_type = '{event_type}' AND window_start >= {_BOUND})"


EVENT_KPIS = f"""
SELECT count(*) FILTER (event_type = 'iot_reading') AS iot_events,
    count(*) FILTER (event_type = 'app_log') AS log_events,
    count(*) FILTER (event_type = 'transaction') AS txn_events,
    count(*) FILTER (is_valid = false) AS invalid_events, count(*) AS total_events
FROM raw_events WHERE ingested_at >= {_BOUND}"""

ANOMALY_KPIS = f"""
SELECT count(*) AS total_anomalies, count(*) FILTER ({IS_SEVERE}) AS high_anomalies
FROM anomalies WHERE timestamp >= {_BOUND}"""

SENSOR_TREND = f"""
SELECT window_start, entity_id AS device_id, avg_temperature_c, avg_humidity_pct, event_count
FROM {_rollups_sql("iot_reading")}"""

ACTIVE_DEVICES = f"""
SELECT count(DISTINCT [entity_id]) AS active_devices FROM {_rollups_sql("iot_reading")}"""

LOG_TREND = f"""
SELECT window_start, entity_id AS service, event_count, error_count, avg_latency_ms,
    error_count / nullif(event_count, 0) * 100 AS error_rate_pct
FROM {_rollups_sql("app_log")}"""

PAYMENT_TREND = f"""
SELECT window_start, entity_id AS payment_method, txn_count, total_amount_usd,
    error_count AS declined_count, region
FROM {_rollups_sql("transaction")}"""

PAYMENTS_BY_REGION = f"""
SELECT region, sum(coalesce(txn_count, 0))::BIGINT AS txn_count
FROM {_rollups_sql("transaction")} WHERE region IS NOT NULL GROUP BY region"""

ANOMALY_TIMELINE = f"""
SELECT * EXCLUDE (region) FROM anomalies
WHERE timestamp >= {_BOUND} AND {IS_SEVERE} ORDER BY {NEWEST_FIRST} LIMIT 500"""

TIMELINE_SEVERITIES = (
    f"SELECT severity, count(*) AS count FROM ({ANOMALY_TIMELINE}) GROUP BY ALL"
)

ANOMALY_TABLE = f"""
SELECT timestamp, severity, event_type, entity_id, anomaly_type, description
FROM ({ANOMALY_TIMELINE}) ORDER BY {NEWEST_FIRST} LIMIT 50"""

PANEL_SUMMARIES = " UNION ALL ".join(
    f"""SELECT '{name}' AS panel, count(*) AS row_count,
        min({time_expr}::TIMESTAMPTZ) AS first_at, max({time_expr}::TIMESTAMPTZ) AS last_at FROM ({query})"""
    for name, query, time_expr in [
        ("kpi_events", EVENT_KPIS, "NULL"),
        ("kpi_anomalies", ANOMALY_KPIS, "NULL"),
        ("iot_trend", SENSOR_TREND, "window_start"),
        ("active_device_count", ACTIVE_DEVICES, "NULL"),
        ("log_trend", LOG_TREND, "window_start"),
        ("transaction_trend", PAYMENT_TREND, "window_start"),
        ("transactions_by_region", PAYMENTS_BY_REGION, "NULL"),
        ("anomaly_timeline", ANOMALY_TIMELINE, "timestamp"),
        ("severity_breakdown", TIMELINE_SEVERITIES, "NULL"),
        ("anomaly_table", ANOMALY_TABLE, "timestamp"),
    ]
)
