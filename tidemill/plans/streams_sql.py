"""DuckDB reference queries for the expected final output of the streaming jobs."""

from tidemill.plans.detection_sql import FEED_ANOMALIES
from tidemill.plans.ingest_sql import AUDIT_ROWS, FACT_ROWS, TRIAGED_LINES
from tidemill.plans.inputs_sql import IS_SEVERE
from tidemill.plans.payments_sql import PAYMENTS
from tidemill.plans.rollups_sql import build_rollup_query
from tidemill.plans.sensors_sql import LATEST_INGESTED_FIRST, READINGS
from tidemill.plans.services_sql import LOGS

INGESTED_MINUTES = f"""
SELECT 'audit' AS table_name, event_type, date_trunc('minute', ingested_at) AS minute,
    count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_count
FROM ({AUDIT_ROWS}) GROUP BY ALL
UNION ALL
SELECT 'facts', event_type, date_trunc('minute', event_time), count(*), 0
FROM ({FACT_ROWS}) GROUP BY ALL"""

FILE_COUNTS = f"""
SELECT file_name, count(*) AS line_count, count(corrupt_line) AS corrupt,
    count(reason) - count(corrupt_line) AS dropped, count(*) - count(reason) AS audited,
    count(*) FILTER (outcome = 'stored_facts') AS facts
FROM ({TRIAGED_LINES}) GROUP BY file_name"""

ALERT_COVERAGE = f"""
SELECT event_type, entity_id, anomaly_type, severity,
    count(*) AS anomaly_count, count(*) FILTER ({IS_SEVERE}) AS alert_count,
    min(timestamp) AS first_at, max(timestamp) AS last_at
FROM ({FEED_ANOMALIES}) GROUP BY ALL"""

UNIQUE_MESSAGES = """
SELECT DISTINCT message_id, publish_time, data FROM bus_messages WHERE message_id <> ''
UNION ALL
SELECT message_id, publish_time, data FROM bus_messages WHERE coalesce(message_id, '') = ''"""

_ON_TIME = "ingested_at < date_trunc('minute', event_time) + INTERVAL 3 MINUTE"
ON_TIME_ROLLUPS = build_rollup_query(f"(FROM processed_events WHERE {_ON_TIME})")
ON_TIME_FEED_ROLLUPS = build_rollup_query(f"(FROM ({FACT_ROWS}) WHERE {_ON_TIME})")

ERROR_WINDOWS = f"""
SELECT service, time_bucket(INTERVAL 15 SECOND, event_time) - to_seconds(shift) AS window_start,
    count(*) AS total_logs, count(*) FILTER (failed) AS errors,
    100 * errors / total_logs AS error_rate_pct,
    errors >= 3 AND 4 * errors >= total_logs AS alerting
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM {LOGS})
GROUP BY service, window_start HAVING errors > 0"""

DEVICE_STATE = f"""
SELECT device_id, count(*) OVER (PARTITION BY device_id) AS readings, event_time AS last_seen,
    temperature_c, humidity_pct, pressure_hpa, battery_pct
FROM {READINGS} WHERE event_time <= ingested_at + INTERVAL 5 MINUTE
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY event_time DESC, {LATEST_INGESTED_FIRST}) = 1"""

DECLINES_AFTER_ERRORS = f"""
WITH declines AS (
    SELECT DISTINCT user_id, transaction_id, event_time AS declined_at
    FROM {PAYMENTS} WHERE status = 'declined' AND user_id <> ''
), errors AS (SELECT DISTINCT user_id, service, event_time FROM {LOGS} WHERE failed)
SELECT user_id, transaction_id, declined_at,
    count(*) AS error_count, max(event_time) AS last_error_at
FROM declines JOIN errors USING (user_id)
WHERE event_time BETWEEN declined_at - INTERVAL 5 MINUTE AND declined_at GROUP BY ALL"""

THROTTLED_ALERTS = f"""
WITH RECURSIVE severe AS (
    SELECT [event_type, entity_id, anomaly_type] AS subject, timestamp, severity
    FROM anomalies WHERE {IS_SEVERE}
), alerts AS (
    SELECT subject, min(timestamp) AS alerted_at FROM severe GROUP BY subject
    UNION ALL
    SELECT subject, min(timestamp) FROM alerts JOIN severe USING (subject)
    WHERE timestamp >= alerted_at + INTERVAL 5 MINUTE GROUP BY subject
)
SELECT a.subject[1] AS event_type, a.subject[2] AS entity_id, a.subject[3] AS anomaly_type,
    alerted_at, count(*) - 1 AS suppressed, min(severity) AS worst_severity
FROM severe s ASOF JOIN alerts a ON s.subject = a.subject AND timestamp >= alerted_at
GROUP BY ALL"""

DELIVERED_ALERTS = f"""
WITH severe AS (
    SELECT severity, anomaly_type, event_type, entity_id, timestamp, description, raw_value,
        threshold, region
    FROM anomalies WHERE {IS_SEVERE}
), paged AS (
    FROM severe SEMI JOIN (SELECT *, alerted_at AS timestamp FROM ({THROTTLED_ALERTS}))
        USING (event_type, entity_id, anomaly_type, timestamp)
    QUALIFY row_number() OVER (
        PARTITION BY event_type, entity_id, anomaly_type, timestamp
        ORDER BY severity, raw_value DESC NULLS LAST, threshold DESC NULLS LAST,
            description DESC NULLS LAST, region DESC NULLS LAST) = 1
)
SELECT 'archive' AS destination, * FROM severe
UNION ALL SELECT 'payments', * FROM severe WHERE event_type = 'transaction'
UNION ALL SELECT 'pager', * FROM paged"""

INCIDENTS = f"""
WITH marked AS (
    SELECT *, timestamp > lag(timestamp) OVER entity + INTERVAL 5 MINUTE AS opens
    FROM anomalies WINDOW entity AS (PARTITION BY event_type, entity_id ORDER BY timestamp)
), numbered AS (
    SELECT *, count(if(opens, 1, NULL)) OVER entity AS incident
    FROM marked WINDOW entity AS (PARTITION BY event_type, entity_id ORDER BY timestamp)
)
SELECT event_type, entity_id, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS anomaly_count, count(*) FILTER ({IS_SEVERE}) AS severe_count
FROM numbered GROUP BY event_type, entity_id, incident"""
