"""DuckDB reference queries for the expected results of table maintenance."""

from tidemill.plans.inputs_sql import AS_OF_TIMESTAMP, day, parse_json_object, text

_ALL_ROWS = """
SELECT 'raw_events' AS table_name, ingested_at AS moment, event_type FROM raw_events
UNION ALL SELECT 'processed_events', event_time, event_type FROM processed_events
UNION ALL SELECT 'anomalies', timestamp, event_type FROM anomalies
UNION ALL SELECT 'hourly_aggregates', window_start, event_type FROM hourly_aggregates"""

TABLE_DAYS = f"""
SELECT table_name, {day("moment")} AS day, event_type,
    count(*) AS row_count, min(moment) AS first_at, max(moment) AS last_at
FROM ({_ALL_ROWS}) GROUP BY ALL"""

STORED_ANOMALIES = "SELECT * FROM anomalies"

RETAINED_DAYS = f"""
SELECT table_name, day, rows_before, if(expired, 0, rows_before) AS rows_after, expired
FROM (
    SELECT table_name, {day("moment")} AS day, count(*) AS rows_before,
        {day("moment")} < {day(AS_OF_TIMESTAMP)} - 90 AS expired
    FROM ({_ALL_ROWS}) GROUP BY ALL
)"""

LOOKBACK_SCANS = f"""
SELECT 'inclusive_all' AS scan_name, * FROM processed_events
WHERE event_time >= {AS_OF_TIMESTAMP} - INTERVAL 24 HOUR
UNION ALL
SELECT 'strict_logs', * FROM processed_events
WHERE event_time > {AS_OF_TIMESTAMP} - INTERVAL 24 HOUR AND event_type = 'app_log'"""

FACT_DAYS = f"""
SELECT {day("event_time")} AS day,
    count(*) AS row_count, min(event_time) AS first_at, max(event_time) AS last_at
FROM processed_events GROUP BY ALL"""

ERASED_ROW_COUNTS = f"""
WITH events AS (
    SELECT 'processed_events' AS table_name, event_time AS moment, event_type, user_id
    FROM processed_events
    UNION ALL
    SELECT 'raw_events', ingested_at, event_type, {text("payload.user_id")}
    FROM (SELECT *, {parse_json_object("raw_json")} AS doc FROM raw_events)
)
SELECT table_name, {day("moment")} AS day, event_type, count(*) AS rows_before,
    count(*) FILTER (user_id IN ('u1000004', 'u1000005', 'u1000009')) AS rows_erased,
    rows_before - rows_erased AS rows_after
FROM events GROUP BY 1, 2, 3"""
