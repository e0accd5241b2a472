"""DuckDB reference SQL for the service queries."""

from tidemill.plans.inputs_sql import AS_OF_TIMESTAMP
from tidemill.plans.rollups_sql import LATEST_ROLLUPS

LOGS = """(
    SELECT *, coalesce(log_level = 'ERROR', false) AS failed
    FROM processed_events WHERE event_type = 'app_log')"""

_HOPS = f"""
SELECT request_id, event_time, coalesce(service, 'unknown') AS service, bool_or(failed) AS failed
FROM {LOGS} WHERE request_id <> '' GROUP BY ALL"""

DENSE_SERIES = f"""
WITH logs AS (FROM ({LATEST_ROLLUPS}) WHERE event_type = 'app_log' AND entity_id IS NOT NULL),
grid AS (
    SELECT service, age, date_trunc('minute', {AS_OF_TIMESTAMP}) - to_minutes(age) AS minute
    FROM (SELECT entity_id AS service, unnest(range(124)) AS age FROM logs GROUP BY entity_id)
), counted AS (
    SELECT service, minute, age, coalesce(sum(event_count), 0)::BIGINT AS event_count,
        coalesce(sum(error_count), 0)::BIGINT AS error_count
    FROM grid LEFT JOIN logs ON entity_id = service AND date_trunc('minute', window_start) = minute
    GROUP BY ALL
)
SELECT * EXCLUDE (age),
    100 * sum(error_count) OVER recent / nullif(sum(event_count) OVER recent, 0)
        AS error_rate_5m_pct
FROM counted WINDOW recent AS (PARTITION BY service ORDER BY minute ROWS 4 PRECEDING)
QUALIFY age < 120"""

ERROR_BURSTS = f"""
SELECT DISTINCT service, event_time, count(*) OVER recent AS window_logs,
    count(if(failed, 1, NULL)) OVER recent AS window_errors,
    100 * window_errors / window_logs AS error_rate_pct
FROM {LOGS} WHERE service IS NOT NULL
WINDOW recent AS (PARTITION BY service ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING)
QUALIFY failed AND window_errors >= 3 AND 4 * window_errors >= window_logs"""

FREQUENT_ERRORS = rf"""
WITH worded AS (
    SELECT service, event_time,
        regexp_extract_all(split_part(coalesce(message, ''), chr(10), 1), '[^ \t\r]+') AS words
    FROM {LOGS} WHERE failed
), patterns AS (
    SELECT service,
        translate(
            coalesce(
                array_to_string([if(regexp_matches(w, '[0-9]'), '#', w) FOR w IN words], ' '), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS pattern,
        count(*) AS occurrences, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM worded GROUP BY ALL
)
SELECT service,
    (row_number() OVER (PARTITION BY service ORDER BY occurrences DESC, pattern))::INT AS rank,
    pattern, occurrences, first_seen, last_seen
FROM patterns QUALIFY rank <= 5"""

REQUEST_TRACES = f"""
SELECT request_id, min(event_time) AS started_at,
    epoch_us(max(event_time)) - epoch_us(min(event_time)) AS duration_us,
    count(*) AS hops, count(*) FILTER (failed) AS failed_hops,
    string_agg(service, '>' ORDER BY event_time, service) AS service_path,
    first(service ORDER BY event_time, service) FILTER (failed) AS first_failed_service
FROM ({_HOPS}) GROUP BY request_id"""
