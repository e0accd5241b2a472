"""DuckDB reference SQL for the data quality queries."""

from tidemill.plans.detection_sql import CAUTIOUS_ANOMALIES
from tidemill.plans.ingest_sql import DECODED_MESSAGES
from tidemill.plans.inputs_sql import (
    build_error_list,
    parse_json_object,
    json_field_type,
    number,
    text,
)

_EVENTS = f"SELECT *, {parse_json_object('raw_json')} AS doc FROM raw_events"

_PRESSURE = "payload.pressure_hpa"
_STRICT_ERRORS = build_error_list(
    [
        (
            "iot_reading",
            f"{number('payload.temperature_c')} BETWEEN -30 AND 60",
            "temperature_c out of range",
        ),
        (
            "iot_reading",
            f"{json_field_type(_PRESSURE)} = 'ABSENT' OR {number(_PRESSURE)} BETWEEN 870 AND 1085",
            "pressure_hpa out of range",
        ),
        (
            "app_log",
            f"{text('payload.level')} IN ('INFO', 'WARN', 'ERROR', 'FATAL')",
            "invalid log level",
        ),
        ("app_log", f"{text('payload.request_id')} <> ''", "missing request_id"),
        (
            "transaction",
            f"{number('payload.amount_usd')} BETWEEN 0.01 AND 20000",
            "amount_usd out of range",
        ),
        (
            "transaction",
            f"{text('payload.status')} IN ('approved', 'declined')",
            "invalid status",
        ),
    ]
)

STRICT_VALIDATION_RESULTS = f"""
SELECT message_id, event_type, ingested_at, is_valid AS was_valid,
    failures = '[]' AS is_valid, failures AS errors
FROM (
    SELECT *, if(doc IS NULL, '["unreadable event"]', {_STRICT_ERRORS}) AS failures FROM ({_EVENTS})
)"""

RULE_HITS = f"""
SELECT 'validation' AS stage, event_type, rule, count(*) AS hits
FROM (
    SELECT event_type, unnest(({_STRICT_ERRORS}) ->> '$[*]') AS rule
    FROM ({DECODED_MESSAGES}) WHERE reason IS NULL
) GROUP BY ALL
UNION ALL
SELECT 'detection', event_type, anomaly_type, count(*) FROM ({CAUTIOUS_ANOMALIES}) GROUP BY ALL"""

FAILED_CHECKS = f"""
WITH counted AS (
    SELECT *, TRY_CAST(errors AS JSON) AS listed,
        count(*) OVER (PARTITION BY source, event_type) AS total_events
    FROM raw_events
), failed AS (
    SELECT *, unnest(list_distinct(listed ->> '$[*]')) AS error
    FROM counted WHERE list_has_all(['VARCHAR'], json_type(listed, '$[*]'))
)
SELECT source, event_type, error, count(*) AS failures, total_events,
    100 * count(*) / total_events AS failure_pct,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM failed GROUP BY source, event_type, error, total_events"""

FIELD_PROFILE = f"""
WITH documents AS (
    SELECT *, count(*) OVER (PARTITION BY event_type) AS total
    FROM ({_EVENTS}) WHERE doc IS NOT NULL
), objects AS (
    SELECT event_type, ingested_at, total, 'event' AS scope, doc FROM documents
    UNION ALL
    SELECT event_type, ingested_at, total, 'payload', doc -> '$.payload'
    FROM documents WHERE {json_field_type("payload")} = 'OBJECT'
), fields AS (
    SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM objects
)
SELECT event_type, scope, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS events, 100 * count(*) / max(total) AS share_pct,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM fields GROUP BY ALL"""
