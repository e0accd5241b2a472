"""DuckDB SQL equivalents of the ingestion queries."""

from tidemill.plans.inputs_sql import (
    EVENT_TYPES_SQL,
    AS_OF_TIMESTAMP,
    build_error_list,
    decimal_aggregate,
    parse_json_object,
    json_field_type,
    number,
    parse_iso_timestamp,
    text,
)


def _is_empty_sql(path: str) -> str:
    as_json = f"coalesce((doc -> '$.{path}')::VARCHAR, 'null')"
    return f"""({as_json} IN ('null', '""', 'false', '[]', '{{}}') OR {number(path)} = 0) IS TRUE"""


def _whole_number_sql(path: str) -> str:
    return f"(CASE WHEN {number(path)} % 1 = 0 THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END)"


def _decode_sql(messages: str) -> str:
    return rf"""
    WITH texts AS MATERIALIZED (
        SELECT *, try(decode(from_base64(regexp_replace(data, '\s', '', 'g')))) AS raw_json
        FROM {messages}
    ), documents AS MATERIALIZED (SELECT *, {parse_json_object("raw_json")} AS doc FROM texts)
    SELECT *,
        coalesce(message_id, '') AS known_id,
        coalesce(attributes['source'], 'unknown') AS source,
        coalesce({parse_iso_timestamp("publish_time")}, {AS_OF_TIMESTAMP}) AS ingested_at,
        {text("event_type")} AS event_type,
        CASE
            WHEN doc IS NULL THEN 'undecodable'
            WHEN ({text("event_type")} IN {EVENT_TYPES_SQL}) IS NOT TRUE THEN 'unknown_type'
            WHEN {_is_empty_sql("timestamp")} THEN 'missing_timestamp'
        END AS reason
    FROM documents"""


def _validate_sql(messages: str) -> str:
    temperature_path = "payload.temperature_c"
    level = text("payload.level")
    errors = build_error_list(
        [
            (
                "iot_reading",
                f"{json_field_type(temperature_path)} = 'ABSENT' OR {number(temperature_path)} BETWEEN -50 AND 80",
                "temperature_c out of range",
            ),
            (
                "iot_reading",
                f"{number('payload.humidity_pct')} BETWEEN 0 AND 100",
                "humidity_pct out of range",
            ),
            (
                "app_log",
                f"{level} IN ('INFO', 'WARN', 'ERROR', 'DEBUG')",
                "invalid log level",
            ),
            ("app_log", f"NOT ({_is_empty_sql('payload.message')})", "missing message"),
            ("transaction", f"{number('payload.amount_usd')} >= 0", "negative amount"),
            (
                "transaction",
                f"NOT ({_is_empty_sql('payload.user_id')})",
                "missing user_id",
            ),
        ]
    )
    return f"""
    SELECT *, errors = '[]' AS is_valid
    FROM (SELECT *, {errors} AS errors FROM ({_decode_sql(messages)}))"""


def _flatten_sql(events: str) -> str:
    sensor = "'iot_reading'"
    log = "'app_log'"
    payment = "'transaction'"
    fields = [
        ("device_id", sensor, "device_id", text),
        ("temperature_c", sensor, "payload.temperature_c", number),
        ("humidity_pct", sensor, "payload.humidity_pct", number),
        ("pressure_hpa", sensor, "payload.pressure_hpa", number),
        ("battery_pct", sensor, "payload.battery_pct", _whole_number_sql),
        ("service", log, "service", text),
        ("log_level", log, "payload.level", text),
        ("message", log, "payload.message", text),
        ("request_id", log, "payload.request_id", text),
        ("user_id", f"{log}, {payment}", "payload.user_id", text),
        ("latency_ms", log, "payload.latency_ms", _whole_number_sql),
        ("transaction_id", payment, "transaction_id", text),
        ("amount_usd", payment, "payload.amount_usd", number),
        ("currency", payment, "payload.currency", text),
        ("merchant", payment, "payload.merchant", text),
        ("payment_method", payment, "payload.payment_method", text),
        ("status", payment, "payload.status", text),
    ]
    column_exprs = ", ".join(
        f"CASE WHEN event_type IN ({event_types}) THEN {extract(path)} END AS {name}"
        for name, event_types, path, extract in fields
    )
    type_checks = ", ".join(
        f"""CASE WHEN event_type IN ({event_types}) AND {json_field_type(path)} NOT IN ('ABSENT', 'NULL')
            AND {name} IS NULL THEN '{name}' END"""
        for name, event_types, path, _ in fields
    )
    return f"""
    SELECT *, concat_ws(',',
        CASE WHEN event_time IS NULL THEN 'event_time' END,
        CASE WHEN region_kind NOT IN ('ABSENT', 'NULL', 'VARCHAR') THEN 'region' END,
        {type_checks}) AS bad_columns
    FROM (
        SELECT *, {parse_iso_timestamp(text("timestamp"))} AS event_time, '1.0' AS pipeline_ver,
            coalesce(nullif({json_field_type("region")}, 'ABSENT'), {json_field_type("payload.region")}) AS region_kind,
            CASE
                WHEN {json_field_type("region")} <> 'ABSENT' THEN {text("region")}
                WHEN {json_field_type("payload.region")} <> 'ABSENT' THEN {text("payload.region")}
                ELSE ''
            END AS region,
            {column_exprs}
        FROM ({events})
    )"""


_FACT_COLUMNS = """event_type, event_time, ingested_at, pipeline_ver, region, device_id,
    temperature_c, humidity_pct, pressure_hpa, battery_pct, service, log_level, message,
    request_id, user_id, latency_ms, transaction_id, amount_usd, currency, merchant,
    payment_method, status"""

_OUTCOME = """CASE
    WHEN reason IS NOT NULL THEN reason
    WHEN NOT is_valid THEN 'invalid'
    WHEN bad_columns <> '' THEN 'schema_rejected'
    ELSE 'stored_facts'
END"""

DECODED_MESSAGES = _decode_sql("bus_messages")
_INGESTIBLE = f"SELECT * FROM ({_validate_sql('bus_messages')}) WHERE reason IS NULL"
TRIAGED_MESSAGES = f"""
SELECT *, {_OUTCOME} AS outcome FROM ({_flatten_sql(_validate_sql("bus_messages"))})"""

DELIVERED_ENVELOPES = """
SELECT message_id, publish_time, data, attributes['source'] AS source FROM bus_messages"""

DECODED_EVENTS = f"""
SELECT known_id AS message_id, coalesce(publish_time, '') AS publish_time, source,
    '1.0' AS pipeline_ver, ingested_at, event_type, raw_json
FROM ({DECODED_MESSAGES}) WHERE doc IS NOT NULL"""

INGEST_METADATA = f"""
SELECT event_type, known_id AS message_id, coalesce(publish_time, '') AS publish_time, source,
    '1.0' AS pipeline_ver, ingested_at
FROM ({_INGESTIBLE})"""

INGESTIBLE_EVENTS = (
    f"SELECT known_id AS message_id, event_type, raw_json FROM ({_INGESTIBLE})"
)

_VALIDATION_RESULTS = (
    f"SELECT known_id AS message_id, raw_json, is_valid, errors FROM ({_INGESTIBLE})"
)
SENSOR_VALIDATION_RESULTS = f"{_VALIDATION_RESULTS} WHERE event_type = 'iot_reading'"
LOG_VALIDATION_RESULTS = f"{_VALIDATION_RESULTS} WHERE event_type = 'app_log'"
PAYMENT_VALIDATION_RESULTS = f"{_VALIDATION_RESULTS} WHERE event_type = 'transaction'"

EVENT_ROUTES = f"""
SELECT known_id AS message_id, event_type, is_valid, errors, outcome
FROM ({TRIAGED_MESSAGES}) WHERE reason IS NULL"""

AUDIT_ROWS = f"""
SELECT
    coalesce(nullif({text("transaction_id")}, ''), nullif({text("device_id")}, ''),
        CASE WHEN {json_field_type("service")} = 'ABSENT' THEN '' ELSE {text("service")} END) AS event_id,
    event_type, raw_json, ingested_at, is_valid, errors, source, known_id AS message_id
FROM ({_INGESTIBLE})"""

FACT_ROWS = (
    f"SELECT {_FACT_COLUMNS} FROM ({TRIAGED_MESSAGES}) WHERE outcome = 'stored_facts'"
)

SCHEMA_CONFORMANCE_COUNTS = f"""
SELECT event_type, bad_columns, count(*) AS events
FROM ({TRIAGED_MESSAGES}) WHERE reason IS NULL AND is_valid GROUP BY ALL"""

DEAD_LETTERS = f"""
SELECT message_id, publish_time, data, source, reason
FROM ({DECODED_MESSAGES}) WHERE reason IS NOT NULL"""

OUTCOMES_BY_PRODUCER = f"""
SELECT source, count(*) AS messages,
    count(*) FILTER (outcome = 'undecodable') AS undecodable,
    count(*) FILTER (outcome = 'unknown_type') AS unknown_type,
    count(*) FILTER (outcome = 'missing_timestamp') AS missing_timestamp,
    count(*) FILTER (outcome = 'invalid') AS invalid,
    count(*) FILTER (outcome = 'schema_rejected') AS schema_rejected,
    count(*) FILTER (outcome = 'stored_facts') AS stored_facts
FROM ({TRIAGED_MESSAGES}) GROUP BY source"""

NEW_AUDIT_ROWS = f"""
SELECT * FROM ({AUDIT_ROWS}) offered
WHERE message_id = '' OR NOT EXISTS (FROM raw_events r WHERE r.message_id = offered.message_id)
QUALIFY message_id = ''
    OR row_number() OVER (PARTITION BY message_id ORDER BY ingested_at, raw_json, source) = 1"""

_VALID_AUDIT_EVENTS = f"""
SELECT event_type, ingested_at, {parse_json_object("raw_json")} AS doc
FROM raw_events WHERE is_valid AND event_type IN {EVENT_TYPES_SQL}"""

REBUILT_FACTS = f"""
SELECT {_FACT_COLUMNS} FROM ({_flatten_sql(_VALID_AUDIT_EVENTS)}) WHERE bad_columns = ''"""

CONSUMER_LAG = f"""
WITH stamped AS (
    SELECT * REPLACE (
        {AS_OF_TIMESTAMP} + if({parse_iso_timestamp("publish_time")} <= {AS_OF_TIMESTAMP} - INTERVAL 1 HOUR, -1, 1)
            * INTERVAL 1 HOUR AS ingested_at)
    FROM ({TRIAGED_MESSAGES}) WHERE reason IS NULL
), lags AS (
    SELECT *, if(is_valid, (epoch_us(ingested_at) - epoch_us(event_time)) // 1000000, NULL) AS lag
    FROM stamped
)
SELECT ingested_at, event_type, count(*) AS audit_rows,
    count(*) FILTER (outcome = 'stored_facts') AS fact_rows,
    {decimal_aggregate("avg", "lag")} AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL"""

WIDENED_FACTS = f"""
FROM processed_events
UNION ALL BY NAME
SELECT {_FACT_COLUMNS},
    if(event_type = 'iot_reading', {text("firmware")}, NULL) AS firmware,
    if(event_type = 'iot_reading', {_whole_number_sql("payload.signal_dbm")}, NULL) AS signal_dbm,
    if(event_type = 'transaction' AND {json_field_type("payload.recurring")} = 'BOOLEAN',
        (doc ->> '$.payload.recurring') = 'true', NULL) AS recurring
FROM (SELECT * REPLACE ('1.1' AS pipeline_ver) FROM ({TRIAGED_MESSAGES}))
WHERE outcome = 'stored_facts'"""

_NULLABLE_TEXT_KINDS = "('VARCHAR', 'NULL', 'ABSENT')"
_FILE_ENVELOPES = rf"""
WITH lines AS MATERIALIZED (
    SELECT file_name, line_text, {parse_json_object("line_text")} AS line
    FROM envelope_lines WHERE regexp_matches(line_text, '\S')
), checked AS (
    SELECT file_name, line_text, CASE
        WHEN {json_field_type("messageId", "line")} IN {_NULLABLE_TEXT_KINDS}
            AND {json_field_type("publishTime", "line")} IN {_NULLABLE_TEXT_KINDS}
            AND {json_field_type("data", "line")} IN {_NULLABLE_TEXT_KINDS}
            AND {json_field_type("attributes", "line")} IN ('OBJECT', 'NULL', 'ABSENT')
            AND list_has_all(['VARCHAR', 'NULL'], json_type(line, '$.attributes.*'))
        THEN line END AS doc
    FROM lines
)
SELECT file_name, {text("messageId")} AS message_id, {text("publishTime")} AS publish_time,
    {text("data")} AS data, MAP {{'source': {text("attributes.source")}}} AS attributes,
    CASE WHEN doc IS NULL THEN line_text END AS corrupt_line
FROM checked"""

ENVELOPES_IN_FILES = f"""
SELECT file_name, message_id, publish_time, data, attributes['source'] AS source, corrupt_line
FROM ({_FILE_ENVELOPES})"""

TRIAGED_LINES = f"""
SELECT *, {_OUTCOME} AS outcome FROM ({_flatten_sql(_validate_sql(f"({_FILE_ENVELOPES})"))})"""
