"""DuckDB SQL equivalents of the detection queries."""

from tidemill.plans.ingest_sql import DECODED_MESSAGES, TRIAGED_MESSAGES
from tidemill.plans.inputs_sql import (
    IS_SEVERE,
    day,
    json_field_type,
    number,
    parse_iso_timestamp,
    text,
)

_COLUMNS = """event_type, entity_id, timestamp, anomaly_type, severity, description,
    raw_value::DOUBLE AS raw_value, threshold::DOUBLE AS threshold, region"""

_AMOUNT = f"""(CASE WHEN {json_field_type("payload.amount_usd")} = 'ABSENT' THEN 0
    ELSE {number("payload.amount_usd")} END)"""


def _severity_sql(value: str, low: object, high: object) -> str:
    ratio = f"greatest({value} - {high}, {low} - {value}) / (({high} - {low}) / 2)"
    return f"""CASE WHEN {ratio} > 1.5 THEN 'CRITICAL' WHEN {ratio} > 0.75 THEN 'HIGH'
        WHEN {ratio} > 0.25 THEN 'MEDIUM' ELSE 'LOW' END"""


def _rule_sql(
    event_type: str, id_path: str, anomaly_columns: str, condition: str
) -> str:
    return f"""
    SELECT known_id, raw_json, event_type,
        CASE WHEN {json_field_type(id_path)} = 'ABSENT' THEN 'unknown' ELSE {text(id_path)} END AS entity_id,
        CASE WHEN {json_field_type("timestamp")} = 'ABSENT' THEN ingested_at
            ELSE {parse_iso_timestamp(text("timestamp"))} END AS timestamp,
        CASE WHEN {json_field_type("region")} = 'ABSENT' THEN '' ELSE {text("region")} END AS region,
        {anomaly_columns}
    FROM opened WHERE event_type = '{event_type}' AND {condition}"""


def _band_rule_sql(measure: str, low: int, high: int) -> str:
    path = f"payload.{measure}"
    value = number(path)
    double_text = f"replace({value}::VARCHAR, 'e+', 'E')"
    value_text = f"CASE WHEN {json_field_type(path)} = 'DOUBLE' THEN {double_text} ELSE doc ->> '$.{path}' END"
    anomaly_columns = f"""'threshold:{measure}' AS anomaly_type, {_severity_sql(value, low, high)} AS severity,
        '{measure}=' || {value_text} || ' outside [{low},{high}] on ' || entity_id AS description,
        {value} AS raw_value, CASE WHEN {value} > {high} THEN {high} ELSE {low} END AS threshold"""
    return _rule_sql(
        "iot_reading",
        "device_id",
        anomaly_columns,
        f"{value} NOT BETWEEN {low} AND {high}",
    )


def _log_rule_sql(levels: str) -> str:
    level = text("payload.level")
    message = text("payload.message")
    anomaly_columns = f"""'error_log' AS anomaly_type, 'HIGH' AS severity,
        {level} || ' in ' || entity_id || ': ' || left(coalesce({message}, ''), 120) AS description,
        NULL AS raw_value, NULL AS threshold"""
    return _rule_sql("app_log", "service", anomaly_columns, f"{level} IN ({levels})")


def _amount_rule_sql(threshold: int, critical_threshold: int) -> str:
    anomaly_columns = f"""'high_value_transaction' AS anomaly_type,
        CASE WHEN {_AMOUNT} > {critical_threshold} THEN 'CRITICAL' ELSE 'HIGH' END AS severity,
        printf('Transaction $%.2f exceeds threshold ${threshold}.0', {_AMOUNT}) AS description,
        {_AMOUNT} AS raw_value, {threshold} AS threshold"""
    return _rule_sql(
        "transaction", "transaction_id", anomaly_columns, f"{_AMOUNT} > {threshold}"
    )


def _merchant_rule_sql(flagged_merchants: str) -> str:
    merchant = text("payload.merchant")
    anomaly_columns = f"""'suspicious_merchant' AS anomaly_type, 'MEDIUM' AS severity,
        'Transaction with flagged merchant: ' || {merchant} AS description,
        {_AMOUNT} AS raw_value, NULL AS threshold"""
    return _rule_sql(
        "transaction",
        "transaction_id",
        anomaly_columns,
        f"{merchant} IN ({flagged_merchants})",
    )


def _breaches_sql(*rules: str) -> str:
    return (
        f"WITH opened AS MATERIALIZED ({DECODED_MESSAGES}) {' UNION ALL '.join(rules)}"
    )


def _anomalies_sql(*rules: str) -> str:
    return f"""
    SELECT {_COLUMNS} FROM ({_breaches_sql(*rules)})
    WHERE entity_id IS NOT NULL AND timestamp IS NOT NULL"""


_BANDS = [
    _band_rule_sql("temperature_c", -10, 50),
    _band_rule_sql("humidity_pct", 10, 95),
    _band_rule_sql("pressure_hpa", 980, 1050),
]
_ERRORS = _log_rule_sql("'ERROR'")
_HIGH_VALUE = _amount_rule_sql(2000, 10000)
_FLAGGED = _merchant_rule_sql("'Unknown'")

SENSOR_ANOMALIES = _anomalies_sql(*_BANDS)
LOG_ANOMALIES = _anomalies_sql(_ERRORS)
HIGH_VALUE_ANOMALIES = _anomalies_sql(_HIGH_VALUE)
MERCHANT_ANOMALIES = _anomalies_sql(_FLAGGED)
PAYMENT_ANOMALIES = _anomalies_sql(_HIGH_VALUE, _FLAGGED)
FEED_ANOMALIES = _anomalies_sql(*_BANDS, _ERRORS, _HIGH_VALUE, _FLAGGED)

CAUTIOUS_ANOMALIES = _anomalies_sql(
    _band_rule_sql("temperature_c", 0, 40),
    _band_rule_sql("humidity_pct", 20, 85),
    _band_rule_sql("battery_pct", 15, 100),
    _log_rule_sql("'ERROR', 'FATAL', 'WARN'"),
    _amount_rule_sql(500, 5000),
    _merchant_rule_sql("'Unknown', 'unknown'"),
)

QUARANTINED_ROWS = f"""
SELECT 'processed_events' AS target_table, known_id AS message_id, event_type, bad_columns, raw_json
FROM ({TRIAGED_MESSAGES}) WHERE outcome = 'schema_rejected'
UNION ALL
SELECT 'anomalies', known_id, event_type,
    concat_ws(',', if(entity_id IS NULL, 'entity_id', NULL),
        if(timestamp IS NULL, 'timestamp', NULL)),
    raw_json
FROM ({_breaches_sql(*_BANDS, _ERRORS, _HIGH_VALUE, _FLAGGED)})
WHERE entity_id IS NULL OR timestamp IS NULL"""

_ALERT_FIELDS = """severity, anomaly_type, event_type, entity_id, timestamp, description,
    raw_value, threshold, region"""

SEVERE_ANOMALIES = f"SELECT * FROM anomalies WHERE {IS_SEVERE}"
STORED_ANOMALY_ALERTS = f"SELECT {_ALERT_FIELDS} FROM anomalies WHERE {IS_SEVERE}"
FEED_ALERTS = f"SELECT {_ALERT_FIELDS} FROM ({FEED_ANOMALIES}) WHERE {IS_SEVERE}"

GRADED_READINGS = f"""
WITH sensors AS (FROM processed_events WHERE event_type = 'iot_reading'),
readings(device_id, measure, value, low, high) AS (
    SELECT device_id, 'temperature_c', temperature_c, -10, 50 FROM sensors
    UNION ALL SELECT device_id, 'humidity_pct', humidity_pct, 10, 95 FROM sensors
    UNION ALL SELECT device_id, 'pressure_hpa', pressure_hpa, 980, 1050 FROM sensors
)
SELECT device_id, measure, {_severity_sql("value", "low", "high")} AS severity,
    count(*) AS readings, min(value) AS min_value, max(value) AS max_value
FROM readings WHERE value NOT BETWEEN low AND high GROUP BY ALL"""

DAILY_ANOMALY_RATES = f"""
WITH traffic AS (
    SELECT {day("event_time")} AS day, event_type,
        coalesce(if(event_type = 'app_log', service, device_id), 'unknown') AS entity_id,
        count(*) AS events
    FROM processed_events WHERE event_type IN ('iot_reading', 'app_log') GROUP BY ALL
), breaches AS (
    SELECT {day("timestamp")} AS day, event_type, entity_id,
        count(*) AS total, count(*) FILTER ({IS_SEVERE}) AS severe
    FROM anomalies WHERE event_type IN ('iot_reading', 'app_log') GROUP BY ALL
)
SELECT day, event_type, entity_id, coalesce(traffic.events, 0) AS events,
    coalesce(total, 0) AS anomaly_count, coalesce(severe, 0) AS severe_count,
    1000 * coalesce(total, 0) / traffic.events AS per_thousand_events
FROM traffic FULL JOIN breaches USING (day, event_type, entity_id)"""
