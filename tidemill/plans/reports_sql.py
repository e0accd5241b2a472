"""The results of the monitoring reports in DuckDB's SQL."""

from tidemill.plans.detection_sql import FEED_ANOMALIES
from tidemill.plans.ingest_sql import FACT_ROWS
from tidemill.plans.inputs_sql import (
    AS_OF_TIMESTAMP,
    IS_SEVERE,
    day,
    decimal_aggregate,
    hour,
    parse_json_object,
    parse_iso_timestamp,
    rounded_divide,
    text,
)
from tidemill.plans.rollups_sql import build_rollup_query


def _lookback_subquery(
    minutes: int, table: str, time: str, family: str | None = None
) -> str:
    of_family = f" AND event_type = '{family}'" if family else ""
    return f"(FROM {table} WHERE {time} > {AS_OF_TIMESTAMP} - INTERVAL {minutes} MINUTE{of_family})"


NEWEST_FIRST = """timestamp DESC, event_type, entity_id, anomaly_type, severity,
    description NULLS LAST, raw_value NULLS LAST, threshold NULLS LAST"""

INGEST_HEALTH = f"""
SELECT date_trunc('minute', ingested_at) AS minute, event_type,
    count(*) AS events, count(*) FILTER (is_valid = false) AS invalid
FROM {_lookback_subquery(60, "raw_events", "ingested_at")} GROUP BY ALL"""

INGESTION_LAG = f"""
WITH lags AS (
    SELECT event_type,
        (epoch_us(ingested_at) - epoch_us({parse_iso_timestamp(text("timestamp"))})) // 1000000 AS lag
    FROM (
        SELECT *, {parse_json_object("raw_json")} AS doc
        FROM {_lookback_subquery(60, "raw_events", "ingested_at")} WHERE is_valid
    )
)
SELECT event_type, {decimal_aggregate("avg", "lag")} AS avg_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY ALL"""

OUT_OF_BAND_DEVICES = f"""
SELECT device_id, min(temperature_c) AS min_temp, max(temperature_c) AS max_temp,
    avg(temperature_c) AS avg_temp, count(*) AS readings
FROM {_lookback_subquery(30, "processed_events", "event_time", "iot_reading")}
GROUP BY ALL HAVING bool_or(temperature_c NOT BETWEEN -10 AND 50)"""

# The percentile is exact here. The query's is too, up to a few thousand latencies per service.
SERVICE_ERROR_RATES = f"""
SELECT service, count(*) AS total_logs, count(*) FILTER (log_level = 'ERROR') AS errors,
    {rounded_divide("100 * errors", "total_logs")} AS error_rate_pct,
    {decimal_aggregate("avg", "latency_ms", 1)} AS avg_latency_ms,
    quantile_disc(latency_ms, 0.95)::DOUBLE AS p95_latency_ms
FROM {_lookback_subquery(60, "processed_events", "event_time", "app_log")} GROUP BY service"""

REGIONAL_REVENUE = f"""
SELECT region, count(*) AS total_txns,
    {decimal_aggregate("sum", "amount_usd")} AS revenue_usd, {decimal_aggregate("avg", "amount_usd")} AS avg_txn_usd,
    count(*) FILTER (status = 'declined') AS declines,
    {rounded_divide("100 * declines", "total_txns")} AS decline_rate_pct
FROM {_lookback_subquery(60, "processed_events", "event_time", "transaction")} GROUP BY region"""

CRITICAL_TODAY = f"""
SELECT * EXCLUDE (region) FROM anomalies
WHERE severity = 'CRITICAL' AND {day("timestamp")} = {day(AS_OF_TIMESTAMP)}"""

RECENT_ANOMALIES = f"""
SELECT * FROM {_lookback_subquery(60, "anomalies", "timestamp")}
ORDER BY {NEWEST_FIRST}, region NULLS LAST LIMIT 50"""

ANOMALY_HEATMAP = f"""
SELECT hour(timezone('UTC', timestamp)) AS hour_of_day, event_type, anomaly_type, count(*) AS count
FROM {_lookback_subquery(24 * 60, "anomalies", "timestamp")} GROUP BY ALL"""

FLEET_TEMPERATURE = f"""
SELECT window_start, {decimal_aggregate("avg", "avg_temperature_c")} AS fleet_avg_temp,
    {decimal_aggregate("min", "min_temperature_c")} AS fleet_min_temp,
    {decimal_aggregate("max", "max_temperature_c")} AS fleet_max_temp,
    sum(event_count)::BIGINT AS total_readings
FROM {_lookback_subquery(6 * 60, "hourly_aggregates", "window_start", "iot_reading")} GROUP BY ALL"""

TEMPERATURE_TREND = f"""
SELECT window_start, entity_id, avg_temperature_c
FROM {_lookback_subquery(60, "hourly_aggregates", "window_start", "iot_reading")}"""

FEED_OVERVIEW = f"""
WITH traffic AS (
    SELECT {hour("window_start")} AS hour_start, event_type, count(*) AS rollups,
        sum(event_count)::BIGINT AS events, sum(error_count)::BIGINT AS errors,
        {decimal_aggregate("sum", "total_amount_usd")} AS amount
    FROM ({build_rollup_query(f"({FACT_ROWS})")}) GROUP BY ALL
), breaches AS (
    SELECT {hour("timestamp")} AS hour_start, event_type,
        count(*) AS total, count(*) FILTER ({IS_SEVERE}) AS severe
    FROM ({FEED_ANOMALIES}) GROUP BY ALL
)
SELECT hour_start, event_type, coalesce(rollups, 0) AS rollup_rows,
    coalesce(events, 0) AS event_count, coalesce(errors, 0) AS error_count,
    coalesce(amount, 0) AS total_amount_usd,
    coalesce(total, 0) AS anomaly_count, coalesce(severe, 0) AS alert_count
FROM traffic FULL JOIN breaches USING (hour_start, event_type)"""
