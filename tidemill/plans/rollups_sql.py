"""DuckDB reference SQL for the rollup queries."""

from tidemill.plans.inputs_sql import (
    EVENT_TYPES_SQL,
    AS_OF_TIMESTAMP,
    day,
    decimal_aggregate,
    hour,
)

_KEY = "event_type, window_start, region, entity_id"
_JOIN_CONDITION = " AND ".join(
    f"a.{column} IS NOT DISTINCT FROM b.{column}" for column in _KEY.split(", ")
)
_TIEBREAK_ORDER = """event_count DESC NULLS LAST, avg_temperature_c DESC NULLS LAST,
    min_temperature_c DESC NULLS LAST, max_temperature_c DESC NULLS LAST,
    avg_humidity_pct DESC NULLS LAST, avg_pressure_hpa DESC NULLS LAST, error_count DESC NULLS LAST,
    avg_latency_ms DESC NULLS LAST, total_amount_usd DESC NULLS LAST, txn_count DESC NULLS LAST"""


def build_rollup_query(facts: str, computed_at: str = AS_OF_TIMESTAMP) -> str:
    """Build SQL that rolls up a fact table or subquery by minute for each ``computed_at`` value."""
    is_sensor = "event_type = 'iot_reading'"
    is_payment = "event_type = 'transaction'"
    return f"""
    SELECT event_type, date_trunc('minute', event_time) AS window_start, region,
        CASE event_type WHEN 'iot_reading' THEN device_id WHEN 'app_log' THEN service
            ELSE payment_method END AS entity_id,
        count(*) AS event_count,
        if({is_sensor}, {decimal_aggregate("avg", "temperature_c")}, NULL) AS avg_temperature_c,
        if({is_sensor}, {decimal_aggregate("min", "temperature_c")}, NULL) AS min_temperature_c,
        if({is_sensor}, {decimal_aggregate("max", "temperature_c")}, NULL) AS max_temperature_c,
        if({is_sensor}, {decimal_aggregate("avg", "humidity_pct")}, NULL) AS avg_humidity_pct,
        if({is_sensor}, {decimal_aggregate("avg", "pressure_hpa")}, NULL) AS avg_pressure_hpa,
        CASE event_type WHEN 'app_log' THEN count(*) FILTER (log_level = 'ERROR')
            WHEN 'transaction' THEN count(*) FILTER (status = 'declined') END AS error_count,
        if(event_type = 'app_log', {decimal_aggregate("avg", "latency_ms")}, NULL) AS avg_latency_ms,
        if({is_payment}, {decimal_aggregate("sum", "amount_usd")}, NULL) AS total_amount_usd,
        if({is_payment}, count(*), NULL) AS txn_count,
        {computed_at} AS computed_at
    FROM {facts} WHERE event_type IN {EVENT_TYPES_SQL} GROUP BY 1, 2, 3, 4, 15"""


def _build_upsert_query(existing: str, fresh: str) -> str:
    return f"""
    SELECT * EXCLUDE (fresh), CASE
        WHEN NOT fresh THEN 'kept'
        WHEN count(*) OVER (PARTITION BY {_KEY}) > 1 THEN 'replaced'
        ELSE 'inserted' END AS outcome
    FROM (SELECT *, false AS fresh FROM ({existing}) UNION ALL SELECT *, true FROM ({fresh}))
    QUALIFY row_number() OVER (
        PARTITION BY {_KEY} ORDER BY computed_at DESC, fresh DESC, {_TIEBREAK_ORDER}) = 1"""


def _weighted_avg(column: str) -> str:
    filter_clause = f"FILTER ({column} IS NOT NULL AND event_count > 0)"
    return f"sum({column} * event_count) {filter_clause} / sum(event_count) {filter_clause} AS {column}"


MINUTE_ROLLUPS = build_rollup_query("processed_events")
SENSOR_ROLLUPS = f"SELECT * FROM ({MINUTE_ROLLUPS}) WHERE event_type = 'iot_reading'"
LOG_ROLLUPS = f"SELECT * FROM ({MINUTE_ROLLUPS}) WHERE event_type = 'app_log'"
PAYMENT_ROLLUPS = f"SELECT * FROM ({MINUTE_ROLLUPS}) WHERE event_type = 'transaction'"

LATEST_ROLLUPS = f"""
SELECT * FROM hourly_aggregates
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY computed_at DESC, {_TIEBREAK_ORDER}) = 1"""

BACKFILLED_ROLLUPS = _build_upsert_query("FROM hourly_aggregates", MINUTE_ROLLUPS)

_IS_RECENT = (
    f"window_start >= date_trunc('minute', {AS_OF_TIMESTAMP} - INTERVAL 2 MINUTE)"
)
REFRESHED_ROLLUPS = f"""
WITH recent AS (FROM ({MINUTE_ROLLUPS}) WHERE {_IS_RECENT}),
stored AS (SELECT *, {_IS_RECENT} AND EXISTS (FROM recent) AS is_open FROM hourly_aggregates)
SELECT * EXCLUDE (is_open) FROM stored WHERE NOT is_open
UNION ALL
SELECT * EXCLUDE (outcome)
FROM ({_build_upsert_query("SELECT * EXCLUDE (is_open) FROM stored WHERE is_open", "FROM recent")})"""

_FROM_TODAY = f"{day('window_start')} >= {day(AS_OF_TIMESTAMP)}"
UPSERTED_DAYS = f"""
WITH recent AS (FROM ({MINUTE_ROLLUPS}) WHERE {_FROM_TODAY}),
touched AS (FROM hourly_aggregates SEMI JOIN recent USING (window_start))
SELECT * EXCLUDE (outcome) FROM ({_build_upsert_query("FROM touched", "FROM recent")})
UNION ALL
FROM hourly_aggregates ANTI JOIN recent USING (window_start) WHERE {_FROM_TODAY}"""

_FACTS_PER_RUN = """(
    SELECT * FROM processed_events JOIN (SELECT DISTINCT fired_at FROM scheduler_ticks)
        ON ingested_at <= fired_at
        AND event_time >= date_trunc('minute', fired_at - INTERVAL 2 MINUTE))"""
ROLLUPS_AFTER_ALL_RUNS = f"""
SELECT * FROM ({build_rollup_query(_FACTS_PER_RUN, "fired_at")})
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY computed_at DESC) = 1"""

SCHEDULE_COVERAGE = f"""
WITH classes AS (
    SELECT event_time, event_type, date_trunc('minute', event_time) + INTERVAL 3 MINUTE AS deadline,
        CASE WHEN ingested_at >= deadline THEN 'too_late'
            WHEN fired_at < deadline THEN 'covered' ELSE 'no_run' END AS class
    FROM processed_events ASOF LEFT JOIN scheduler_ticks ON ingested_at <= fired_at
)
SELECT {hour("event_time")} AS hour_start, event_type, count(*) AS facts,
    count(*) FILTER (class = 'covered') AS covered,
    count(*) FILTER (class = 'too_late') AS too_late,
    count(*) FILTER (class = 'no_run') AS no_run
FROM classes GROUP BY ALL"""

ROLLUP_DRIFT = f"""
SELECT coalesce(a.event_type, b.event_type) AS event_type,
    coalesce(a.window_start, b.window_start) AS window_start,
    coalesce(a.region, b.region) AS region, coalesce(a.entity_id, b.entity_id) AS entity_id,
    CASE WHEN b.event_type IS NULL THEN 'missing' WHEN a.event_type IS NULL THEN 'orphaned'
        ELSE 'different' END AS finding,
    a.event_count AS fact_events, a.error_count AS fact_errors,
    b.event_count AS stored_events, b.error_count AS stored_errors
FROM ({MINUTE_ROLLUPS}) a FULL JOIN ({LATEST_ROLLUPS}) b ON {_JOIN_CONDITION}
WHERE a.event_type IS NULL OR b.event_type IS NULL
    OR a.event_count IS DISTINCT FROM b.event_count
    OR a.error_count IS DISTINCT FROM b.error_count"""

HOURLY_ROLLUPS = f"""
SELECT event_type, {hour("window_start")} AS hour_start, region, entity_id, count(*) AS minutes,
    sum(event_count)::BIGINT AS event_count, {_weighted_avg("avg_temperature_c")},
    min(min_temperature_c) AS min_temperature_c, max(max_temperature_c) AS max_temperature_c,
    {_weighted_avg("avg_humidity_pct")}, {_weighted_avg("avg_pressure_hpa")},
    sum(error_count)::BIGINT AS error_count, {_weighted_avg("avg_latency_ms")},
    sum(total_amount_usd) AS total_amount_usd, sum(txn_count)::BIGINT AS txn_count
FROM ({LATEST_ROLLUPS}) GROUP BY 1, 2, 3, 4"""
