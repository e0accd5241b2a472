"""DuckDB reference SQL for the sensor queries."""

from tidemill.plans.inputs_sql import AS_OF_TIMESTAMP

READINGS = (
    "(FROM processed_events WHERE event_type = 'iot_reading' AND device_id IS NOT NULL)"
)

LATEST_INGESTED_FIRST = """ingested_at DESC, temperature_c DESC NULLS LAST,
    humidity_pct DESC NULLS LAST, pressure_hpa DESC NULLS LAST, battery_pct DESC NULLS LAST"""

ROLLING_OUTLIERS = f"""
SELECT *, (temperature_c - baseline_mean) / baseline_sd AS z_score
FROM (
    SELECT device_id, event_time, temperature_c, count(*) OVER earlier AS baseline_count,
        avg(temperature_c) OVER earlier AS baseline_mean,
        greatest(stddev_samp(temperature_c) OVER earlier, 0.1) AS baseline_sd
    FROM {READINGS} WHERE temperature_c IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY device_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
)
WHERE baseline_count >= 10 AND abs(z_score) > 3"""

READING_GAPS = f"""
WITH neighbors AS (
    SELECT device_id, event_time AS gap_start,
        lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS resumed
    FROM (SELECT DISTINCT device_id, event_time FROM {READINGS} WHERE event_time <= {AS_OF_TIMESTAMP})
)
SELECT device_id, gap_start, coalesce(resumed, {AS_OF_TIMESTAMP}) AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
    resumed IS NULL AS still_silent
FROM neighbors WHERE gap_end > gap_start + INTERVAL 30 MINUTE"""

PRIOR_READINGS = f"""
WITH readings AS (
    FROM {READINGS}
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY {LATEST_INGESTED_FIRST}) = 1
)
SELECT entity_id, timestamp, anomaly_type, severity, raw_value, event_time AS prior_time,
    temperature_c AS prior_temperature_c, humidity_pct AS prior_humidity_pct,
    pressure_hpa AS prior_pressure_hpa, battery_pct AS prior_battery_pct
FROM anomalies ASOF LEFT JOIN readings ON entity_id = device_id AND timestamp > event_time
WHERE anomalies.event_type = 'iot_reading'"""

BATTERY_FORECASTS = f"""
WITH levels AS (
    SELECT device_id, event_time, min(battery_pct) AS level FROM {READINGS}
    WHERE battery_pct BETWEEN 0 AND 100 AND event_time <= {AS_OF_TIMESTAMP} GROUP BY ALL
), jumps AS (
    SELECT *, level - lag(level) OVER (PARTITION BY device_id ORDER BY event_time) AS jump
    FROM levels
), discharge AS (
    FROM jumps QUALIFY event_time
        >= max(if(jump IS NULL OR jump >= 20, event_time, NULL)) OVER (PARTITION BY device_id)
), fits AS (
    SELECT device_id, count(*) AS points, min(event_time) AS fitted_from,
        arg_max(level, event_time) AS last_battery_pct,
        -regr_slope(level, (epoch_us(event_time) - epoch_us({AS_OF_TIMESTAMP})) / 86400e6) AS drain
    FROM discharge GROUP BY ALL HAVING count(*) >= 5
)
SELECT * EXCLUDE (drain), if(drain >= 0.01, drain, 0) AS drain_pct_per_day,
    if(drain >= 0.01, last_battery_pct / drain, NULL) AS days_left
FROM fits"""

_CLIPPING_PASSES = ", ".join(f"""pass{iteration} AS (
        SELECT device_id, measure, value, readings, rounds + max(far::INT) OVER series AS rounds
        FROM (
            SELECT *, abs(value - avg(value) OVER series)
                > 3 * stddev_samp(value) OVER series + 0.000001 AS far
            FROM pass{iteration - 1} WINDOW series AS (PARTITION BY device_id, measure)
        )
        WINDOW series AS (PARTITION BY device_id, measure) QUALIFY NOT far
    )""" for iteration in range(1, 11))

CLIPPED_BANDS = f"""
WITH pass0 AS (
    SELECT *, count(*) OVER (PARTITION BY device_id, measure) AS readings, 0 AS rounds
    FROM (
        UNPIVOT (SELECT device_id, temperature_c, humidity_pct, pressure_hpa FROM {READINGS})
        ON temperature_c, humidity_pct, pressure_hpa INTO NAME measure VALUE value
    )
    QUALIFY readings >= 10
), {_CLIPPING_PASSES}
SELECT device_id, measure, readings, count(*) AS kept, rounds,
    avg(value) AS mean_value, stddev_samp(value) AS sd_value,
    mean_value - 3 * sd_value AS band_low, mean_value + 3 * sd_value AS band_high
FROM pass10 GROUP BY device_id, measure, readings, rounds"""

JOINT_OUTLIERS = f"""
WITH pairs AS (FROM {READINGS} WHERE temperature_c IS NOT NULL AND humidity_pct IS NOT NULL),
models AS (
    SELECT device_id, count(*) AS training_readings,
        avg(temperature_c) AS mean_t, avg(humidity_pct) AS mean_h,
        sqrt(var_samp(temperature_c) + 0.01) AS sd_t, sqrt(var_samp(humidity_pct) + 0.01) AS sd_h,
        covar_samp(temperature_c, humidity_pct) / sd_t / sd_h AS rho
    FROM pairs
    WHERE event_time < {AS_OF_TIMESTAMP} - INTERVAL 2 HOUR
        AND temperature_c BETWEEN -10 AND 50 AND humidity_pct BETWEEN 10 AND 95
    GROUP BY device_id HAVING count(*) >= 20
), scaled AS (
    SELECT *, (temperature_c - mean_t) / sd_t AS t, (humidity_pct - mean_h) / sd_h AS h
    FROM pairs JOIN models USING (device_id) WHERE event_time >= {AS_OF_TIMESTAMP} - INTERVAL 2 HOUR
)
SELECT device_id, event_time, temperature_c, humidity_pct, training_readings,
    (t * t - 2 * rho * t * h + h * h) / (1 - rho * rho) AS distance_sq
FROM scaled WHERE distance_sq > 13.82"""
