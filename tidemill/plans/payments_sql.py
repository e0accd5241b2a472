"""DuckDB reference SQL for the payment queries."""

from tidemill.plans.inputs_sql import day, decimal_aggregate

PAYMENTS = "(FROM processed_events WHERE event_type = 'transaction')"

PAYMENT_BURSTS = f"""
WITH bursts AS (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(paid_at) RANGE 299999999 PRECEDING) AS burst
    FROM (
        SELECT user_id, transaction_id, min(event_time) AS paid_at
        FROM {PAYMENTS} WHERE user_id <> '' AND transaction_id <> '' GROUP BY ALL
    )
)
SELECT user_id, count(*) AS payments, count(*) FILTER (burst >= 5) AS flagged_payments,
    max(burst) AS peak_burst, first(paid_at ORDER BY burst DESC, paid_at) AS peak_at
FROM bursts GROUP BY user_id HAVING max(burst) >= 5"""

DUPLICATE_PAYMENTS = f"""
SELECT transaction_id, count(*) AS deliveries, count(DISTINCT event_time) AS attempts,
    count(DISTINCT event_time) FILTER (status = 'approved') AS approved_attempts,
    CASE WHEN approved_attempts >= 2 THEN 'double_charge'
        WHEN attempts >= 2 THEN 'retry' ELSE 'redelivery' END AS finding,
    min(event_time) AS first_at, max(event_time) AS last_at,
    min(amount_usd) AS min_amount_usd, max(amount_usd) AS max_amount_usd
FROM {PAYMENTS} WHERE transaction_id <> '' GROUP BY transaction_id HAVING count(*) >= 2"""

DAILY_STATEMENT = f"""
SELECT
    CASE grouping(day, region, payment_method)
        WHEN 0 THEN 'method' WHEN 1 THEN 'region' WHEN 3 THEN 'day' ELSE 'total' END AS level,
    day, region, payment_method,
    count(*) AS txn_count, count(*) FILTER (status = 'declined') AS declines,
    coalesce({decimal_aggregate("sum", "amount_usd")}, 0) AS revenue_usd,
    coalesce({decimal_aggregate("sum", "approved")}, 0) AS approved_usd
FROM (
    SELECT *, {day("event_time")} AS day, if(status = 'approved', amount_usd, NULL) AS approved
    FROM {PAYMENTS}
)
GROUP BY ROLLUP (day, region, payment_method) HAVING count(*) > 0"""
