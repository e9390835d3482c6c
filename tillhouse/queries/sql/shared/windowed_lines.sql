-- Each valid line with a time, once in its hour and once in its day.
SELECT
    unnest(['1 hour', '1 day']) AS granularity,
    unnest([date_trunc('hour', order_ts), date_trunc('day', order_ts)::TIMESTAMP]) AS window_start,
    *
FROM valid_orders
WHERE order_ts IS NOT NULL
