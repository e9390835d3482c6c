SELECT granularity, window_start, count(*) AS lines, count(DISTINCT email) AS buyers
FROM (
    SELECT granularity, window_start, email FROM windowed_lines
    UNION ALL SELECT 'all', NULL, email FROM orders_silver WHERE order_ts IS NOT NULL
)
WHERE email IS NOT NULL
GROUP BY ALL
