SELECT
    date_trunc('hour', order_timestamp) AS hour_start,
    sum(order_amount)::DECIMAL(24, 2) AS revenue
FROM fact_orders
GROUP BY hour_start
HAVING hour_start IS NOT NULL
ORDER BY hour_start
