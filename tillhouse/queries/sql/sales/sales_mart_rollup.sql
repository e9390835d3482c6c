SELECT
    dimension, label, count(*) AS lines, sum(quantity)::BIGINT AS units,
    sum(order_amount)::DECIMAL(24, 2) AS revenue, revenue / lines AS avg_ticket
FROM (
    SELECT
        unnest(['day', 'store_name', 'sales_channel', 'payment_method', 'all']) AS dimension,
        unnest([order_timestamp::DATE::VARCHAR, store_name, sales_channel, payment_method, NULL])
            AS label,
        quantity, order_amount
    FROM fact_orders
)
GROUP BY dimension, label
