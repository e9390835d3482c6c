-- Valid lines and their revenue per buyer and per item.
SELECT dimension, key_value, count(*) AS lines, sum(order_amount)::DECIMAL(24, 2) AS revenue
FROM (
    SELECT unnest(['customer', 'product']) AS dimension, unnest([email, item]) AS key_value, *
    FROM orders_silver
)
GROUP BY ALL
