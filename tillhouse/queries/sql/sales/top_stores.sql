SELECT store_name, sum(order_amount)::DECIMAL(24, 2) AS revenue
FROM fact_orders
GROUP BY store_name
HAVING store_name IS NOT NULL
ORDER BY revenue DESC, store_name
LIMIT 12
