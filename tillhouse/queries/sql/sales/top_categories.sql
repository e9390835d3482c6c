SELECT split_part(item_category, ' > ', 1) AS category, sum(order_amount)::DECIMAL(24, 2) AS revenue
FROM fact_orders
WHERE item_category <> ''
GROUP BY category
ORDER BY revenue DESC, category
LIMIT 10
