SELECT payment_method, count(*) AS lines
FROM fact_orders
GROUP BY payment_method
HAVING payment_method IS NOT NULL
ORDER BY lines DESC
