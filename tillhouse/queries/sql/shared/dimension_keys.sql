-- Each email and item that was delivered, with the number of clean rows that hold it.
SELECT 'customer' AS dimension, email AS key_value, count(customer_id) AS dimension_rows
FROM typed_customers
GROUP BY email
UNION ALL
SELECT 'product', item, count(*) FILTER (fate = 'kept') FROM typed_products GROUP BY item
