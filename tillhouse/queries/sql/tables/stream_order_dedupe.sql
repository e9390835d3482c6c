SELECT DISTINCT * FROM orders_silver
