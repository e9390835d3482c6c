SELECT * EXCLUDE (email, sales_channel, item, item_category, unit_price, source)
FROM app_orders
ORDER BY order_ts DESC, order_id
LIMIT 50
