WITH buyer AS (
    SELECT
        email, customer_id, COLUMNS('^(first_name|last_name|city|state)$') AS 'customer_\1',
        member_type, member_points
    FROM customers_silver
), product AS (
    SELECT item, COLUMNS('^(title|category)$') AS 'product_\1', brand AS product_brand,
        COLUMNS('^(msrp|size|color)$') AS 'product_\1'
    FROM products_silver
)
SELECT
    order_id, order_ts AS order_timestamp, order_status, sales_channel, market, brand_name,
    store_name, COLUMNS('^payment_'), item AS item_id, item_name, quantity, unit_price,
    order_amount, order_discount, COLUMNS('^item_(category|size|color|fit|style)$|text_issue'),
    buyer.* EXCLUDE (email), product.* EXCLUDE (item)
FROM orders_silver
LEFT JOIN buyer USING (email)
LEFT JOIN product USING (item)
