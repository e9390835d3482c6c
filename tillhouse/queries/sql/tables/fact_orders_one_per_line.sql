WITH buyer AS (
    SELECT DISTINCT ON (email) email, customer_id
    FROM typed_customers
    WHERE customer_id IS NOT NULL
    ORDER BY load_no DESC, customer_id DESC
), product AS (
    SELECT DISTINCT ON (item) item, title AS product_title, price AS product_price
    FROM typed_products
    WHERE fate = 'kept'
    ORDER BY load_no DESC, price DESC, title DESC
)
SELECT order_id, order_ts, order_amount, customer_id, product_title, product_price
FROM orders_silver
LEFT JOIN buyer USING (email)
LEFT JOIN product USING (item)
