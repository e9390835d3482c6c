WITH rules(dataset, rule, action) AS (VALUES
    ('customers_silver', 'valid_customer_id', 'drop'),
    ('customers_silver', 'valid_email', 'warn'),
    ('products_silver', 'valid_item', 'drop'),
    ('products_silver', 'valid_price', 'warn'),
    ('orders_silver', 'positive_quantity', 'drop'),
    ('orders_silver', 'valid_amount', 'drop'),
    ('orders_silver', 'valid_order_id', 'drop')
), admitted AS (
    SELECT * FROM typed_products WHERE fate IN ('kept', 'dropped')
), verdicts(rule, met) AS (
    SELECT 'valid_customer_id', customer_id IS NOT NULL FROM typed_customers
    UNION ALL SELECT 'valid_email', coalesce(contains(email, '@'), true) FROM typed_customers
    UNION ALL SELECT 'valid_item', item IS NOT NULL FROM admitted
    UNION ALL SELECT 'valid_price', price IS NOT NULL FROM admitted
    UNION ALL SELECT 'positive_quantity', coalesce(quantity > 0, false) FROM typed_orders
    UNION ALL SELECT 'valid_amount', coalesce(order_amount >= 0, false) FROM typed_orders
    UNION ALL SELECT 'valid_order_id', order_id IS NOT NULL FROM typed_orders
)
SELECT dataset, rule, action, count(*) FILTER (met) AS passed, count(*) FILTER (NOT met) AS failed
FROM rules
LEFT JOIN verdicts USING (rule)
GROUP BY ALL
