SELECT
    update_no, order_id, order_amount,
    coalesce(f.customer_id, c.customer_id) AS customer_id,
    coalesce(product_title, title) AS product_title,
    c.customer_id IS NOT NULL AS customer_filled,
    title IS NOT NULL AS product_filled
FROM wave_facts f
LEFT JOIN customers_silver c ON c.email = if(f.customer_id IS NULL, f.email, NULL)
LEFT JOIN products_silver p ON p.item = if(product_title IS NULL, item_id, NULL)
