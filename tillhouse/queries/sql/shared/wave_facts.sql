SELECT
    o.wave AS update_no, order_id, o.item AS item_id, order_amount, customer_id, member_points,
    title AS product_title, o.email
FROM wave_lines o
LEFT JOIN wave_customers c ON c.email = o.email AND c.wave <= o.wave
LEFT JOIN wave_products p ON p.item = o.item AND p.wave <= o.wave AND fate = 'kept'
