-- Every text that cleaning tries to repair.
SELECT unnest([first_name, last_name, city, state]) AS raw FROM raw_customers
UNION SELECT unnest([title, category, c_size, c_color, c_fit, c_style]) FROM raw_products
UNION SELECT unnest([
    s_store_name, s_item_category, s_item_size, s_item_color, s_item_fit, s_item_style
]) FROM raw_orders
UNION SELECT title FROM product_corrections
UNION SELECT decoded FROM decoded_names
