-- Every raw item name.
SELECT DISTINCT s_item_name AS raw FROM raw_orders
