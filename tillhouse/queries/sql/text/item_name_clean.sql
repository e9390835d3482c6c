SELECT s_item_name AS raw_name, count(*) AS occurrences, cleaned AS item_name
FROM raw_orders
JOIN name_readings ON raw IS NOT DISTINCT FROM s_item_name
GROUP BY ALL
