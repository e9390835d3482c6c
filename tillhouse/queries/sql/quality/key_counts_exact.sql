SELECT column_name, value, count(*) AS occurrences, (SELECT count(*) FROM raw_orders) AS total_rows
FROM (SELECT lower(email) AS email, item, s_store_name FROM raw_orders)
    UNPIVOT (value FOR column_name IN (email, item, s_store_name))
GROUP BY column_name, value
