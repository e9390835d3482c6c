SELECT
    table_name,
    count(wave) AS rows_before,
    if(table_name = 'fact_orders', (SELECT count(*) FROM fact_orders), count(wave)) AS rows_after,
    if(table_name = 'fact_orders', (SELECT count(*) FROM fact_orders), count(wave))
        AS rows_after_update,
    if(table_name = 'fact_orders', (
        SELECT count(*) FROM wave_facts WHERE customer_id IS NULL OR product_title IS NULL
    ), NULL) AS unmatched_before,
    if(table_name = 'fact_orders', (
        SELECT count(*) FROM fact_orders WHERE customer_id IS NULL OR product_title IS NULL
    ), NULL) AS unmatched_after
FROM wave_rows
GROUP BY table_name
