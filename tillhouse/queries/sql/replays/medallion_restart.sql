SELECT
    table_name,
    count(*) FILTER (wave <= if(table_name IN ('fact_orders', 'return_predictions'), 1, 2))
        AS rows_at_stop,
    if(table_name <> 'fact_orders', count(wave), count(*) FILTER (wave = 1) + (
        SELECT count(*)
        FROM wave_lines
        LEFT JOIN customers_silver USING (email)
        LEFT JOIN products_silver USING (item)
        WHERE wave > 1
    )) AS rows_final
FROM wave_rows
GROUP BY table_name
