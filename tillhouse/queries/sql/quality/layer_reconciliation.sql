WITH fates(source_table, load_no, fate) AS (
    SELECT 'raw_orders', source.load_no, 'kept' FROM valid_orders
    UNION ALL SELECT 'raw_orders', load_no, 'dropped' FROM rejected_order_lines
    UNION ALL
    SELECT 'raw_customers', load_no, if(customer_id IS NULL, 'dropped', 'kept') FROM typed_customers
    UNION ALL SELECT 'raw_products', load_no, fate FROM typed_products
)
SELECT
    source_table, load_no, count(*) AS raw_rows,
    count(*) FILTER (fate = 'kept') AS silver_rows,
    count(*) FILTER (fate NOT IN ('kept', 'dropped')) AS quarantined_rows,
    count(*) FILTER (fate = 'dropped') AS dropped_rows
FROM fates
GROUP BY ALL
