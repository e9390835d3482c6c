WITH sources(table_name, row_count, column_count) AS (
    SELECT 'orders', count(*), 48 FROM raw_orders
    UNION ALL SELECT 'customers', count(*), 18 FROM raw_customers
    UNION ALL SELECT 'products', count(*), 12 FROM raw_products
)
SELECT
    unnest([1, 2]) AS run_no, table_name, unnest([true, false]) AS created, row_count, column_count
FROM sources
