WITH growth(table_name, rows_before, rows_added) AS (
    SELECT 'orders', count(*),
        if(EXISTS (FROM raw_customers) AND EXISTS (FROM raw_products), count(*), 0)
    FROM raw_orders
    UNION ALL SELECT 'customers', count(*), if(count(*) > 0, 10000, 0) FROM raw_customers
    UNION ALL SELECT 'products', count(*), if(count(*) > 0, 2000, 0) FROM raw_products
)
SELECT *, rows_before + rows_added AS rows_after FROM growth
