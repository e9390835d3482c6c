-- One row per stored row with the wave that brought it, and one without a wave for each table.
SELECT 'customers_silver' AS table_name, wave FROM wave_customers
UNION ALL
SELECT if(fate = 'kept', 'products_silver', 'products_quarantine'), wave
FROM wave_products
WHERE fate <> 'dropped'
UNION ALL SELECT unnest(['orders_silver', 'return_predictions']), wave FROM wave_lines
UNION ALL SELECT 'fact_orders', update_no FROM wave_facts
UNION ALL SELECT unnest([
    'customers_silver', 'products_silver', 'products_quarantine', 'orders_silver', 'fact_orders',
    'return_predictions'
]), NULL
