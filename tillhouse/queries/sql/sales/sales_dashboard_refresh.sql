SELECT
    'sales_kpi' AS dataset,
    NULL::VARCHAR AS label,
    unnest(['lines', 'revenue', 'units', 'avg_ticket']) AS measure,
    unnest([lines::DOUBLE, revenue, units, avg_ticket]) AS value
FROM sales_kpi
UNION ALL
SELECT 'sales_by_hour', strftime(hour_start, '%Y-%m-%d %H:%M'), 'revenue', revenue
FROM sales_by_hour
UNION ALL SELECT 'top_stores', store_name, 'revenue', revenue FROM top_stores
UNION ALL SELECT 'top_categories', category, 'revenue', revenue FROM top_categories
UNION ALL SELECT 'orders_by_channel', sales_channel, 'lines', lines FROM orders_by_channel
UNION ALL SELECT 'orders_by_payment', payment_method, 'lines', lines FROM orders_by_payment
