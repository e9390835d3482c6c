SELECT
    granularity, window_start, slice_key, slice_value, column_name,
    row_number() OVER (
        PARTITION BY granularity, window_start, slice_key, slice_value, column_name
        ORDER BY count(*) DESC, value
    )::INTEGER AS value_rank,
    value, count(*) AS value_count
FROM fact_values
WHERE value IS NOT NULL AND column_name IN (
    'item_id', 'item_name', 'item_category', 'store_name', 'customer_id', 'payment_brand'
)
GROUP BY granularity, window_start, slice_key, slice_value, column_name, value
QUALIFY value_rank <= 10
