SELECT
    dimension, key_value,
    if(key_value IS NULL, 'null_key', if(dimension_rows = 0, 'rejected', 'unknown')) AS reason,
    lines, revenue
FROM sales_per_key
LEFT JOIN dimension_keys USING (dimension, key_value)
WHERE coalesce(dimension_rows, 0) = 0
