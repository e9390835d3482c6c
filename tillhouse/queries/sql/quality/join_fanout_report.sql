SELECT
    dimension, key_value, dimension_rows,
    coalesce(lines, 0) AS order_lines,
    order_lines * (dimension_rows - 1) AS extra_rows,
    (coalesce(revenue, 0) * (dimension_rows - 1))::DECIMAL(24, 2) AS extra_revenue
FROM dimension_keys
LEFT JOIN sales_per_key USING (dimension, key_value)
WHERE key_value IS NOT NULL AND dimension_rows > 1
