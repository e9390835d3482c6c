SELECT
    column_name, count(load_no) AS row_count, count(load_no) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean, stddev_samp(x) AS stddev, quantile_disc(x, 0.25) AS p25,
    quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75,
    avg(length(value)) FILTER (x IS NULL) AS mean_length
FROM product_columns
LEFT JOIN product_values USING (column_name)
GROUP BY column_name
