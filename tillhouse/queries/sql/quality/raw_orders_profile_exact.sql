SELECT
    column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, avg(length(value)) AS mean_length,
    max(length(value))::INTEGER AS max_length, count(DISTINCT value) AS distinct_count
FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
GROUP BY column_name
