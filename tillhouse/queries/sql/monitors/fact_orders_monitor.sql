SELECT
    granularity, window_start, slice_key, slice_value, column_name,
    count(*) AS row_count, count(*) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count, min(x) AS min_value, max(x) AS max_value,
    avg(x) AS mean, stddev_samp(x) AS stddev, quantile_disc(x, 0.25) AS p25,
    quantile_disc(x, 0.5) AS p50, quantile_disc(x, 0.75) AS p75,
    avg(length(value)) FILTER (
        NOT is_numeric AND column_name NOT IN ('order_timestamp', 'had_text_issue')
    ) AS mean_length
FROM (SELECT *, if(is_numeric, value::DOUBLE, NULL) AS x FROM fact_values)
GROUP BY ALL
