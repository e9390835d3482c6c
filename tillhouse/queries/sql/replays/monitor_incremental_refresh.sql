WITH lines AS (
    SELECT *, (1 + (source.load_no > 2)::INTEGER + (source.load_no > 5)::INTEGER) AS wave,
        wave > min(wave) OVER (PARTITION BY granularity, window_start) AS is_late
    FROM windowed_lines
)
SELECT
    granularity, window_start, count(*) AS row_count, avg(order_amount) AS mean_amount,
    min(order_amount) AS min_amount, max(order_amount) AS max_amount,
    count(DISTINCT email) AS buyers, min(wave) AS first_refresh, max(wave) AS last_refresh,
    count(*) FILTER (is_late) AS late_rows
FROM lines
GROUP BY ALL
