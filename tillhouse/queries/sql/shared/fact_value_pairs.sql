-- Each fact value's counts in a window and in the one before it, with the sizes of both.
WITH counts AS (
    SELECT
        struct_pack(granularity, slice_key, slice_value, column_name, is_numeric) AS series,
        window_start AS seen_in, value, count(*) AS n
    FROM fact_values
    WHERE is_numeric OR column_name IN (
        'order_status', 'sales_channel', 'payment_method', 'payment_brand', 'store_name',
        'item_category', 'member_type', 'text_issue_type'
    )
    GROUP BY ALL
), pairs AS (
    SELECT
        series, seen_in AS window_start, lag(seen_in) OVER in_time AS prev_window_start,
        sum(n)::BIGINT AS size_now, lag(sum(n)::BIGINT) OVER in_time AS size_before
    FROM counts
    GROUP BY series, seen_in
    WINDOW in_time AS (PARTITION BY series ORDER BY seen_in)
), paired AS (
    SELECT
        series, window_start, prev_window_start, size_now, size_before, value,
        sum(if(seen_in = window_start, n, 0))::DOUBLE AS n_now,
        sum(if(seen_in = window_start, 0, n))::DOUBLE AS n_before
    FROM (SELECT *, unnest([window_start, prev_window_start]) AS seen_in FROM pairs)
    JOIN counts USING (series, seen_in)
    WHERE prev_window_start IS NOT NULL
    GROUP BY ALL
)
SELECT series.*, * EXCLUDE (series) FROM paired
