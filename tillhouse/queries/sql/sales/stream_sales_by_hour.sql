SELECT
    date_trunc('hour', order_ts) AS hour_start, sales_channel, count(*) AS lines,
    sum(quantity)::BIGINT AS units, sum(order_amount)::DECIMAL(24, 2) AS revenue,
    count(*) FILTER (had_text_issue) AS issue_lines
FROM orders_silver
WHERE order_ts IS NOT NULL
GROUP BY ALL
