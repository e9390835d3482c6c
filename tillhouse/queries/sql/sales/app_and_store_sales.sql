WITH days AS (
    SELECT
        order_ts::DATE AS order_date, origin, sales_channel, count(*) AS lines,
        sum(quantity)::BIGINT AS units, sum(order_amount)::DECIMAL(24, 2) AS revenue
    FROM (
        SELECT *, 'till' AS origin FROM orders_silver
        UNION ALL BY NAME
        SELECT *, 'app' AS origin FROM app_orders WHERE quantity > 0 AND order_amount >= 0
    )
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY order_date), 0) AS day_share FROM days
