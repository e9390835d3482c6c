WITH lines AS (
    SELECT
        store_name, order_ts::DATE AS order_date, order_amount,
        coalesce(order_discount, 0) AS discount,
        order_status IS NOT DISTINCT FROM 'Devolución' AS returned
    FROM orders_silver
    WHERE order_ts IS NOT NULL
), days AS (
    SELECT
        store_name, order_date,
        sum(if(returned, 0, order_amount))::DECIMAL(24, 2) AS gross,
        sum(if(returned, 0, discount))::DECIMAL(24, 2) AS discounts,
        sum(if(returned, order_amount - discount, 0))::DECIMAL(24, 2) AS refunds,
        (gross - discounts - refunds)::DECIMAL(24, 2) AS net,
        avg(returned::INTEGER) AS return_rate
    FROM lines
    GROUP BY store_name, order_date
)
SELECT *,
    (net - lag(net) OVER (PARTITION BY store_name ORDER BY order_date))::DECIMAL(24, 2)
        AS net_change
FROM days
