SELECT * FROM app_orders
UNION ALL BY NAME
SELECT
    * EXCLUDE (request_id, batch_id, received_at, obstacle, outcome) REPLACE (
        round(unit_price, 2)::DECIMAL(12, 2) AS unit_price,
        round(order_amount, 2)::DECIMAL(14, 2) AS order_amount
    ),
    received_at AS order_ts
FROM judged_requests
WHERE outcome = 'inserted'
