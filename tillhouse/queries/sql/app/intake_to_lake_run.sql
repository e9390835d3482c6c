WITH accepted AS (
    SELECT *, if(received_at < TIMESTAMP '2026-01-12 12:00:00', 1, 2) AS run_no
    FROM judged_requests
    WHERE obstacle IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_no, request_id) = 1
)
SELECT *, 0 AS run_no FROM app_orders
UNION ALL BY NAME
SELECT
    * EXCLUDE (request_id, batch_id, received_at, obstacle, outcome) REPLACE (
        round(unit_price, 2)::DECIMAL(12, 2) AS unit_price,
        round(order_amount, 2)::DECIMAL(14, 2) AS order_amount
    ),
    if(run_no = 1, TIMESTAMP '2026-01-12 12:00:00', TIMESTAMP '2026-01-13 00:00:00') AS order_ts
FROM accepted
