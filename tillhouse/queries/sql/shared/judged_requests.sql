-- Each submitted order with its outcome.
WITH checked AS (
    SELECT *, CASE
        WHEN order_id IS NULL THEN 'null_key'
        WHEN abs(round(unit_price, 2)) >= 10000000000 THEN 'out_of_range'
        WHEN abs(round(order_amount, 2)) >= 1000000000000 THEN 'out_of_range'
        WHEN order_id IN (SELECT order_id FROM app_orders) THEN 'already_stored'
    END AS obstacle
    FROM app_order_requests
)
SELECT *, coalesce(obstacle, if(
    request_id = min(request_id) OVER (PARTITION BY order_id, obstacle), 'inserted', 'repeated'
)) AS outcome
FROM checked
