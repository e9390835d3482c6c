SELECT
    store_name,
    count(*) FILTER (NOT is_final) AS orders_before,
    coalesce(sum(order_amount) FILTER (NOT is_final), 0)::DECIMAL(24, 2) AS revenue_before,
    count(*) FILTER (is_final) AS orders_after,
    coalesce(sum(order_amount) FILTER (is_final), 0)::DECIMAL(24, 2) AS revenue_after
FROM (
    SELECT *, false AS is_final FROM app_orders
    UNION ALL SELECT *, true FROM intake_replica_sync
)
GROUP BY store_name
