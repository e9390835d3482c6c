SELECT
    count(*) AS lines,
    sum(order_amount)::DECIMAL(24, 2) AS revenue,
    sum(quantity)::BIGINT AS units,
    -- Whole millionths, rounded half up without passing through a double.
    (((sum(order_amount) * 2000000)::HUGEINT + lines) // (2 * lines) * 0.000001)::DECIMAL(18, 6)
        AS avg_ticket
FROM fact_orders
