SELECT
    member_type, customer_state, count(*) AS lines, count(DISTINCT customer_id) AS customers,
    sum(order_amount)::DECIMAL(24, 2) AS revenue,
    sum(order_amount) FILTER (product_msrp > 0)
        / sum(quantity::HUGEINT * product_msrp) FILTER (product_msrp > 0) AS price_realisation
FROM fact_orders
GROUP BY ALL
