SELECT
    order_id, quantity, unit_price, order_amount, order_discount,
    CASE
        WHEN unit_price IS NULL THEN 'no_price'
        WHEN order_amount <> unit_price * quantity::HUGEINT THEN 'amount_mismatch'
        WHEN order_discount < 0 OR order_discount > order_amount THEN 'bad_discount'
    END AS problem,
    (order_amount - unit_price * quantity::HUGEINT)::DECIMAL(24, 2) AS difference
FROM orders_silver
WHERE problem IS NOT NULL
