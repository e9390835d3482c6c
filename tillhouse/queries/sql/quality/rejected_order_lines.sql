SELECT
    order_id AS order_ref,
    source.load_no,
    source.quantity AS quantity_raw,
    source.f_order_amount AS amount_raw,
    (quantity > 0) IS NOT TRUE AS bad_quantity,
    (order_amount >= 0) IS NOT TRUE AS bad_amount,
    order_id IS NULL AS bad_order_id
FROM typed_orders
WHERE bad_quantity OR bad_amount OR bad_order_id
