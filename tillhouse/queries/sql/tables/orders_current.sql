SELECT
    order_id, source.load_no, source.updatedate, quantity, order_amount,
    count(*) OVER same_id AS records
FROM valid_orders
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    same_id
    ORDER BY source.load_no DESC, source.updatedate DESC NULLS LAST,
        quantity DESC, order_amount DESC
) = 1
