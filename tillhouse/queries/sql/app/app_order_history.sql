WITH events AS (
    SELECT *, lead(committed_at) OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) AS ends
    FROM (
        SELECT *, order_ts AS committed_at, 'stored' AS change_op FROM app_orders
        UNION BY NAME
        SELECT * FROM app_order_changes
    )
)
SELECT
    order_id,
    row_number() OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST)::INTEGER AS version_no,
    store_name, order_amount, order_status, committed_at AS valid_from, ends AS valid_to,
    ends IS NULL AS is_current
FROM events
WHERE change_op <> 'delete'
