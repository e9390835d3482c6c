SELECT * FROM app_orders ANTI JOIN app_order_changes USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, committed_at, change_op)
FROM (SELECT DISTINCT ON (order_id) * FROM app_order_changes ORDER BY change_id DESC)
WHERE change_op <> 'delete'
