SELECT
    order_id,
    if(order_id IN (SELECT order_id FROM app_orders), 'update_preimage', 'delete') AS change_type,
    * EXCLUDE (order_id)
FROM (FROM app_orders_prev EXCEPT FROM app_orders)
UNION ALL
SELECT
    order_id,
    if(order_id IN (SELECT order_id FROM app_orders_prev), 'update_postimage', 'insert'),
    * EXCLUDE (order_id)
FROM (FROM app_orders EXCEPT FROM app_orders_prev)
