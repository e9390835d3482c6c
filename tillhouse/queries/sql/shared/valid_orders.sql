-- The typed lines that meet all rules.
SELECT * FROM typed_orders WHERE order_id IS NOT NULL AND quantity > 0 AND order_amount >= 0
