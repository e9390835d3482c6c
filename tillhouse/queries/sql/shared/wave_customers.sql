SELECT *, (1 + (load_no > 2)::INTEGER + (load_no > 5)::INTEGER) AS wave
FROM typed_customers
WHERE customer_id IS NOT NULL
