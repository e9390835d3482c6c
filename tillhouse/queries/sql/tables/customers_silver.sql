SELECT * EXCLUDE (load_no) FROM typed_customers WHERE customer_id IS NOT NULL
