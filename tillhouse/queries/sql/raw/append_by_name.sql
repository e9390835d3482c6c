SELECT * FROM raw_products UNION ALL BY NAME SELECT * FROM incoming_products
