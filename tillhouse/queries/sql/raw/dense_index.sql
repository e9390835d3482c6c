SELECT
    row_number() OVER (ORDER BY internal_customer_id NULLS FIRST) - 1 AS idx,
    internal_customer_id
FROM raw_customers
