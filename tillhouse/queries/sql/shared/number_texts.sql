-- Every value of the raw columns that hold numbers.
SELECT 'raw_orders.' || name AS source_column, raw
FROM raw_orders UNPIVOT INCLUDE NULLS (
    raw FOR name IN (quantity, price, f_order_amount, f_order_discount)
)
UNION ALL SELECT 'raw_customers.member_points', member_points FROM raw_customers
UNION ALL SELECT 'raw_products.price', price FROM raw_products
UNION ALL SELECT 'raw_products.msrp', msrp FROM raw_products
