SELECT *, (1 + (source.load_no > 2)::INTEGER + (source.load_no > 5)::INTEGER) AS wave
FROM valid_orders
