SELECT * EXCLUDE (source) FROM valid_orders
