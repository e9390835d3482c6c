SELECT * EXCLUDE (price_raw, load_no, fate) FROM typed_products WHERE fate = 'kept'
