-- Every value of every clean product as text, and as the number `x` if it is a price.
SELECT
    load_no::INTEGER AS load_no, column_name, value,
    if(column_name IN ('price', 'msrp'), value::DOUBLE, NULL) AS x
FROM (SELECT COLUMNS(* EXCLUDE (price_raw, fate))::VARCHAR FROM typed_products WHERE fate = 'kept')
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_no))))
