-- Each number text read as an int, a price and an amount.
SELECT
    raw,
    regexp_replace(raw, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS bare,
    regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_decimal,
    if(regexp_full_match(bare, '[+-]?\d+'), try_cast(bare AS INTEGER), NULL) AS as_int,
    if(is_decimal, try_cast(bare AS DECIMAL(12, 2)), NULL) AS as_price,
    if(is_decimal, try_cast(bare AS DECIMAL(14, 2)), NULL) AS as_amount
FROM (SELECT raw FROM number_texts UNION SELECT price FROM product_corrections)
