-- All raw products in the clean layout, with their load and where they end up.
SELECT
    item,
    (SELECT repaired FROM repairs WHERE raw = t.title) AS title,
    (SELECT repaired FROM repairs WHERE raw = t.category) AS category,
    (SELECT as_price FROM number_readings WHERE raw = t.price) AS price,
    (SELECT as_price FROM number_readings WHERE raw = t.msrp) AS msrp,
    brand,
    (SELECT repaired FROM repairs WHERE raw = t.c_size) AS size,
    (SELECT repaired FROM repairs WHERE raw = t.c_color) AS color,
    (SELECT repaired FROM repairs WHERE raw = t.c_fit) AS fit,
    (SELECT repaired FROM repairs WHERE raw = t.c_style) AS style,
    c_sales_channel AS sales_channel,
    t.price AS price_raw,
    load_no,
    CASE
        WHEN coalesce(t.title, '') = '' THEN 'titulo_vacio'
        WHEN (SELECT as_price FROM number_readings WHERE raw = t.price) IS NULL
            THEN 'precio_invalido'
        ELSE if(item IS NULL, 'dropped', 'kept')
    END AS fate
FROM raw_products t
