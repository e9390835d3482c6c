SELECT
    order_time AS raw_text,
    count(*) AS occurrences,
    if(
        regexp_full_match(upper(order_time), '[A-Z]{3} \d\d? \d{4}  (0?[1-9]|1[0-2]):\d\d[AP]M'),
        try_strptime(order_time, '%b %d %Y %I:%M%p'),
        NULL
    ) AS order_ts
FROM raw_orders
GROUP BY order_time
