WITH versions AS (
    SELECT * EXCLUDE (load_no), count(*) AS n, min(load_no) AS earliest, max(load_no) AS latest
    FROM raw_orders
    WHERE order_ref IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_ref, sum(n)::BIGINT AS copies, count(*) AS versions,
    min(earliest) AS first_load, max(latest) AS last_load,
    if(count(*) = 1, 'redelivery', 'conflict') AS kind
FROM versions
GROUP BY order_ref
HAVING copies > 1
