WITH versions AS (
    SELECT
        source.s_order_id AS ticket_id, order_id, source.load_no, source.updatedate, quantity,
        coalesce(order_id IS NOT NULL AND quantity > 0 AND order_amount >= 0, false) AS valid,
        if(
            regexp_full_match(source.i_order_total_items, '\s*[+-]?\d+\s*'),
            try_cast(source.i_order_total_items AS INTEGER),
            NULL
        ) AS declared
    FROM typed_orders
    WHERE ticket_id <> ''
), ranked AS (
    SELECT *,
        row_number() OVER newest_first = 1 AS newest,
        valid AND count(*) FILTER (valid) OVER (newest_first ROWS UNBOUNDED PRECEDING) = 1 AS counts
    FROM versions
    WINDOW newest_first AS (
        PARTITION BY ticket_id, order_id
        ORDER BY load_no DESC, updatedate DESC NULLS LAST, quantity DESC NULLS LAST,
            declared DESC NULLS LAST
    )
)
SELECT
    ticket_id,
    count(*) FILTER (counts) AS lines,
    sum(if(counts, quantity, 0))::BIGINT AS units,
    max(declared) FILTER (newest) AS declared_units,
    if(units < declared_units, 'units_missing', 'units_extra') AS problem
FROM ranked
GROUP BY ticket_id
HAVING units <> declared_units
