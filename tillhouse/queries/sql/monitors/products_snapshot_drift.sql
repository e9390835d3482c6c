WITH snapshots AS (
    SELECT
        unnest((SELECT list_sort(list(DISTINCT load_no))[2:] FROM raw_products)) AS snapshot,
        column_name
    FROM product_columns
), counts AS (
    SELECT
        snapshot, s.column_name, value, x,
        count(load_no) AS a, count(*) FILTER (load_no < snapshot) AS b
    FROM snapshots s
    LEFT JOIN product_values v ON v.column_name = s.column_name AND load_no <= snapshot
    GROUP BY ALL
), shares AS (
    SELECT *,
        a / nullif(sum(a) OVER pair, 0) - b / nullif(sum(b) OVER pair, 0) AS share_delta,
        sum(a) OVER rising / nullif(sum(a) OVER numbers, 0)
            - sum(b) OVER rising / nullif(sum(b) OVER numbers, 0) AS gap
    FROM counts
    WINDOW pair AS (PARTITION BY snapshot, column_name),
        numbers AS (PARTITION BY snapshot, column_name, x IS NULL),
        rising AS (numbers ORDER BY x)
)
SELECT
    snapshot AS load_no, column_name, sum(a - b)::BIGINT AS count_delta,
    sum(share_delta * (value IS NULL)::INTEGER) AS null_rate_delta,
    if(
        column_name IN ('price', 'msrp'),
        max(abs(gap)) FILTER (x IS NOT NULL),
        sum(abs(share_delta)) / 2
    ) AS distance
FROM shares
GROUP BY snapshot, column_name
