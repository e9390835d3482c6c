SELECT
    update_no, table_name,
    count(*) FILTER (wave = update_no) AS rows_added,
    count(*) FILTER (wave <= update_no) AS total_rows
FROM (SELECT unnest([1, 2, 3, 4]) AS update_no, * FROM wave_rows)
GROUP BY update_no, table_name
