WITH keyed AS (
    SELECT load_no, if(
        json_valid(_rescued_data) AND starts_with(ltrim(_rescued_data), '{'),
        list_distinct(json_keys(try_cast(_rescued_data AS JSON))),
        [NULL]
    ) AS fields
    FROM raw_orders
    WHERE _rescued_data IS NOT NULL
)
SELECT field, count(*) AS lines, min(load_no) AS first_load, max(load_no) AS last_load
FROM (SELECT unnest(fields) AS field, load_no FROM keyed)
GROUP BY field
