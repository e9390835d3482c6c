SELECT column_name, raw AS raw_text, count(*) AS occurrences, detected, repaired
FROM (
    SELECT column_name, raw
    FROM raw_customers UNPIVOT (raw FOR column_name IN (first_name, last_name, city, state))
    UNION ALL
    SELECT column_name, raw
    FROM raw_products
        UNPIVOT (raw FOR column_name IN (title, category, c_size, c_color, c_fit, c_style))
)
JOIN repairs USING (raw)
GROUP BY ALL
