SELECT
    source_column,
    raw AS raw_text,
    count(*) AS occurrences,
    CASE
        WHEN source_column SIMILAR TO '.*(quantity|points)' THEN as_int
        WHEN source_column SIMILAR TO '.*(price|msrp)' THEN as_price
        ELSE as_amount
    END::DECIMAL(14, 2) AS parsed
FROM number_texts
LEFT JOIN number_readings USING (raw)
GROUP BY ALL
