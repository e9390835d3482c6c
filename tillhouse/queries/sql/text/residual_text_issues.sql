SELECT
    text_issue_type AS issue_before,
    CASE
        WHEN contains(item_name, chr(65533)) THEN 'caracter_reemplazo'
        WHEN regexp_matches(item_name, '[ÃÂ]|â[€‚]') THEN 'mojibake'
        WHEN regexp_matches(item_name, '&[a-zA-Z]+;') THEN 'entidad_html'
        WHEN item_name <> '' AND contains(' ' || item_name || ' ', '  ') THEN 'espacios'
        ELSE 'limpio'
    END AS issue_after,
    count(*) AS lines,
    count(titles) AS with_product,
    count(*) FILTER (list_contains(titles, item_name)) AS same_as_title
FROM orders_silver
LEFT JOIN (SELECT item, list(title) AS titles FROM products_silver GROUP BY item) USING (item)
GROUP BY ALL
