SELECT
    s_item_name AS raw_name, s_item_category AS raw_category, count(*) AS occurrences,
    issue AS text_issue_type,
    flagged OR regexp_matches(s_item_category, '[ÃÂ]|â[€‚]') AS had_text_issue
FROM raw_orders
JOIN name_readings ON raw IS NOT DISTINCT FROM s_item_name
GROUP BY ALL
