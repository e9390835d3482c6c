WITH counts AS (
    SELECT count(*) AS total_lines, sum((had_text_issue IS TRUE)::INTEGER)::BIGINT AS issue_lines
    FROM orders_silver
)
SELECT (2000 * issue_lines + total_lines) // (2 * total_lines) / 10 AS issue_pct, * FROM counts
