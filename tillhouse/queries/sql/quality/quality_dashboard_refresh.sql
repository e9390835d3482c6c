SELECT
    'quality_kpi' AS dataset,
    NULL::TIMESTAMP AS hour_start,
    NULL::VARCHAR AS text_issue_type,
    unnest(['issue_pct', 'total_lines', 'issue_lines']) AS measure,
    unnest([issue_pct, total_lines, issue_lines]) AS value
FROM quality_kpi
UNION ALL SELECT 'quarantine_count', NULL, NULL, 'quarantined', quarantined FROM quarantine_count
UNION ALL SELECT 'issues_by_type', NULL, text_issue_type, 'lines', lines FROM issues_by_type
UNION ALL SELECT 'issues_by_hour', hour_start, text_issue_type, 'lines', lines FROM issues_by_hour
UNION ALL
SELECT
    'issue_examples', NULL, NULL, 'rows',
    least(50, count(*) FILTER (text_issue_type <> 'limpio'))
FROM orders_silver
