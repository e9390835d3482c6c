SELECT window_start AS hour_start, text_issue_type, count(*) AS lines
FROM windowed_lines
WHERE granularity = '1 hour' AND text_issue_type <> 'limpio'
GROUP BY ALL
ORDER BY hour_start
