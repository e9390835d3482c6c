SELECT text_issue_type, count(*) AS lines FROM orders_silver GROUP BY ALL ORDER BY lines DESC
