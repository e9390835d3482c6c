SELECT count(*) AS quarantined FROM products_quarantine
