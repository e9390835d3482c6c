SELECT
    item, title, category, price_raw, brand,
    TIMESTAMP '2026-01-12 12:00:00' AS quarantined_at,
    fate AS quarantine_reason
FROM typed_products
WHERE fate NOT IN ('kept', 'dropped')
