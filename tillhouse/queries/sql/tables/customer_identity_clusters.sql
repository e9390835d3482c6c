WITH RECURSIVE holdings AS (
    SELECT DISTINCT customer_id, if(contains(email, '@'), email, NULL) AS email
    FROM customers_silver
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM holdings
    UNION
    SELECT reached.customer_id, theirs.customer_id
    FROM reached
    JOIN holdings ours ON ours.customer_id = reached.other
    JOIN holdings theirs ON theirs.email = ours.email
)
SELECT
    reached.customer_id,
    min(other) AS cluster_id,
    count(DISTINCT other) AS cluster_size,
    count(DISTINCT email) AS cluster_emails
FROM reached
JOIN holdings ON holdings.customer_id = reached.other
GROUP BY ALL
