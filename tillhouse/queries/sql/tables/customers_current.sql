SELECT
    customer_id, email, member_points, load_no,
    count(*) OVER same_id AS records,
    min(load_no) OVER same_id AS first_load
FROM typed_customers
WHERE customer_id IS NOT NULL
WINDOW same_id AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (
    same_id ORDER BY load_no DESC, email DESC NULLS LAST, member_points DESC NULLS LAST
) = 1
