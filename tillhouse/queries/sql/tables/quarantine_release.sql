WITH offers AS (
    SELECT
        item,
        arg_max(title, (corrected_at, correction_id)) FILTER (title <> '') AS new_title,
        arg_max(as_price, (corrected_at, correction_id)) FILTER (as_price IS NOT NULL) AS new_price
    FROM product_corrections
    LEFT JOIN number_readings ON raw = price
    GROUP BY item
), corrected AS (
    SELECT
        item, fate, msrp,
        coalesce(nullif(title, ''), (SELECT repaired FROM repairs WHERE raw = new_title)) AS title,
        coalesce(price, new_price) AS price
    FROM typed_products
    LEFT JOIN offers USING (item)
    WHERE fate NOT IN ('kept', 'dropped')
), waiting AS (
    SELECT item_id AS item, count(*) AS facts, sum(order_amount) AS revenue
    FROM fact_orders
    WHERE product_title IS NULL
    GROUP BY item_id
)
SELECT
    item, fate AS quarantine_reason, title IS NOT NULL AND price IS NOT NULL AS released,
    if(released, title, NULL) AS title,
    if(released, price, NULL) AS price,
    if(released, msrp, NULL) AS msrp,
    coalesce(if(released, facts, 0), 0) AS facts_filled,
    coalesce(if(released, revenue, 0), 0)::DECIMAL(24, 2) AS revenue_filled
FROM corrected
LEFT JOIN waiting USING (item)
